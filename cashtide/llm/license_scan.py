"""Detect license notices with MinHash LSH over sliding windows, using only built-in Spark functions.

Templates are grouped by length, and each group has a *stride* at least 25% longer than its templates. Texts are split
into windows two strides long and one stride apart, so every notice is fully contained in some window. Each window keeps
only the word shingles in its group's vocabulary: the rest match no template and would only add noise to the signature.

A MinHash signature is computed for each distinct window, and templates that share an LSH bucket with it become
candidates. The number of bands is derived from the minimum Jaccard similarity of a true match, which bounds the
false-negative probability. Candidates are then verified by exact shingle containment.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_intersect,
    array_max,
    array_min,
    array_prepend,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    desc,
    explode,
    expr,
    flatten,
    get,
    inline,
    lit,
    log1p,
    log2,
    lower,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from cashtide.llm.documents import KEY, select_keyed_text
from cashtide.llm.license_templates import build_standard_templates
from cashtide.llm.shuffles import join_split, settled
from cashtide.llm.spans import merge_consecutive_spans
from cashtide.scaling.joins import join_lookup

WORD = r"[\p{L}\p{N}]+"
ROWS_PER_BAND = 2
# Maximum length of a notice relative to its template, allowing for inserted names and years.
INSERTION_SLACK_FACTOR = 1.25
WINDOW_CONTENT_COLUMNS = ("stride", "n_bands", "shingles")


def scan_licenses(
    docs: DataFrame,
    templates: DataFrame | None = None,
    shingle_words: int = 3,
    min_percent: int = 80,
    miss_probability: float = 1e-6,
) -> DataFrame:
    """Scan each full text for licenses, returning one row per input row with ``doc_id``, ``KEY`` and ``matches``.

    A template (a row of ``license`` and ``text``) matches when a window contains at least ``min_percent`` of its
    shingles. Each match has ``start`` and ``end`` word offsets, a ``license`` and a ``containment`` score. Matches are
    sorted by start, and every occurrence of a template is reported. When matches overlap, as with versions of the same
    license, compact matches take priority over scattered ones, then higher containment wins, and ties keep the first
    match per license. Adjacent matches with the same license and containment are merged. Case and punctuation are
    ignored.

    Null or empty texts have no matches. IDs may be null or duplicated, and other columns are ignored. Templates with a
    null field or fewer than ``shingle_words`` words never match, and duplicate templates count once. Empty ``docs``
    produces no rows, and empty ``templates`` produces no matches.
    """
    if not (0 < min_percent <= 100 and 0 < miss_probability < 1):
        raise ValueError(
            "min_percent must be from 1 to 100, and miss_probability between 0 and 1"
        )
    templates_df = (
        build_standard_templates(docs.sparkSession) if templates is None else templates
    )
    templates_df = settled(
        _prepare_templates(templates_df, shingle_words, min_percent, miss_probability)
    )
    windows = settled(
        _find_candidate_windows(select_keyed_text(docs), templates_df, shingle_words)
    )

    verified = _find_verified_matches(
        windows.select(*WINDOW_CONTENT_COLUMNS).distinct(), templates_df
    )
    matches = _locate_matches(
        join_split(windows, verified, list(WINDOW_CONTENT_COLUMNS)), shingle_words
    ).repartition(*KEY)
    priority = (col("scattered"), desc("containment"))
    # Adjacent windows match the same notice, some only partially. Keep its best match before comparing templates.
    matches = _suppress_overlapping_matches(
        matches, ("template",), (*priority, col("end") - col("start"), col("start"))
    )
    matches = _suppress_overlapping_matches(matches.drop("template"), (), priority)
    matches = _suppress_overlapping_matches(
        matches, ("license",), (col("start"), col("end"))
    )
    sorted_matches = sort_array(
        collect_list(struct("start", "end", "license", "containment"))
    )
    doc_matches = matches.groupBy(*KEY).agg(
        merge_consecutive_spans(sorted_matches, _is_adjacent_duplicate).alias("matches")
    )
    all_docs = join_split(
        select_keyed_text(docs).drop("text"), doc_matches, list(KEY), "left"
    )
    return all_docs.select(
        "doc_id", *KEY, coalesce("matches", array()).alias("matches")
    )


def required_band_count(similarity: Column, miss_probability: float) -> Column:
    """Return the LSH band count needed to miss a pair at this Jaccard similarity with at most ``miss_probability``."""
    return ceil(math.log(miss_probability) / log1p(-(similarity**ROWS_PER_BAND)))


def _explode_shingles(
    texts: DataFrame, columns: tuple[str, ...], n_words: int
) -> DataFrame:
    """Return one row per ``position`` in each text, with the hash of the ``shingle`` that starts there."""
    words = regexp_extract_all(lower("text"), lit(WORD), 0)
    # The generator makes Spark tokenize and hash each text only once, however often later steps use the result.
    tokenized = texts.select(inline(array(struct(*columns, words.alias("words")))))
    positions = explode(sequence(lit(0), size("words") - n_words))
    shingle = xxhash64(
        *[col("words")[col("position") + offset] for offset in range(n_words)]
    )
    exploded = tokenized.filter(size("words") >= n_words).withColumn(
        "position", positions
    )
    return exploded.select(*columns, "position", shingle.alias("shingle"))


def _prepare_templates(
    templates: DataFrame, shingle_words: int, min_percent: int, miss_probability: float
) -> DataFrame:
    """Compute each template's ordered shingles, ``stride``, band count and match limits.

    ``needed`` is the minimum number of matching shingles, and ``room`` is the span they must fall within.
    """
    keyed = (
        templates.select("license", "text")
        .dropna()
        .withColumn("template", xxhash64("license", "text"))
    )
    max_span = ceil((F.max("position") + 1) * INSERTION_SLACK_FACTOR)
    stride = F.pow(2, ceil(log2(max_span))).cast("int")
    ordered_shingles = array_distinct(
        sort_array(collect_set(struct("position", "shingle")))["shingle"]
    )
    # Worst case: the window is full of in-vocabulary shingles but shares only the required minimum with the template.
    min_similarity = expr("needed / (2 * stride + size(shingles) - needed)")
    return (
        _explode_shingles(keyed, ("template", "license"), shingle_words)
        .groupBy("template", "license")
        .agg(
            ordered_shingles.alias("shingles"),
            max_span.alias("room"),
            stride.alias("stride"),
        )
        .withColumn("needed", expr(f"(size(shingles) * {min_percent} + 99) div 100"))
        .withColumn("n_bands", required_band_count(min_similarity, miss_probability))
    )


def _find_candidate_windows(
    texts: DataFrame, templates: DataFrame, shingle_words: int
) -> DataFrame:
    """Return windows with enough in-vocabulary shingles to match a template, with shingle positions in ``places``."""
    stride_window = Window.partitionBy("stride")
    stride_groups = templates.select(
        "stride",
        "shingles",
        F.min("needed").over(stride_window).alias("needed"),
        F.max("n_bands").over(stride_window).alias("n_bands"),
    )
    vocabulary = (
        stride_groups.withColumn("shingle", explode("shingles"))
        .drop("shingles")
        .distinct()
    )
    matched_shingles = join_lookup(
        _explode_shingles(texts, KEY, shingle_words), vocabulary, ["shingle"]
    )
    return (
        matched_shingles.withColumn(
            "window",
            expr("explode(array(position div stride - 1, position div stride))"),
        )
        .groupBy(*KEY, "stride", "n_bands", "needed", "window")
        .agg(collect_set(struct("position", "shingle")).alias("places"))
        .withColumn("shingles", sort_array(array_distinct("places.shingle")))
        .filter("size(shingles) >= needed")
        .select(*KEY, *WINDOW_CONTENT_COLUMNS, "window", "places")
    )


def _explode_lsh_bands(shingle_sets: DataFrame) -> DataFrame:
    """Return one row per band of each set's MinHash signature, with the band's LSH ``bucket``."""

    def min_hash(row: int) -> Column:
        return array_min(
            transform("shingles", lambda shingle: xxhash64("band", lit(row), shingle))
        )

    banded = shingle_sets.withColumn("band", explode(sequence(lit(1), "n_bands")))
    return banded.withColumn(
        "bucket", xxhash64("stride", "band", *map(min_hash, range(ROWS_PER_BAND)))
    )


def _find_verified_matches(windows: DataFrame, templates: DataFrame) -> DataFrame:
    """Look up candidate templates for distinct window contents by LSH bucket, then verify exact containment."""
    buckets = settled(_explode_lsh_bands(templates).select("bucket", "template"))
    candidates = (
        join_lookup(_explode_lsh_bands(windows), buckets, ["bucket"])
        .select(*WINDOW_CONTENT_COLUMNS, "template")
        .distinct()
    )
    template_lookup = templates.select(
        "template", "license", "needed", "room", col("shingles").alias("wanted")
    )
    return (
        join_lookup(candidates, template_lookup, ["template"])
        .withColumn("shared", array_intersect("wanted", "shingles"))
        .filter("size(shared) >= needed")
        .selectExpr(
            *WINDOW_CONTENT_COLUMNS,
            "template",
            "license",
            "needed",
            "room",
            "shared",
            "size(wanted) AS n_wanted",
        )
    )


def _locate_matches(matched_windows: DataFrame, shingle_words: int) -> DataFrame:
    """Return one row per occurrence of a template in a window, so that nearby notices are reported separately.

    A compact match has the required shingles within the template's maximum span (``room``). If the window's remaining
    hits also meet the threshold, they form one additional match, flagged as ``scattered``.
    """
    hits = col("hits")
    run_starts = col("openings")
    compact_matches = col("compact")

    def count_distinct_shingles(span_hits: Column) -> Column:
        return size(array_distinct(span_hits["shingle"]))

    def is_in_template_order(span_hits: Column) -> Column:
        return span_hits["shingle"] == array_intersect("shared", span_hits["shingle"])

    def get_hits_between(start: Column, end: Column) -> Column:
        return F.filter(
            hits, lambda hit: (start <= hit["position"]) & (hit["position"] < end)
        )

    def get_hits_in_span(start: Column) -> Column:
        return get_hits_between(start, start + col("room"))

    def build_match(start: Column) -> Column:
        # Follow the last run past the maximum span. If it breaks the template's order, it starts another notice.
        limit = start + col("room")
        last_start = array_max(
            F.filter(run_starts, lambda run_start: run_start < limit)
        )
        next_start = array_min(
            F.filter(run_starts, lambda run_start: run_start >= limit)
        )
        candidates = array(
            get_hits_between(start, coalesce(next_start, start + 2 * col("stride"))),
            get_hits_between(start, last_start),
        )
        valid_spans = F.filter(
            candidates,
            lambda span: is_in_template_order(span) & (size(span) >= col("needed")),
        )
        return coalesce(get(valid_spans, 0), get_hits_in_span(start))

    # A run at the start of the window may be the tail of a notice. If it is not, the previous window covers it.
    continuations = expr(
        "array_append(transform(hits, hit -> hit.position + 1L), window * stride)"
    )
    starts = F.filter(
        run_starts,
        lambda start: count_distinct_shingles(get_hits_in_span(start)) >= col("needed"),
    )
    remaining_hits = array_except(hits, flatten(compact_matches))
    last_distinct_hit = expr(
        "place[array_position(place.shingle, element_at(array_distinct(place.shingle), -1)) - 1]"
    )
    return (
        matched_windows.withColumn(
            "hits",
            expr(
                "sort_array(filter(places, place -> array_contains(shared, place.shingle)))"
            ),
        )
        .withColumn("openings", array_except(hits["position"], continuations))
        .withColumn("compact", transform(starts, build_match))
        .select(
            "*",
            posexplode(array_prepend(compact_matches, remaining_hits)).alias(
                "n", "place"
            ),
        )
        .filter(count_distinct_shingles(col("place")) >= col("needed"))
        .select(
            *KEY,
            "template",
            "license",
            array_min("place.position").cast("long").alias("start"),
            (last_distinct_hit["position"] + shingle_words).cast("long").alias("end"),
            (count_distinct_shingles(col("place")) / col("n_wanted")).alias(
                "containment"
            ),
            (col("n") == 0).alias("scattered"),
        )
    )


def _suppress_overlapping_matches(
    matches: DataFrame, group_cols: tuple[str, ...], order_by: tuple[Column, ...]
) -> DataFrame:
    """Deduplicate matches and drop any outranked in ``order_by`` by an overlapping match with the same ``group_cols``.

    Ranking per word avoids pairwise comparisons, which keeps texts with many matches cheap to process.
    """
    rank = F.rank().over(
        Window.partitionBy(*KEY, *group_cols, "word").orderBy(*order_by)
    )
    ranked = matches.withColumn(
        "word", explode(sequence("start", col("end") - 1))
    ).withColumn("rank", rank)
    return (
        ranked.groupBy(*matches.columns)
        .agg(F.max("rank").alias("rank"))
        .filter("rank = 1")
        .drop("rank")
    )


def _is_adjacent_duplicate(before: Column, match: Column) -> Column:
    is_duplicate = (before["license"] == match["license"]) & (
        before["containment"] == match["containment"]
    )
    return is_duplicate & (before["end"] == match["start"])
