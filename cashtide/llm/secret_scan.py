"""Detect credentials and use ownership counts to distinguish live secrets from copied examples.

Regex patterns extract candidates, then distinct owners and repositories are counted per candidate hash across the
corpus. A key from a tutorial appears under many owners, while a leaked key is limited to one owner no matter how often
it is reused. Candidate values are only shuffled or stored as hashes, and only built-in Spark functions are used.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_distinct,
    create_map,
    expr,
    inline,
    isnull,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from cashtide.llm.documents import KEY, select_keyed_text, join_results
from cashtide.llm.shuffles import join_split, settled
from cashtide.llm.spans import (
    merge_consecutive_spans,
    evaluate_once,
    split_around_spans,
)


class Detector(NamedTuple):
    """A regex rule for one kind of secret.

    The secret is capture group ``group`` of ``pattern`` and must end where the match ends. ``literal`` is a prefilter,
    so every match must contain it. Matches of a ``base`` detector are always reported; other matches are dropped if
    they are contained in a finding with the same verdict.
    """

    kind: str
    pattern: str
    group: int = 0
    min_chars: int = 1
    literal: str = ""
    base: bool = False


# Publicly documented credential formats, most specific first.
DETECTORS = (
    Detector(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_chars=12,
        base=True,
    ),
    Detector("access", r"AKIA[A-Z0-9]{14,}", literal="AKIA", base=True),
    Detector("hex", r"[0-9a-f]{16,}", base=True),
    Detector(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[\w\s+/=]++-----END [A-Z ]+-----",
        literal="-BEG",
    ),
    Detector(
        "web_token",
        r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{16,}",
        literal="eyJ",
    ),
    Detector(
        "url_password",
        r"://[^\s:/@]++:([^\s/@]++)(?=@)",
        group=1,
        min_chars=8,
        literal="://",
    ),
    Detector(
        "prefixed",
        r"\b(?:gh[opsru]_|github_pat_|[rs]k_live_|npm_|hf_)\w{20,}",
        literal="_",
    ),
    Detector("dashed", r"\b(?:glpat|xox[abprs]|sk)-[\w-]{20,}", literal="-"),
    Detector("opaque", r"\b(?=\w{32})(?=\w*[a-z])(?=\w*[A-Z])[A-Za-z0-9]{32,}+\b"),
)
KINDS = tuple(detector.kind for detector in DETECTORS)
BASE_KINDS = tuple(detector.kind for detector in DETECTORS if detector.base)

PLACEHOLDER = r"(?i)example|sample|dummy|placeholder|change_?me|your_|redacted|xxxxx|123456|abcdef|000000"
MIN_DISTINCT_CHARACTERS = 7
MASKS = {"live": "[SECRET]", "weak": "[MASKED]", "example": "[EXAMPLE]"}


def scan_secrets(
    docs: DataFrame,
    owner: str = "source",
    repository: str = "doc_id",
    max_owners: int = 2,
    max_repositories: int = 20,
) -> DataFrame:
    """Scan each full text for secrets and return one row per input row with ``doc_id``, ``KEY`` and ``findings``.

    Each finding has ``start`` and ``end`` offsets in code points and in bytes, a ``kind``, the corpus-wide ``n_owners``
    and ``n_repositories`` of its value, and a ``verdict``. The verdict is ``example`` if the value has more than
    ``max_owners`` owners, or has multiple owners and appears in more than ``max_repositories`` repositories. Otherwise
    it is ``live`` if the value looks generated and ``weak`` if not. Findings are sorted by start offset, then by
    ``DETECTORS`` order, and may overlap. Offsets cover only the secret. ``match_start`` is the code point offset of
    the full regex match, which may include a prefix such as the variable name in an assignment.

    Null or empty text has no findings. Null owners count as one owner, and null repositories count as one per owner.
    Ids may be null or duplicated, and duplicate rows count once. Other columns are ignored, and empty input returns
    no rows.
    """
    ownership_cols = (col(owner).alias("owner"), col(repository).alias("repository"))
    matches = concat(
        *[_extract_matches(index, detector) for index, detector in enumerate(DETECTORS)]
    )
    scanned = settled(
        select_keyed_text(docs, *ownership_cols)
        .withColumn("matches", matches)
        .drop("text")
    )
    candidates = scanned.select(*KEY, "owner", "repository", inline("matches"))

    ownership_counts = candidates.groupBy("digest").agg(
        count_distinct(struct("owner")).alias("n_owners"),
        count_distinct(struct("owner", "repository")).alias("n_repositories"),
    )
    is_example = expr(
        f"n_owners > {max_owners} OR n_owners > 1 AND n_repositories > {max_repositories}"
    )
    verdict = (
        when(is_example, "example")
        .when(col("looks_generated"), "live")
        .otherwise("weak")
    )
    with_offsets = _locate_matches(candidates.drop("owner", "repository").distinct())
    classified = join_split(with_offsets, ownership_counts, ["digest"]).withColumn(
        "verdict", verdict
    )

    fields = (
        "start",
        "order",
        "end",
        "start_byte",
        "end_byte",
        "kind",
        "n_owners",
        "n_repositories",
        "verdict",
    )
    sorted_findings = sort_array(collect_list(struct(*fields, "match_start")))
    findings = transform(sorted_findings, lambda finding: finding.dropFields("order"))
    doc_findings = (
        _drop_redundant_findings(classified.repartition(*KEY))
        .groupBy(*KEY)
        .agg(findings.alias("findings"))
    )
    joined = join_split(scanned.select("doc_id", *KEY), doc_findings, list(KEY), "left")
    return joined.select(
        "doc_id", *KEY, coalesce("findings", array()).alias("findings")
    )


def mask_secrets(
    docs: DataFrame,
    masks: Mapping[str, str] = MASKS,
    length_column: str | None = None,
    **scan_options: str | int,
) -> DataFrame:
    """Replace each :func:`scan_secrets` finding in ``text`` with a mask, preserving all rows and columns.

    ``masks`` maps verdicts to replacement strings; findings with any other verdict are left unmasked. Overlapping
    findings are merged and use the first finding's mask. If ``length_column`` exists, it is recomputed from the masked
    text. Rows without findings, including those with null text, are unchanged.
    """
    mask_map = create_map(*[lit(text) for pair in masks.items() for text in pair])
    to_mask = F.filter("findings", lambda finding: finding["verdict"].isin(*masks))
    flagged = (
        scan_secrets(docs, **scan_options)
        .select(*KEY, to_mask.alias("findings"))
        .filter("size(findings) > 0")
    )
    spans = zip_with(
        "findings",
        sort_array("findings.end_byte"),
        lambda finding, end: struct(
            finding["start_byte"].alias("start"),
            end.alias("end"),
            mask_map[finding["verdict"]].alias("mask"),
        ),
    )
    merged_spans = merge_consecutive_spans(
        spans, lambda prev, span: span["start"] < prev["end"]
    )
    joined, result_col = join_results(
        docs, flagged.select(*KEY, merged_spans.alias("spans")).distinct()
    )

    doc_spans = col(result_col)["spans"]
    unmasked = split_around_spans(col("text").cast("binary"), doc_spans)
    parts = zip_with(
        unmasked,
        doc_spans["mask"],
        lambda part, mask: concat_ws("", part.cast("string"), mask),
    )
    for column, value in (
        ("text", array_join(parts, "")),
        (length_column, length("text")),
    ):
        if column in docs.columns:
            joined = joined.withColumn(
                column, when(isnull(result_col), col(column)).otherwise(value)
            )
    return joined.drop(result_col)


def _extract_matches(detector_index: int, detector: Detector) -> Column:
    """Extract a detector's leftmost matches, each with its end offset relative to the end of the previous match."""
    text = col("text")
    pattern = lit(detector.pattern)

    def to_struct(match: Column, match_index: Column) -> Column:
        value = match["value"]
        consumed = concat(match["gap"], match["whole"])
        return struct(
            lit(detector_index).alias("order"),
            lit(detector.kind).alias("kind"),
            match_index.alias("number"),
            length(consumed).alias("chars_passed"),
            octet_length(consumed).alias("bytes_passed"),
            length(match["whole"]).alias("chars_matched"),
            length(value).alias("n_chars"),
            octet_length(value).alias("n_bytes"),
            when(length(value) >= detector.min_chars, sha2(value, 256)).alias("digest"),
            _looks_generated(value).alias("looks_generated"),
        )

    def to_structs(full_matches: Column) -> Column:
        gaps = F.slice(split(text, detector.pattern), 1, size(full_matches))
        values = (
            regexp_extract_all(text, pattern, detector.group)
            if detector.group
            else full_matches
        )
        parts = arrays_zip(gaps, full_matches, values).cast(
            "array<struct<gap: string, whole: string, value: string>>"
        )
        return when(size(full_matches) > 0, transform(parts, to_struct))

    matches = when(
        text.contains(detector.literal),
        evaluate_once(regexp_extract_all(text, pattern, 0), to_structs),
    )
    return coalesce(matches, array())


def _looks_generated(value: Column) -> Column:
    has_diverse_chars = (
        size(array_distinct(split(value, ""))) >= MIN_DISTINCT_CHARACTERS
    )
    return (
        value.rlike("[0-9]")
        & value.rlike("[A-Za-z]")
        & ~value.rlike(PLACEHOLDER)
        & has_diverse_chars
    )


def _locate_matches(matches: DataFrame) -> DataFrame:
    """Compute absolute offsets, then drop matches that are too short. The running sums must include those matches."""
    window = Window.partitionBy(*KEY, "order").orderBy("number")
    end_cols = {
        "end": F.sum("chars_passed").over(window),
        "end_byte": F.sum("bytes_passed").over(window),
    }
    start_cols = {
        "start": col("end") - col("n_chars"),
        "start_byte": col("end_byte") - col("n_bytes"),
        "match_start": col("end") - col("chars_matched"),
    }
    return (
        matches.withColumns(end_cols)
        .withColumns(start_cols)
        .filter("digest IS NOT NULL")
    )


def _drop_redundant_findings(findings: DataFrame) -> DataFrame:
    """Drop findings contained in an earlier finding with the same verdict. Base kinds are always kept.

    A finding with a different verdict does not make another redundant, because masks are chosen by verdict.
    """
    window = Window.partitionBy(*KEY, "verdict").orderBy("start", "order")
    with_coverage = findings.withColumn(
        "covered", F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    )
    return with_coverage.filter(
        col("kind").isin(*BASE_KINDS) | expr("coalesce(covered, 0) < end")
    )
