"""Reassemble CSV records with line breaks in quoted fields, without reading a whole file in one task.

Only a line with an odd number of quotes can start or end a multiline record. Two successive boundary lines
delimit a record if the first leaves a field open, the second closes one, and all lines between them are
well-formed. An unmatched opening quote yields one malformed line instead of consuming the rest of the file.
A record may span any number of lines.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, col, expr, lit

from cashtide.scaling.joins import broadcast_if_small, join_lookup
from cashtide.scaling.ordering import with_previous_row, with_running_totals
from cashtide.scaling.scratch import staged
from cashtide.scaling.sizes import shuffle_partitions
from cashtide.sources.csv_records import FIELD, LINE_KEY, QUOTED_TEXT

_LEAVES_FIELD_OPEN = rf'\A(?:{FIELD},)*+"{QUOTED_TEXT}\z'
_CLOSES_FIELD = rf'\A{QUOTED_TEXT}"(?:,{FIELD})*+\r?\z'
_KEEPS_A_FIELD_OPEN = rf'\A{QUOTED_TEXT}(?:",(?:{FIELD},)*+"{QUOTED_TEXT})?\z'
# Long spans are exploded into line numbers in chunks of this size to spread the work across tasks.
LINES_PER_STEP = 2**16
_SPAN = ["file_id", "first_no", "last_no"]


def join_multiline_records(lines: DataFrame) -> DataFrame:
    """Merge the lines of each multiline record into one row, keyed by its first line number."""
    text = col("line_text")
    unbalanced = lines.filter(
        """(octet_length(line_text) - octet_length(replace(line_text, '"'))) % 2 = 1"""
    )
    boundaries = staged(
        unbalanced.select(
            *LINE_KEY,
            text.rlike(_LEAVES_FIELD_OPEN).alias("opens"),
            text.rlike(_CLOSES_FIELD).alias("closes"),
        )
    )
    if boundaries.filter("closes").isEmpty():
        return lines

    # Validate lines before grouping, so that only the lines of a valid record are collected in a single task.
    span_lines = staged(
        lines.join(
            broadcast_if_small(_explode_spans(_find_record_spans(boundaries))),
            list(LINE_KEY),
        )
    )
    is_malformed = ~expr("line_no IN (first_no, last_no)") & ~text.rlike(
        _KEEPS_A_FIELD_OPEN
    )
    span_lines = join_lookup(
        span_lines,
        span_lines.filter(is_malformed).select(*_SPAN).distinct(),
        _SPAN,
        "left_anti",
    )
    sorted_lines = expr(
        "sort_array(collect_list(struct(line_no, line_text))).line_text"
    )
    merged = staged(
        span_lines.groupBy(*_SPAN).agg(
            array_join(sorted_lines, "\n").alias("line_text")
        )
    )
    single_lines = lines.join(
        broadcast_if_small(_explode_spans(merged)), list(LINE_KEY), "left_anti"
    )
    return single_lines.unionByName(
        merged.selectExpr("file_id", "first_no AS line_no", "line_text")
    )


def _explode_spans(spans: DataFrame) -> DataFrame:
    chunks = spans.selectExpr(
        *_SPAN, f"explode(sequence(first_no, last_no, {LINES_PER_STEP})) AS step"
    )
    line_no_sql = f"explode(sequence(step, least(step + {LINES_PER_STEP - 1}, last_no))) AS line_no"
    return chunks.repartition(shuffle_partitions(spans), "file_id", "step").selectExpr(
        *_SPAN, line_no_sql
    )


def _find_record_spans(boundaries: DataFrame) -> DataFrame:
    """Pair opening and closing boundary lines, and return the first and last line number of each span.

    Some lines, such as a lone quote, can either open or close a field. In a run of overlapping candidate pairs,
    every other pair is selected, as a sequential parser would do.
    """
    pairs = with_previous_row(boundaries).selectExpr(
        *LINE_KEY,
        "previous.line_no AS first_no",
        "coalesce(closes AND previous.opens AND previous.file_id = file_id, false) AS possible",
    )
    counters = {"place": lit(1), "run": expr("int(NOT possible)")}
    numbered_pairs = staged(with_running_totals(staged(pairs), LINE_KEY, counters))
    run_starts = numbered_pairs.filter("NOT possible").selectExpr(
        "run", "place AS run_start"
    )
    selected_pairs = join_lookup(numbered_pairs, run_starts, ["run"]).filter(
        "(place - run_start) % 2 = 1"
    )
    return selected_pairs.selectExpr("file_id", "first_no", "line_no AS last_no")
