"""Parse CSV lines into fields and map them to columns by header name or position.

The input is a DataFrame of ``(file_id, line_no, line_text)``, where each file's lowest ``line_no`` is its header.
Unlike Spark's CSV source, this supports a different header per file, preserves line numbers, and identifies
malformed lines. Lines are parsed without grouping by file, so a large file is processed by many tasks.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_size,
    col,
    concat,
    explode,
    expr,
    length,
    lit,
    nullif,
    regexp_extract_all,
    replace,
    split,
    substr,
    transform,
    when,
)

from cashtide.conventions import MISSING_TOKENS, MOVEMENT_HEADERS
from cashtide.scaling.joins import broadcast_if_small, join_lookup
from cashtide.scaling.sizes import repartition_if_small

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
QUOTED_TEXT = r'(?:[^"]++|"")*+'
FIELD = rf'(?:"{QUOTED_TEXT}"|[^",]*+)'
RECORD = rf"{FIELD}(?:,{FIELD})*+"

LINE_KEY = ("file_id", "line_no")
QUARANTINE_KINDS = ("broken_header", "broken_quoting", "too_many_fields")


def split_fields(column_name: str) -> Column:
    """Split the CSV line in ``column_name`` into unquoted fields; return null for an unclosed or stray quote."""
    line = col(column_name)
    raw_fields = regexp_extract_all(concat(line, lit(",")), lit(f"({FIELD}),"))
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(rf"\A{RECORD}\z"), transform(raw_fields, _unquote)
    )


def joined_lines() -> Column:
    """Count the continuation lines merged into a row because of multiline quoted fields."""
    return expr("octet_length(line_text) - octet_length(replace(line_text, chr(10)))")


def first_line_keys(lines: DataFrame) -> DataFrame:
    """Return the ``LINE_KEY`` of each file's first line without reading the line text."""
    return lines.groupBy("file_id").agg(F.min("line_no").alias("line_no"))


def parse_by_header(
    lines: DataFrame, headers: Mapping[str, str] = MOVEMENT_HEADERS
) -> DataFrame:
    """Classify each line and map record fields to string columns according to ``headers``.

    ``kind`` is ``header``, ``empty``, ``record`` or one of ``QUARANTINE_KINDS``; only quarantined lines keep their
    ``line_text``. Absent columns, missing trailing fields and missing-value tokens become null. For ``n_joined``, see
    :func:`joined_lines`.
    """
    positions = [nullif(array_position("names", header), lit(0)) for header in headers]
    layouts = (
        _header_lines(lines)
        .select(
            "file_id",
            col("line_no").alias("header_no"),
            split_fields("line_text").alias("names"),
        )
        .withColumns(
            {
                "width": array_size("names"),
                "positions": array(*positions).cast("array<int>"),
            }
        )
        .drop("names")
    )
    kind = expr("""
        CASE WHEN line_no = header_no THEN 'header'
             WHEN line_text = '' THEN 'empty'
             WHEN width IS NULL THEN 'broken_header'
             WHEN fields IS NULL THEN 'broken_quoting'
             WHEN size(fields) > width THEN 'too_many_fields'
             ELSE 'record'
        END""")
    null_tokens = ", ".join(f"'{token}'" for token in MISSING_TOKENS)
    fields = {
        column: f"try_element_at(fields, positions[{index}])"
        for index, column in enumerate(headers.values())
    }
    return (
        _with_fields(lines, layouts)
        .withColumns({"kind": kind, "n_joined": joined_lines()})
        .selectExpr(
            *LINE_KEY,
            "kind",
            "n_joined",
            f"IF(kind IN {QUARANTINE_KINDS}, line_text, NULL) AS line_text",
            *[
                f"IF({field} IN ({null_tokens}), NULL, {field}) AS {column}"
                for column, field in fields.items()
            ],
        )
    )


def select_valid_records(parsed: DataFrame) -> DataFrame:
    """Select valid records from :func:`parse_by_header` output, with their file ID and line number."""
    return parsed.filter("kind = 'record'").drop("kind", "n_joined", "line_text")


def set_aside_lines(parsed: DataFrame) -> DataFrame:
    """Select the lines that :func:`parse_by_header` could not parse, with the reason and raw text."""
    return parsed.filter(f"kind IN {QUARANTINE_KINDS}").selectExpr(
        *LINE_KEY, "kind AS reason", "line_text"
    )


def parse_by_position(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Map each line's fields to ``columns`` by position. As in a database load, only empty fields become null.

    ``is_header`` flags each file's first line, and ``n_fields`` is null for lines with malformed quoting.
    """
    return _with_fields(
        lines, first_line_keys(lines).withColumnRenamed("line_no", "header_no")
    ).selectExpr(
        *LINE_KEY,
        "line_no = header_no AS is_header",
        "array_size(fields) AS n_fields",
        *[
            f"nullif(get(fields, {index}), '') AS {column}"
            for index, column in enumerate(columns)
        ],
    )


def _header_lines(lines: DataFrame) -> DataFrame:
    if "is_header" in lines.columns:
        return lines.filter("is_header")
    return lines.join(broadcast_if_small(first_line_keys(lines)), list(LINE_KEY))


def _unquote(field: Column) -> Column:
    unquoted = replace(substr(field, lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unquoted).otherwise(field)


def _with_fields(lines: DataFrame, file_metadata: DataFrame) -> DataFrame:
    """Join each line to its file's row in ``file_metadata`` and add the parsed ``fields``."""
    joined = join_lookup(
        repartition_if_small(lines, *LINE_KEY), file_metadata, ["file_id"]
    )
    # The explode blocks predicate pushdown on this column, so each line is split once rather than once per filter.
    return joined.withColumn("fields", explode(array(split_fields("line_text"))))
