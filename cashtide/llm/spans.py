"""Column expressions over arrays of zero-based, half-open ``(start, end)`` spans.

Run time is proportional to the number of spans, so texts with many spans remain cheap to process.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_prepend,
    get,
    length,
    lit,
    sort_array,
    struct,
    substring,
    transform,
    zip_with,
)

EMPTY_SPANS = "CAST(array() AS array<struct<start: bigint, end: bigint>>)"


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once where Spark would re-evaluate it for each array element."""
    return transform(array(value), func)[0]


def merge_consecutive_spans(
    spans: Column, should_merge: Callable[[Column, Column], Column]
) -> Column:
    """Merge each span into the previous one where ``should_merge(prev, span)`` is true. Spans must be sorted."""

    def merge(span_array: Column) -> Column:
        first_spans = F.filter(
            span_array,
            lambda span, i: ~should_merge(get(span_array, i - 1), span).eqNullSafe(
                True
            ),
        )
        last_spans = F.filter(
            span_array,
            lambda span, i: ~should_merge(span, get(span_array, i + 1)).eqNullSafe(
                True
            ),
        )
        return zip_with(
            first_spans,
            last_spans,
            lambda first, last: first.withField("end", last["end"]),
        )

    return evaluate_once(spans, merge)


def union_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans, in order. Sorting starts and ends independently preserves their union."""
    starts = sort_array(spans["start"])
    ends = sort_array(spans["end"])
    sorted_spans = zip_with(
        starts, ends, lambda start, end: struct(start.alias("start"), end.alias("end"))
    )
    return merge_consecutive_spans(
        sorted_spans, lambda prev, span: span["start"] <= prev["end"]
    )


def total_length(spans: Column) -> Column:
    """Return the total length of an array of disjoint spans."""
    return aggregate(
        spans,
        lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )


def split_around_spans(data: Column, spans: Column) -> Column:
    """Return the n + 1 byte slices before, between and after n sorted, disjoint spans."""

    def split(value: Column) -> Column:
        starts = array_prepend(spans["end"], lit(0).cast("long"))
        ends = array_append(spans["start"], length(value).cast("long"))
        return zip_with(
            starts, ends, lambda start, end: substring(value, start + 1, end - start)
        )

    return evaluate_once(data, split)
