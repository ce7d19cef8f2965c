"""Column expressions over arrays of zero-based, half-open ``(start, end)`` spans."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_prepend,
    coalesce,
    get,
    lit,
    sort_array,
    struct,
    transform,
    zip_with,
)

SPANS_SCHEMA = "array<struct<start: int, end: int>>"


def empty_spans() -> Column:
    return array().cast(SPANS_SCHEMA)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if it is used inside a lambda."""
    return transform(array(value), lambda x: func(x))[0]


def merged(starts: Column, ends: Column) -> Column:
    """Merge overlapping or adjacent spans, given their starts and ends in any order.

    Once both arrays are sorted, a merged span ends wherever the next start exceeds the current end.
    """

    def merge_sorted(bounds: Column) -> Column:
        sorted_starts = bounds["starts"]
        sorted_ends = bounds["ends"]
        merged_starts = F.filter(
            sorted_starts,
            lambda pos, i: coalesce(pos > get(sorted_ends, i - 1), lit(True)),
        )
        merged_ends = F.filter(
            sorted_ends,
            lambda pos, i: coalesce(pos < get(sorted_starts, i + 1), lit(True)),
        )
        return zip_with(merged_starts, merged_ends, _span)

    bounds = struct(sort_array(starts).alias("starts"), sort_array(ends).alias("ends"))
    return evaluate_once(bounds, merge_sorted)


def total_span_length(spans: Column) -> Column:
    """Return the total length of the spans, which must not overlap."""
    return aggregate(
        spans, lit(0).cast("long"), lambda acc, span: acc + span["end"] - span["start"]
    )


def between(
    spans: Column, length: Column, extract: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``extract(position, count)`` to each gap around sorted, disjoint spans.

    Empty gaps are included. Positions are one-based, as `substring` and `slice` expect.
    """
    gap_starts = array_prepend(spans["end"], 0)
    gap_ends = array_append(spans["start"], length)
    return zip_with(
        gap_starts, gap_ends, lambda start, end: extract(start + 1, end - start)
    )


def _span(start: Column, end: Column) -> Column:
    return struct(start.alias("start"), end.alias("end"))
