"""Column expressions over arrays of spans. A span is a zero-based, half-open interval [`start`, `end`)."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS_TYPE = "array<struct<start: long, end: long>>"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once even if `body` uses it for every element of an array."""
    return F.transform(F.array(value), body)[0]


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent `spans` into sorted, disjoint spans."""

    def merge_sorted_bounds(bounds: Column) -> Column:
        # With starts and ends sorted independently, there is a gap wherever the i-th end precedes the next start.
        starts = F.filter(
            bounds.starts,
            lambda start, i: (i == 0) | (F.get(bounds.ends, i - 1) < start),
        )
        ends = F.filter(
            bounds.ends,
            lambda end, i: F.coalesce(end < F.get(bounds.starts, i + 1), F.lit(True)),
        )
        return F.zip_with(
            starts,
            ends,
            lambda start, end: F.struct(start.alias("start"), end.alias("end")),
        )

    return let(
        F.struct(
            F.sort_array(spans.start).alias("starts"),
            F.sort_array(spans.end).alias("ends"),
        ),
        merge_sorted_bounds,
    )


def covered_length(spans: Column) -> Column:
    """Return the total length of `spans`, which must already be merged."""
    return F.aggregate(
        spans, F.lit(0).cast("long"), lambda total, span: total + span.end - span.start
    )


def remove_spans(text: Column, spans: Column) -> Column:
    """Remove the byte ranges in merged `spans` from `text`. If a span splits a character, its other bytes remain."""

    def extract_gaps(text_bytes: Column) -> Column:
        starts = F.array_prepend(spans.end, F.lit(0).cast("long"))
        ends = F.array_append(spans.start, F.length(text_bytes).cast("long"))
        return F.zip_with(
            starts,
            ends,
            lambda start, end: F.substring(text_bytes, start + 1, end - start).cast(
                "string"
            ),
        )

    return F.when(
        F.size(spans) > 0, F.array_join(let(text.cast("binary"), extract_gaps), "")
    ).otherwise(text)
