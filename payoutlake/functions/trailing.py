"""Rolling window aggregates. Nulls count towards the frame size but are ignored by the aggregate."""

from typing import NamedTuple

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F


class RollingStats(NamedTuple):
    mean: Column
    low: Column
    high: Column


def cumulative_window(window: WindowSpec) -> WindowSpec:
    """Return the frame from the start of the partition through the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def before(window: WindowSpec) -> WindowSpec:
    """Return the frame of all preceding rows in the partition, excluding the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def whole(window: WindowSpec) -> WindowSpec:
    """Return the frame covering the entire partition."""
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def trailing_window(window: WindowSpec, num_rows: int) -> WindowSpec:
    """Return the frame of `num_rows` rows ending at the current row."""
    return window.rowsBetween(1 - num_rows, Window.currentRow)


def trailing_sum(value: Column, window: WindowSpec, num_rows: int = 4) -> Column:
    """Return the rolling sum over up to `num_rows` rows."""
    return F.sum(value).over(trailing_window(window, num_rows))


def trailing_mean(
    value: Column, window: WindowSpec, num_rows: int = 4, scale: int = 6
) -> Column:
    """Return the rolling mean over up to `num_rows` rows, rounded half-up."""
    return F.round(F.avg(value).over(trailing_window(window, num_rows)), scale)


def trailing_stats(
    value: Column, window: WindowSpec, num_rows: int = 8, min_rows: int = 4
) -> RollingStats:
    """Return the rolling mean, min and max over `num_rows` rows; null until the row number reaches `min_rows`."""
    has_min_rows = F.row_number().over(window) >= min_rows
    frame = trailing_window(window, num_rows)
    stats = (
        trailing_mean(value, window, num_rows),
        F.min(value).over(frame),
        F.max(value).over(frame),
    )
    return RollingStats(*(F.when(has_min_rows, stat) for stat in stats))
