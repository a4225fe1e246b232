"""Point-in-time (as-of) aggregation and interval merging."""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payoutlake.functions.trailing import before, cumulative_window


def aggregate_as_of(
    df: DataFrame,
    events: DataFrame,
    key: Sequence[str],
    time_column: str,
    aggregates: Mapping[str, Column],
    ahead: bool = False,
) -> DataFrame:
    """Add aggregates over same-key events at or before each row's time, or strictly after it if `ahead`.

    The inputs must share only the `key` and `time_column` columns, and the aggregates must ignore nulls. They are
    unioned and processed in a single window pass, which avoids a range join.
    """
    timeline = df.withColumn("_is_probe", F.lit(True)).unionByName(
        events, allowMissingColumns=True
    )
    sort_order = F.desc_nulls_last if ahead else F.asc_nulls_first
    window = cumulative_window(
        Window.partitionBy(*key).orderBy(
            sort_order(time_column), sort_order("_is_probe")
        )
    )
    aggregate_columns = (
        aggregate.over(window).alias(name) for name, aggregate in aggregates.items()
    )
    return (
        timeline.select(*df.columns, *aggregate_columns, "_is_probe")
        .filter("_is_probe")
        .drop("_is_probe")
    )


def merge_intervals(
    intervals: DataFrame,
    key: Sequence[str],
    start: str,
    end: str,
    max_gap: timedelta,
    *aggregates: Column
) -> DataFrame:
    """Merge each key's intervals that are at most `max_gap` apart, computing `aggregates` per merged interval."""
    window = Window.partitionBy(*key).orderBy(start, end)
    gap_micros = F.unix_micros(start) - F.unix_micros(F.max(end).over(before(window)))
    sessionised = intervals.withColumn(
        "_opens", gap_micros > max_gap // timedelta(microseconds=1)
    ).withColumn("_chain", F.count_if("_opens").over(window))
    merged = sessionised.groupBy(*key, "_chain").agg(
        F.min(start).alias(start), F.max(end).alias(end), *aggregates
    )
    return merged.drop("_chain")
