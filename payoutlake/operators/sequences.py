"""Skew-tolerant window calculations over the ordered rows of each key.

Regular keys use a plain window. Hot keys are range-partitioned into slices of consecutive rows, the same window is
applied to each slice, and one summary row per slice carries state across slice boundaries.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payoutlake.functions.trailing import before, cumulative_window, whole
from payoutlake.operators.joins import join_null_safe, split_by_match
from payoutlake.operators.ranking import first_per_key
from payoutlake.operators.skew import HotKeys
from payoutlake.sources.scratch import materialise

_SLICE_COLUMN = "_slice"


def with_running_totals(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    amount_columns: Sequence[str],
    hot_keys: HotKeys | None,
) -> DataFrame:
    """Add NAME_so_far (inclusive running total) and NAME_total (total per key) for each of `amount_columns`.

    `order_by` must be unique within each key, and the amounts must not be null.
    """
    if hot_keys is None:
        return _compute_running_totals(df, key, order_by, amount_columns)
    hot_rows, regular_rows = split_by_match(df, hot_keys.rows, hot_keys.key)
    regular_totals = _compute_running_totals(
        regular_rows, key, order_by, amount_columns
    )
    hot_totals = _compute_sliced_running_totals(
        _range_partition_into_slices(hot_rows, key, order_by),
        key,
        order_by,
        amount_columns,
    )
    return regular_totals.unionByName(hot_totals.select(*regular_totals.columns))


def collapse_runs(
    df: DataFrame,
    key: Sequence[str],
    time_column: str,
    value_columns: Sequence[str],
    tiebreakers: Sequence[Column | str],
    hot_keys: HotKeys | None,
) -> DataFrame:
    """Collapse each key's consecutive rows with equal `value_columns` (null-safe) into one row per run.

    Rows with the same key and time are deduplicated, keeping the first by `tiebreakers`. Returns the key, the value
    columns, `run` (1, 2, ... per key), `since` (the run's start), `until` (the next run's start) and `length` (the
    number of distinct times in the run).
    """

    def extract_states(subset: DataFrame) -> DataFrame:
        return first_per_key(subset, [*key, time_column], tiebreakers).select(
            *key, time_column, F.struct(*value_columns).alias("_state")
        )

    hot_rows, regular_rows = (
        split_by_match(df, hot_keys.rows, hot_keys.key) if hot_keys else (None, df)
    )
    runs = _collapse_states(
        extract_states(regular_rows.repartition(*key)), key, time_column
    )
    if hot_keys:
        sliced = _range_partition_into_slices(
            extract_states(hot_rows), key, [time_column]
        )
        runs = runs.unionByName(
            _merge_runs_across_slices(
                _collapse_states(sliced, [*key, _SLICE_COLUMN], time_column), key
            )
        )
    return runs.select(*key, "_state.*", "run", "since", "until", "length")


def _compute_running_totals(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    amount_columns: Sequence[str],
) -> DataFrame:
    window = Window.partitionBy(*key).orderBy(*order_by)
    running_totals = {
        f"{name}_so_far": F.sum(name).over(cumulative_window(window))
        for name in amount_columns
    }
    return df.withColumns(
        running_totals
        | {f"{name}_total": F.sum(name).over(whole(window)) for name in amount_columns}
    )


def _compute_sliced_running_totals(
    sliced: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    amount_columns: Sequence[str],
) -> DataFrame:
    slice_window = Window.partitionBy(*key).orderBy(_SLICE_COLUMN)
    summary = sliced.groupBy(*key, _SLICE_COLUMN).agg(
        *(
            F.sum(F.sum(name)).over(before(slice_window)).alias(f"_{name}_before")
            for name in amount_columns
        ),
        *(
            F.sum(F.sum(name)).over(whole(slice_window)).alias(f"{name}_total")
            for name in amount_columns
        ),
    )
    local_totals = _compute_running_totals(
        sliced, [*key, _SLICE_COLUMN], order_by, amount_columns
    ).drop(*(f"{name}_total" for name in amount_columns))
    running_totals = {
        f"{name}_so_far": F.col(f"{name}_so_far") + F.zeroifnull(f"_{name}_before")
        for name in amount_columns
    }
    return _join_slice_summary(local_totals, summary, key).withColumns(running_totals)


def _collapse_states(
    states: DataFrame, key: Sequence[str], time_column: str
) -> DataFrame:
    window = Window.partitionBy(*key).orderBy(time_column)
    boundary_columns = {
        "_opens": ~F.col("_state").eqNullSafe(F.lag("_state").over(window)),
        "_at": F.row_number().over(window),
        "_end": F.count("*").over(whole(window)) + 1,
    }
    run_starts = states.withColumns(boundary_columns).filter("_opens")
    return run_starts.select(
        *key,
        "_state",
        F.row_number().over(window).cast("long").alias("run"),
        F.col(time_column).alias("since"),
        F.lead(time_column).over(window).alias("until"),
        (F.coalesce(F.lead("_at").over(window), "_end") - F.col("_at")).alias("length"),
    )


def _merge_runs_across_slices(runs: DataFrame, key: Sequence[str]) -> DataFrame:
    slice_boundaries = runs.groupBy(*key, _SLICE_COLUMN).agg(
        F.min_by("_state", "run").alias("first"),
        F.max_by("_state", "run").alias("last"),
        F.min("since").alias("start"),
        F.max("run").alias("runs"),
    )
    slice_window = Window.partitionBy(*key).orderBy(_SLICE_COLUMN)
    continues_run = (
        F.col("first").eqNullSafe(F.lag("last").over(slice_window)).cast("int")
    )
    summary = slice_boundaries.withColumn(
        "opened", F.col("runs") - continues_run
    ).select(
        *key,
        _SLICE_COLUMN,
        (F.sum("opened").over(cumulative_window(slice_window)) - F.col("runs")).alias(
            "_offset"
        ),
        F.lead("start").over(slice_window).alias("_next_start"),
    )
    # After applying the offset, a run that spans a slice boundary has the same number in both slices.
    renumbered = _join_slice_summary(runs, summary, key).withColumn(
        "run", F.col("run") + F.col("_offset")
    )
    return renumbered.groupBy(*key, "_state", "run").agg(
        F.min("since").alias("since"),
        F.max_by(F.coalesce("until", "_next_start"), "since").alias("until"),
        F.sum("length").alias("length"),
    )


def _range_partition_into_slices(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    # Range boundaries are sampled, so materialise to keep slice ids stable for downstream steps.
    return materialise(
        df.repartitionByRange(*key, *order_by).withColumn(
            _SLICE_COLUMN, F.spark_partition_id()
        )
    )


def _join_slice_summary(
    df: DataFrame, summary: DataFrame, key: Sequence[str]
) -> DataFrame:
    # Materialise the summary so that Spark broadcasts it only if it is small.
    return join_null_safe(df, materialise(summary), [*key, _SLICE_COLUMN])
