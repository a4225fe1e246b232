"""Data skew detection: finding hot keys with too many rows for one task."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payoutlake.sources.scratch import materialise_with_metrics

# Session config for the maximum number of rows of a single key per task.
ROWS_PER_TASK_CONF = "spark.payoutlake.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 100_000

_SAMPLES_PER_TASK = 100


class HotKeys(NamedTuple):
    """The skewed values of `key`. `rows` holds each value and its required number of splits, in `pieces`."""

    key: Sequence[str]
    rows: DataFrame


def find_hot_keys(
    df: DataFrame, key: Sequence[str], fan_out: int = 1
) -> HotKeys | None:
    """Return the keys whose row count times `fan_out` exceeds the per-task limit, or None if there are none.

    Counts are estimated from a small sample of the key columns. They only affect how work is distributed: operators
    return the same rows regardless of which keys are marked hot. The result is materialised so that Spark broadcasts
    it only if it is small.
    """
    rows_per_task = (
        int(df.sparkSession.conf.get(ROWS_PER_TASK_CONF, str(DEFAULT_ROWS_PER_TASK)))
        / fan_out
    )
    fraction = min(1.0, _SAMPLES_PER_TASK / rows_per_task)
    num_splits = F.ceil(F.count("*") / (fraction * rows_per_task)).alias("pieces")
    splits_per_key = (
        df.select(*key).sample(fraction, seed=0).groupBy(*key).agg(num_splits)
    )
    hot_keys_df, metrics = materialise_with_metrics(
        splits_per_key.filter("pieces > 1"), keys=F.count("*")
    )
    return HotKeys(key, hot_keys_df) if metrics["keys"] else None
