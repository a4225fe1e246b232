"""Top-N row selection, per key or overall."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_key(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_column: str = "position",
) -> DataFrame:
    """Return the first `n` rows per key by `order_by`, numbered from 1 in `rank_column`.

    Spark also applies the row-number limit before the shuffle, so each task emits at most `n` rows per key,
    regardless of skew. Null is treated like any other key value.
    """
    ranked = df.withColumn(
        rank_column, F.row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    )
    return ranked.filter(F.col(rank_column) <= n)


def first_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate on `key`, keeping the first row by `order_by`."""
    return top_n_per_key(df, key, order_by, 1, "_position").drop("_position")


def top_n_overall(
    df: DataFrame,
    order_by: Sequence[Column | str],
    n: int,
    rank_column: str = "position",
) -> DataFrame:
    """Return the first `n` rows by `order_by`, numbered from 1. At most `n` rows per task are shuffled for ranking."""
    return (
        df.orderBy(*order_by)
        .limit(n)
        .withColumn(rank_column, F.row_number().over(Window.orderBy(*order_by)))
    )
