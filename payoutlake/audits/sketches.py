"""Single-pass estimates of feed cardinality and key frequency, using sketches to avoid shuffling every key."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payoutlake.functions.dates import utc_date
from payoutlake.functions.trailing import cumulative_window
from payoutlake.layers.silver import clean_and_cast

# 2^14 registers give a HyperLogLog sketch a standard error of 0.8%.
_HLL_PRECISION_BITS = 14

# The error of a frequent-items sketch with n counters is at most this factor * row count / n.
_COUNTER_ERROR = 3.5

# The number of tasks used to merge the frequent-items sketches.
_MERGE_PARTITIONS = 256

_DATE_LENGTH = len("yyyy-MM-dd")


def estimate_daily_cardinality(bronze: DataFrame) -> DataFrame:
    """Count rows and estimate distinct symbols, dividends and cumulative dividends per ingestion date."""
    keyed = _with_dividend_key(bronze).filter("_ingested_at is not null")
    daily_sketches = keyed.groupBy(
        utc_date(F.col("_ingested_at")).alias("ingested_date")
    ).agg(
        F.count("*").alias("row_count"),
        F.hll_sketch_agg(F.xxhash64("symbol"), _HLL_PRECISION_BITS).alias("symbols"),
        F.hll_sketch_agg("key", _HLL_PRECISION_BITS).alias("keys"),
    )
    # This unpartitioned window processes only one sketch per day, regardless of feed size.
    keys_to_date = F.hll_union_agg("keys").over(
        cumulative_window(Window.orderBy("ingested_date"))
    )
    return daily_sketches.select(
        "ingested_date",
        "row_count",
        F.hll_sketch_estimate("symbols").alias("symbols_estimate"),
        F.hll_sketch_estimate("keys").alias("keys_estimate"),
        F.hll_sketch_estimate(keys_to_date).alias("keys_to_date_estimate"),
    )


def find_heavy_hitters(bronze: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return every dividend key with at least `min_share` of all rows, and none with less than half that share.

    The error in `rows_estimate` is at most `min_share * total_rows / 4`.
    """
    num_counters = F.lit(math.ceil(_COUNTER_ERROR * 4 / min_share))
    top_k = F.lit(math.ceil(2 / min_share))
    partial_sketches = (
        _with_dividend_key(bronze)
        .groupBy(F.spark_partition_id() % _MERGE_PARTITIONS)
        .agg(
            F.call_function("approx_top_k_accumulate", "key", num_counters).alias(
                "sketch"
            ),
            F.count("*").alias("rows"),
        )
    )
    # Group by a constant: in a global aggregate, a task with no sketch must still emit one, which fails in Spark.
    merged = partial_sketches.groupBy(F.lit("all")).agg(
        F.call_function("approx_top_k_combine", "sketch", num_counters).alias("sketch"),
        F.sum("rows").alias("total_rows"),
    )
    estimates = merged.select(
        F.inline(F.call_function("approx_top_k_estimate", "sketch", top_k)),
        "total_rows",
    )
    return estimates.filter(
        F.col("count") >= F.col("total_rows") * (min_share * 3 / 4)
    ).select(
        F.substr("item", F.lit(_DATE_LENGTH + 1)).alias("symbol"),
        F.substring("item", 1, _DATE_LENGTH).cast("date").alias("ex_date"),
        F.col("count").alias("rows_estimate"),
        "total_rows",
    )


def _with_dividend_key(bronze: DataFrame) -> DataFrame:
    # Sketches take a single column. The date prefix has a fixed length, so the composite key can be split again.
    typed = clean_and_cast(bronze).dropna(subset=["symbol", "ex_date"])
    return typed.withColumn("key", F.concat(F.col("ex_date").cast("string"), "symbol"))
