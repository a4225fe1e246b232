"""Audits of the bronze history that silver's deduplication drops: past states, restatements and source conflicts."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payoutlake.functions.dates import utc_midnight
from payoutlake.functions.quality import quality_flag
from payoutlake.layers.silver import (
    KEY_COLUMNS,
    DEDUP_ORDER_COLUMNS,
    VALUE_COLUMNS,
    dedup_sort_order,
    clean_and_cast,
)
from payoutlake.operators.ranking import first_per_key
from payoutlake.operators.sequences import collapse_runs
from payoutlake.operators.skew import find_hot_keys

# A change in any of these columns creates a new record version. Yield is excluded as it moves with the share price.
VERSIONED_COLUMNS = ("dividend_adj", "dividend_raw", "payment_date", "frequency")


def build_point_in_time_snapshots(
    bronze: DataFrame, as_of_dates: Collection[date]
) -> DataFrame:
    """Reconstruct silver as of the start of each day in `as_of_dates`, in UTC.

    Each row is ranked only once, in the first snapshot after its ingestion. The latest record per key is then carried
    forward until it is superseded, so the shuffle size doesn't grow with the number of snapshots.
    """
    as_of_dates = sorted(set(as_of_dates))
    ingested_at = F.col("_ingested_at")
    cutoffs = [utc_midnight(F.lit(day)) for day in as_of_dates]
    first_snapshot = F.coalesce(
        *(
            F.when(ingested_at < cutoff, index)
            for index, cutoff in enumerate(cutoffs, 1)
        )
    )
    eligible = clean_and_cast(bronze.filter(ingested_at < cutoffs[-1])).withColumn(
        "first", first_snapshot
    )
    latest = first_per_key(eligible, [*KEY_COLUMNS, "first"], dedup_sort_order())
    superseded_at = F.lead("first", default=len(as_of_dates) + 1).over(
        Window.partitionBy(*KEY_COLUMNS).orderBy("first")
    )
    return latest.withColumn("reign", superseded_at - F.col("first")).select(
        F.explode(F.slice(F.lit(as_of_dates), "first", "reign")).alias("known_at"),
        *KEY_COLUMNS,
        "payment_date",
        "dividend_adj",
        "dividend_raw",
        "yield_pct",
        "frequency",
        quality_flag().alias("dq_flag"),
        ingested_at,
    )


def build_version_history(bronze: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each dividend, with each version's validity period and delivery count."""
    typed = clean_and_cast(bronze)
    # Sample before filtering so that only the sampled rows are parsed.
    hot_keys = find_hot_keys(typed, KEY_COLUMNS)
    deliveries = typed.dropna(subset=[*KEY_COLUMNS, "_ingested_at"])
    return collapse_runs(
        deliveries,
        KEY_COLUMNS,
        "_ingested_at",
        VERSIONED_COLUMNS,
        dedup_sort_order(),
        hot_keys,
    ).select(
        *KEY_COLUMNS,
        F.col("run").cast("int").alias("version"),
        *VERSIONED_COLUMNS,
        F.col("since").alias("valid_from"),
        F.col("until").alias("valid_to"),
        F.col("length").alias("deliveries"),
    )


def find_source_conflicts(bronze: DataFrame) -> DataFrame:
    """Return dividends whose declared amount or payment date differs across the latest records of each source."""
    source_key = [*KEY_COLUMNS, "_source"]
    latest = first_per_key(
        clean_and_cast(bronze).dropna(subset=source_key), source_key, dedup_sort_order()
    )
    compared = latest.groupBy(*KEY_COLUMNS).agg(
        F.count("*").alias("source_count"),
        F.min("dividend_raw").alias("min_amount"),
        F.max("dividend_raw").alias("max_amount"),
        F.min("payment_date").alias("min_payment_date"),
        F.max("payment_date").alias("max_payment_date"),
        F.max(F.struct(*DEDUP_ORDER_COLUMNS))["_source"].alias("winning_source"),
    )
    return compared.filter(
        "min_amount < max_amount or min_payment_date < max_payment_date"
    )


def score_sources(bronze: DataFrame) -> DataFrame:
    """Count each source's dividends, and how many were exclusive to it, delivered first, restated or overruled.

    A source is `overruled` when its latest declared amount differs from the one silver keeps after deduplication.
    """
    per_source = (
        clean_and_cast(bronze)
        .dropna(subset=KEY_COLUMNS)
        .groupBy(*KEY_COLUMNS, "_source")
        .agg(
            F.min("_ingested_at").alias("first_at"),
            (F.min("dividend_raw") < F.max("dividend_raw")).alias("is_restated"),
            F.max(F.struct(*DEDUP_ORDER_COLUMNS)).alias("latest"),
        )
    )
    key_window = Window.partitionBy(*KEY_COLUMNS)
    indicators = {
        "alone": F.count("*").over(key_window) == 1,
        "earliest": (F.count("*").over(key_window) > 1)
        & (F.col("first_at") == F.min("first_at").over(key_window)),
        "restated": F.col("is_restated"),
        "overruled": F.col("latest.dividend_raw")
        != F.max("latest").over(key_window)["dividend_raw"],
    }
    counts = (F.count_if(name).alias(name) for name in indicators)
    return (
        per_source.withColumns(indicators)
        .groupBy("_source")
        .agg(F.count("*").alias("dividends"), *counts)
    )


def detect_drift(silver: DataFrame, landed: DataFrame) -> DataFrame:
    """Return the keys where the incrementally maintained `silver` differs from a full rebuild from `landed`.

    `finding` is 'missing', 'doubled' (duplicate key), 'orphaned' (no matching landed row) or 'outdated' (values differ).
    """
    stored = silver.select(*KEY_COLUMNS, F.struct(*VALUE_COLUMNS).alias("stored"))
    # The max of this struct is the record a rebuild keeps, so one shuffle both deduplicates and matches the two sides.
    delivered = clean_and_cast(landed).select(
        *KEY_COLUMNS, F.struct(*DEDUP_ORDER_COLUMNS).alias("record")
    )
    combined = stored.unionByName(delivered, allowMissingColumns=True)
    per_key = combined.groupBy(*KEY_COLUMNS).agg(
        F.count("stored").alias("stored_rows"),
        F.max("stored").alias("stored"),
        F.max("record").alias("record"),
    )
    record = F.col("record")
    rebuilt_values = F.struct(*(record[name].alias(name) for name in VALUE_COLUMNS))
    compared = per_key.withColumn("rebuilt", F.when(record.isNotNull(), rebuilt_values))
    finding = (
        F.when(F.col("stored_rows") == 0, "missing")
        .when(F.col("stored_rows") > 1, "doubled")
        .when(F.col("rebuilt").isNull(), "orphaned")
        .when(F.col("stored") != F.col("rebuilt"), "outdated")
    )
    return compared.filter(finding.isNotNull()).select(
        *KEY_COLUMNS,
        finding.alias("finding"),
        "stored_rows",
        F.col("rebuilt.dividend_adj").alias("rebuilt_dividend_adj"),
    )
