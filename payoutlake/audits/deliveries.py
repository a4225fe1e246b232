"""Audits of feed deliveries and how incremental runs process them."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payoutlake.functions.dates import utc_midnight
from payoutlake.functions.parsing import normalise_symbol
from payoutlake.layers.bronze import (
    DECLARED_KEY,
    get_batch_ids,
    filter_new_batches,
    filter_matching_batches,
)
from payoutlake.layers.silver import KEY_COLUMNS, VALUE_COLUMNS
from payoutlake.operators.joins import join_null_safe
from payoutlake.sources.inputs import RECORD_FIELDS
from payoutlake.sources.scratch import materialise


def find_key_violations(bronze: DataFrame) -> DataFrame:
    """Return duplicated declared keys and whether their rows have conflicting values.

    Most keys are unique, so keys are first counted by hash and only rows with a duplicate hash are compared in full.
    """
    hashed = bronze.withColumn("_key_hash", F.xxhash64(*DECLARED_KEY))
    duplicate_hashes = materialise(
        hashed.groupBy("_key_hash").count().filter("count > 1").select("_key_hash")
    )
    non_key_columns = [field for field in RECORD_FIELDS if field not in DECLARED_KEY]
    variants = (
        hashed.join(duplicate_hashes, "_key_hash", "left_semi")
        .groupBy(*DECLARED_KEY, *non_key_columns)
        .count()
    )
    key_counts = variants.groupBy(*DECLARED_KEY).agg(
        F.sum("count").alias("row_count"), F.count("*").alias("variants")
    )
    return key_counts.filter("row_count > 1").withColumn(
        "conflicting", F.col("variants") > 1
    )


def count_delivery_outcomes(
    delivery: DataFrame, bronze: DataFrame, watermark: Column
) -> DataFrame:
    """Count the rows of `delivery` by batch and by their outcome in the next incremental run.

    'resent' rows are already in bronze, so no data is lost. 'no_batch_id' and 'batch_skipped' rows never reach bronze.
    'no_timestamp' and 'behind_watermark' rows reach bronze but not silver. All other rows are 'processed'.
    """
    columns = delivery.columns
    existing = (
        filter_matching_batches(bronze, delivery)
        .select(*columns)
        .distinct()
        .withColumn("is_held", F.lit(True))
    )
    new_batches = filter_new_batches(get_batch_ids(delivery), bronze).withColumn(
        "is_admitted", F.lit(True)
    )
    joined = join_null_safe(
        delivery.groupBy(*columns).count(), existing, columns, "left"
    )
    joined = join_null_safe(joined, new_batches, ["_batch_id"], "left")

    is_skipped = F.col("is_admitted").isNull()
    ingested_at = F.col("_ingested_at")
    outcome = (
        F.when(F.col("is_held"), "resent")
        .when(is_skipped & F.col("_batch_id").isNull(), "no_batch_id")
        .when(is_skipped, "batch_skipped")
        .when(ingested_at.isNull(), "no_timestamp")
        .when(ingested_at <= watermark, "behind_watermark")
        .otherwise("processed")
    )
    return joined.groupBy("_batch_id", outcome.alias("outcome")).agg(
        F.sum("count").alias("row_count"),
        F.count_distinct(normalise_symbol(F.col("symbol"))).alias("symbol_count"),
    )


def build_change_feed(silver: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the change feed for upserting `updates` into `silver`: 'insert', 'update' or 'redelivered' per row."""
    existing = silver.select(
        *KEY_COLUMNS, F.struct(*VALUE_COLUMNS, "dq_flag").alias("old")
    )
    diffs = (
        F.when(~F.col(name).eqNullSafe(F.col(f"old.{name}")), name)
        for name in VALUE_COLUMNS
    )
    is_new = F.col("old").isNull()
    changed = F.col("changed_columns")
    joined = updates.join(existing, list(KEY_COLUMNS), "left")
    compared = joined.withColumn(
        "changed_columns",
        F.when(~is_new, F.nullif(F.concat_ws(",", *diffs), F.lit(""))),
    )
    old_new_columns = [
        column
        for name in ("dividend_adj", "payment_date", "dq_flag")
        for column in (
            F.col(f"old.{name}").alias(f"old_{name}"),
            F.col(name).alias(f"new_{name}"),
        )
    ]
    change_type = (
        F.when(is_new, "insert")
        .when(changed.isNotNull(), "update")
        .otherwise("redelivered")
    )
    return compared.select(
        *KEY_COLUMNS,
        change_type.alias("change_type"),
        changed,
        *old_new_columns,
        "_batch_id",
    )


def classify_symbol_coverage(
    bronze: DataFrame, securities: DataFrame, today: date, stale_before: date
) -> DataFrame:
    """Classify each symbol in either input as 'unlisted', 'never_delivered', 'delisted', 'stale' or 'fresh'."""
    last_seen = F.col("last_ingested_at")
    delivered = (
        bronze.filter("symbol is not null")
        .groupBy(normalise_symbol(F.col("symbol")).alias("symbol"))
        .agg(
            F.count("*").alias("feed_rows"),
            F.max("_ingested_at").alias("last_ingested_at"),
        )
    )
    listed = securities.select("symbol", "delisted_on", F.lit(True).alias("is_listed"))
    status = (
        F.when(F.col("is_listed").isNull(), "unlisted")
        .when(F.col("feed_rows").isNull(), "never_delivered")
        .when(F.col("delisted_on") <= today, "delisted")
        .when(last_seen >= utc_midnight(F.lit(stale_before)), "fresh")
        .otherwise("stale")
    )
    return delivered.join(listed, "symbol", "full").select(
        "symbol",
        status.alias("status"),
        F.zeroifnull("feed_rows").alias("feed_rows"),
        last_seen,
    )
