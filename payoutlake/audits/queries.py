"""Audit queries over a data directory. The landing table is used as bronze, since the initial load copies it."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from payoutlake.audits import deliveries, gates, history, records, sketches
from payoutlake.defaults import REPORT_DATE
from payoutlake.layers.bronze import build_bronze, filter_new_batches
from payoutlake.layers.dataset import Dataset
from payoutlake.layers.silver import (
    build_silver,
    changed_since_watermark,
    high_watermark,
)
from payoutlake.plans.queries import silver_incremental_merge
from payoutlake.sources.warehouse import Warehouse

QUARTER_STARTS = (date(2025, 4, 1), date(2025, 7, 1), date(2025, 10, 1))


def quarantine_unreadable_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine landed rows that fail parsing and return their unparseable values."""
    warehouse = Warehouse.temporary(spark)
    quarantine = warehouse.table("quarantined_rows")
    gates.quarantine_rows(
        Dataset(spark, data_dir).landed(), quarantine, warehouse.table("accepted_rows")
    )
    return gates.find_unparseable_values(quarantine.read())


def strict_batch_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batch's validation result, where a single invalid row rejects the batch."""
    warehouse = Warehouse.temporary(spark)
    verdicts = warehouse.table("batch_verdicts")
    gates.validate_and_write_batches(
        Dataset(spark, data_dir).landed(), verdicts, warehouse.table("accepted_rows")
    )
    return verdicts.read()


def declared_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicates of bronze's declared key and flag those with conflicting values."""
    return deliveries.find_key_violations(Dataset(spark, data_dir).landed())


def lost_rows_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the delivery's rows by outcome, including those dropped by the batch filter or the watermark."""
    dataset = Dataset(spark, data_dir)
    bronze = dataset.landed()
    # Deduplication always keeps the latest row per key, so after a full build silver has the same watermark as bronze.
    return deliveries.count_delivery_outcomes(
        dataset.delivery(), bronze, high_watermark(bronze)
    )


def silver_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inserts, updates and redeliveries in the next incremental merge."""
    dataset = Dataset(spark, data_dir)
    bronze = dataset.landed()
    new_rows = changed_since_watermark(
        build_bronze(filter_new_batches(dataset.delivery(), bronze)),
        high_watermark(bronze),
    )
    return deliveries.build_change_feed(build_silver(bronze), build_silver(new_rows))


def symbol_coverage(
    spark: SparkSession,
    data_dir: str,
    today: date = REPORT_DATE,
    stale_before: date = date(2025, 11, 1),
) -> DataFrame:
    """Reconcile the feed's symbols with the securities table."""
    dataset = Dataset(spark, data_dir)
    return deliveries.classify_symbol_coverage(
        dataset.landed(), dataset.securities(), today, stale_before
    )


def silver_as_known_at(
    spark: SparkSession, data_dir: str, days: Sequence[date] = QUARTER_STARTS
) -> DataFrame:
    """Return point-in-time snapshots of silver, without look-ahead bias."""
    return history.build_point_in_time_snapshots(
        Dataset(spark, data_dir).landed(), days
    )


def record_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each dividend record with its validity period."""
    return history.build_version_history(Dataset(spark, data_dir).landed())


def source_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dividends with conflicting values across sources."""
    return history.find_source_conflicts(Dataset(spark, data_dir).landed())


def source_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each source on completeness, timeliness and reliability."""
    return history.score_sources(Dataset(spark, data_dir).landed())


def silver_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare silver with a full rebuild after incrementally merging the next delivery."""
    return history.detect_drift(
        silver_incremental_merge(spark, data_dir),
        Dataset(spark, data_dir).landed_with_delivery(),
    )


def quality_flag_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data quality flag reasons by year and source."""
    return records.count_flag_reasons(Dataset(spark, data_dir).silver())


def missed_payment_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each symbol's payment series."""
    return records.find_payment_gaps(Dataset(spark, data_dir).silver())


def moved_ex_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dividends duplicated in silver under two ex-dates."""
    return records.find_shifted_date_duplicates(Dataset(spark, data_dir).payments())


def yield_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each symbol's outlier yields, such as a percentage sent instead of a ratio."""
    return records.find_yield_outliers(Dataset(spark, data_dir).payments())


def audit_sample(
    spark: SparkSession, data_dir: str, size: int = 25, seed: int = 7
) -> DataFrame:
    """Return a reproducible stratified sample of silver for manual review."""
    return records.stratified_sample(Dataset(spark, data_dir).silver(), size, seed)


def approx_feed_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct symbols and dividends per ingestion date, and cumulative distinct dividends."""
    return sketches.estimate_daily_cardinality(Dataset(spark, data_dir).landed())


def heavy_redelivered_keys(
    spark: SparkSession, data_dir: str, share: float = 0.001
) -> DataFrame:
    """Find the heavy-hitter dividend keys whose redeliveries bloat bronze."""
    return sketches.find_heavy_hitters(Dataset(spark, data_dir).landed(), share)
