"""Entry points that run the warehouse jobs on a data directory against a temporary warehouse.

Each returns its job's output without the load timestamp columns. For jobs with two runs, the first reads the landing
table and the second reads it with the next delivery appended, so they serve as a dry run of a delivery or a repair.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from payoutlake.defaults import REPORT_DATE, REPORT_YEAR
from payoutlake.layers.bronze import REQUIRED_COLUMNS
from payoutlake.layers.dataset import Dataset
from payoutlake.operators.checks import check_not_null
from payoutlake.plans import repairs
from payoutlake.plans.refresh import load_bronze, load_gold, load_silver, refresh
from payoutlake.plans.summaries import compute_control_totals
from payoutlake.sources.catalog import build_data_dictionary
from payoutlake.sources.inputs import LEGACY_LANDING
from payoutlake.sources.scratch import materialise
from payoutlake.sources.warehouse import (
    DIVIDEND_GROWTH,
    GOLD_LOADED_AT,
    PAYOUT_CALENDAR,
    SILVER_LOADED_AT,
    YIELD_HISTORY,
    Warehouse,
)

# Date of the scheduled run that ingests the next delivery.
NEXT_RUN_DATE = date(2026, 1, 15)


def build_all_layers(
    spark: SparkSession, data_dir: str, today: date = REPORT_DATE
) -> DataFrame:
    """Run the initial load and return control totals for all five tables."""
    warehouse = Warehouse.temporary(spark)
    refresh(Dataset(spark, data_dir).landed(), warehouse, today)
    return compute_control_totals(warehouse)


def refresh_all_layers(
    spark: SparkSession, data_dir: str, today: date = NEXT_RUN_DATE
) -> DataFrame:
    """Run the initial load and a scheduled refresh, then return control totals for all five tables."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    refresh(data.landed(), warehouse, REPORT_DATE)
    refresh(data.landed_with_delivery(), warehouse, today)
    return compute_control_totals(warehouse)


def publish_catalog_tables(
    spark: SparkSession, data_dir: str, schema: str = "payoutlake_dry_run"
) -> DataFrame:
    """Publish all five tables to the catalog in an initial and a scheduled run, then return their data dictionary."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    refresh(data.landed(), warehouse, REPORT_DATE, catalog_schema=schema)
    refresh(
        data.landed_with_delivery(), warehouse, NEXT_RUN_DATE, catalog_schema=schema
    )
    return materialise(build_data_dictionary(spark, schema))


def bronze_initial_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all landing rows unchanged into a new bronze table and return it."""
    return _build_bronze_warehouse(
        spark, Dataset(spark, data_dir).landed()
    ).bronze.read()


def bronze_append_new_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bronze table after a second run appends the batches not yet loaded."""
    data = Dataset(spark, data_dir)
    return _build_bronze_warehouse(
        spark, data.landed(), data.landed_with_delivery()
    ).bronze.read()


def bronze_schema_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bronze table after an append evolves it from the legacy schema to the current one."""
    data = Dataset(spark, data_dir)
    return _build_bronze_warehouse(
        spark, data.table(LEGACY_LANDING), data.landed()
    ).bronze.read()


def bronze_not_null_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the not-null checks on the stored bronze table and return the results."""
    return check_not_null(bronze_initial_load(spark, data_dir), REQUIRED_COLUMNS)


def bronze_append_missing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append delivery rows whose row key is missing from bronze and return the appended rows."""
    data = Dataset(spark, data_dir)
    return repairs.append_missing_rows(
        data.delivery(), _build_bronze_warehouse(spark, data.landed()).bronze
    )


def silver_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver table after a full refresh from bronze."""
    warehouse = _build_bronze_warehouse(spark, Dataset(spark, data_dir).landed())
    load_silver(warehouse.bronze.read(), warehouse.silver, full_refresh=True)
    return _read_silver(warehouse)


def silver_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver table after a second run upserts the bronze rows newer than its watermark."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    for landing_df in (data.landed(), data.landed_with_delivery()):
        load_bronze(landing_df, warehouse.bronze)
        load_silver(warehouse.bronze.read(), warehouse.silver)
    return _read_silver(warehouse)


def silver_merge_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver table after merging the full delivery, including late-arriving rows, with its existing rows."""
    data = Dataset(spark, data_dir)
    warehouse = _build_silver_warehouse(data)
    repairs.merge_late_rows(data.delivery(), warehouse.silver)
    return _read_silver(warehouse)


def silver_replay_years(
    spark: SparkSession,
    data_dir: str,
    first_year: int = REPORT_YEAR - 1,
    last_year: int = REPORT_YEAR,
) -> DataFrame:
    """Return the silver table after rebuilding a range of years from the landing history plus the delivery."""
    data = Dataset(spark, data_dir)
    warehouse = _build_silver_warehouse(data)
    repairs.replay_years(
        data.landed_with_delivery(), warehouse.silver, first_year, last_year
    )
    return _read_silver(warehouse)


def silver_retract_source(
    spark: SparkSession, data_dir: str, source: str = "backup_api"
) -> DataFrame:
    """Retract `source` from silver and return the outcome for each of its records."""
    data = Dataset(spark, data_dir)
    return repairs.retract_source(
        data.landed(), _build_silver_warehouse(data).silver, source
    )


def gold_yield_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold table of rolling dividend and yield metrics."""
    return _build_gold_table(Dataset(spark, data_dir), YIELD_HISTORY)


def gold_dividend_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold table of period-over-period, year-over-year and five-year dividend growth."""
    return _build_gold_table(Dataset(spark, data_dir), DIVIDEND_GROWTH)


def gold_payout_calendar(
    spark: SparkSession, data_dir: str, today: date = REPORT_DATE
) -> DataFrame:
    """Build the gold calendar of known payments and projected next payments."""
    return _build_gold_table(Dataset(spark, data_dir), PAYOUT_CALENDAR, today)


def gold_refresh_changed_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dividend growth table after recomputing the symbols changed by the delivery."""
    data = Dataset(spark, data_dir)
    warehouse = _build_silver_warehouse(data)
    load_gold(warehouse, tables=[DIVIDEND_GROWTH])
    merged = repairs.merge_late_rows(data.delivery(), warehouse.silver)
    repairs.refresh_changed_symbols(warehouse, DIVIDEND_GROWTH, merged)
    return warehouse.table(DIVIDEND_GROWTH).read().drop(GOLD_LOADED_AT)


def _build_bronze_warehouse(spark: SparkSession, *runs: DataFrame) -> Warehouse:
    warehouse = Warehouse.temporary(spark)
    for landing_df in runs:
        load_bronze(landing_df, warehouse.bronze)
    return warehouse


def _build_silver_warehouse(data: Dataset) -> Warehouse:
    # Bronze is a copy of the landing table after the initial load, so silver-only jobs can skip the bronze load.
    warehouse = Warehouse.temporary(data.spark)
    load_silver(data.landed(), warehouse.silver)
    return warehouse


def _read_silver(warehouse: Warehouse) -> DataFrame:
    return warehouse.silver.read().drop(SILVER_LOADED_AT)


def _build_gold_table(data: Dataset, name: str, today: date | None = None) -> DataFrame:
    warehouse = _build_silver_warehouse(data)
    load_gold(warehouse, today, [name])
    return warehouse.table(name).read().drop(GOLD_LOADED_AT)
