"""The scheduled refresh job, which loads the landing table through bronze and silver to gold.

Each step checks its target table to choose between an initial and an incremental load, and every write is atomic, so
an interrupted run can simply be restarted.
"""

import logging
from collections.abc import Collection
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from payoutlake.layers.bronze import (
    REQUIRED_COLUMNS,
    build_bronze,
    filter_new_batches,
    exclude_sources,
)
from payoutlake.layers.gold import (
    SERIES_ORDER,
    build_dividend_growth,
    build_payout_calendar,
    build_yield_history,
)
from payoutlake.layers.silver import (
    KEY_COLUMNS,
    build_silver,
    changed_since_watermark,
    high_watermark,
    filter_unflagged,
)
from payoutlake.operators.checks import check_not_null
from payoutlake.parallel import run_concurrently
from payoutlake.session import session_settings
from payoutlake.sources.catalog import publish
from payoutlake.sources.merge import upsert
from payoutlake.sources.table import Table
from payoutlake.sources.warehouse import (
    DIVIDEND_GROWTH,
    GOLD_LOADED_AT,
    GOLD_TABLES,
    PAYOUT_CALENDAR,
    SILVER_LOADED_AT,
    YIELD_HISTORY,
    Warehouse,
)

log = logging.getLogger(__name__)

LAYERS = ("bronze", "silver", "gold")

_COLUMNS_UNUSED_IN_GOLD = (
    "record_date",
    "dividend_raw",
    "declaration_to_ex_lag",
    "ex_to_record_lag",
    "_source",
    "_batch_id",
)


def refresh(
    source: DataFrame,
    target: Warehouse,
    today: date | None = None,
    layers: Collection[str] = LAYERS,
    full_refresh: bool = False,
    strict: bool = False,
    excluded_sources: Collection[str] = (),
    catalog_schema: str | None = None,
) -> list[Row]:
    """Refresh the selected layers or individual gold tables of `target` from the landing table `source`.

    `today` is the as-of date for calendar projections and defaults to the run date. `full_refresh` rebuilds bronze and
    silver instead of loading incrementally, and `strict` fails on unparseable values. Rows from `excluded_sources`
    are loaded into bronze only. If `catalog_schema` is set, the tables are published to that schema. Returns the
    results of bronze's not-null tests, which are also logged; a failed test doesn't stop the run.
    """
    if unknown_layers := set(layers) - {*LAYERS, *GOLD_TABLES}:
        raise ValueError(
            f"unknown layers {sorted(unknown_layers)}; choose from {LAYERS + GOLD_TABLES}"
        )
    test_results = []
    if "bronze" in layers:
        load_bronze(source, target.bronze, full_refresh)
    if "bronze" in layers or "silver" in layers:
        bronze = target.bronze.read()
        test_results = report_bronze_tests(bronze)
        if "silver" in layers:
            load_silver(
                exclude_sources(bronze, excluded_sources),
                target.silver,
                full_refresh,
                strict,
            )
    if gold_tables := [
        name for name in GOLD_TABLES if "gold" in layers or name in layers
    ]:
        load_gold(target, today, gold_tables)
    if catalog_schema:
        publish(target, catalog_schema)
    return test_results


def load_bronze(
    landing_df: DataFrame, bronze: Table, full_refresh: bool = False
) -> None:
    """Append new batches to `bronze`, or overwrite it with all rows on an initial load or full refresh."""
    if full_refresh or not bronze.exists():
        bronze.overwrite(build_bronze(landing_df))
    else:
        bronze.append(build_bronze(filter_new_batches(landing_df, bronze.read())))


def report_bronze_tests(bronze: DataFrame) -> list[Row]:
    """Run and log the not-null tests. Returns one row per test."""
    test_results = check_not_null(bronze, REQUIRED_COLUMNS).collect()
    for column, row_count, null_count, passed in test_results:
        level = logging.INFO if passed else logging.WARNING
        log.log(
            level, "bronze: %s is null in %d of %d rows", column, null_count, row_count
        )
    return test_results


def load_silver(
    bronze: DataFrame, silver: Table, full_refresh: bool = False, strict: bool = False
) -> None:
    """Upsert rows ingested after silver's high watermark, or rebuild silver on an initial load or full refresh.

    Late-arriving rows with an older ingest timestamp are skipped, and rows with a null key are inserted alongside
    their earlier versions. `repairs.merge_late_rows` handles both cases.
    """
    if full_refresh or not silver.exists():
        silver.overwrite(
            with_load_timestamp(build_silver(bronze, strict), SILVER_LOADED_AT)
        )
    else:
        changed_rows = changed_since_watermark(bronze, high_watermark(silver.read()))
        upsert(
            silver,
            with_load_timestamp(build_silver(changed_rows, strict), SILVER_LOADED_AT),
            KEY_COLUMNS,
        )


def load_gold(
    warehouse: Warehouse,
    today: date | None = None,
    tables: Collection[str] = GOLD_TABLES,
) -> None:
    """Rebuild the given gold tables from the stored silver table, sorted by symbol and ex-date."""
    # Range partitioning by symbol satisfies both the windows and the output file order with a single shuffle.
    partitioned = (
        filter_unflagged(warehouse.silver.read())
        .drop(*_COLUMNS_UNUSED_IN_GOLD, SILVER_LOADED_AT)
        .repartitionByRange("symbol")
    )
    silver = partitioned.sortWithinPartitions("symbol", *SERIES_ORDER)

    def load_table(name: str) -> None:
        warehouse.table(name).overwrite(build_gold_rows(name, silver, today))

    if len(tables) > 1:
        # Cache to share the shuffle and sort across tables. Lineage is kept for recomputation after executor loss.
        with session_settings(
            warehouse.spark,
            {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"},
        ):
            silver.persist().count()
    try:
        run_concurrently(
            warehouse.spark, *(partial(load_table, name) for name in tables)
        )
    finally:
        silver.unpersist()


def build_gold_rows(
    name: str, silver: DataFrame, today: date | None = None
) -> DataFrame:
    """Build the rows of the gold table `name`, including the load timestamp."""
    builders = {
        YIELD_HISTORY: build_yield_history,
        DIVIDEND_GROWTH: build_dividend_growth,
        PAYOUT_CALENDAR: partial(build_payout_calendar, today=today),
    }
    return with_load_timestamp(builders[name](silver), GOLD_LOADED_AT)


def with_load_timestamp(df: DataFrame, column: str) -> DataFrame:
    """Add the load timestamp to `df` as `column`."""
    return df.withColumn(column, F.current_timestamp())
