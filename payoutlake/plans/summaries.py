"""Control totals for the warehouse tables, used to reconcile pipeline runs."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payoutlake.sources.table import Table
from payoutlake.sources.warehouse import (
    BRONZE,
    DIVIDEND_GROWTH,
    PAYOUT_CALENDAR,
    SILVER,
    YIELD_HISTORY,
    Warehouse,
)


def compute_control_totals(warehouse: Warehouse) -> DataFrame:
    """Return the row count, distinct symbol count and sum of the main amount column for each of the five tables."""

    def summarise_table(
        table_name: str, table: Table, amount_column: str | None
    ) -> DataFrame:
        amount = F.col(amount_column) if amount_column else F.lit(None).cast("decimal")
        by_symbol = (
            table.read()
            .groupBy("symbol")
            .agg(F.count("*").alias("rows"), F.sum(amount).alias("total"))
        )
        return by_symbol.agg(
            F.lit(table_name).alias("table_name"),
            F.zeroifnull(F.sum("rows")).alias("row_count"),
            F.count("symbol").alias("symbol_count"),
            F.sum("total").cast("decimal(38,6)").alias("control_total"),
        )

    summaries = [
        summarise_table(BRONZE, warehouse.bronze, None),
        summarise_table(SILVER, warehouse.silver, "dividend_adj"),
        summarise_table(
            YIELD_HISTORY, warehouse.table(YIELD_HISTORY), "ttm_dividend_adj"
        ),
        summarise_table(
            DIVIDEND_GROWTH, warehouse.table(DIVIDEND_GROWTH), "yoy_prev_dividend_adj"
        ),
        summarise_table(
            PAYOUT_CALENDAR, warehouse.table(PAYOUT_CALENDAR), "expected_amount"
        ),
    ]
    return reduce(DataFrame.unionByName, summaries)


def compute_partition_totals(warehouse: Warehouse) -> DataFrame:
    """Return the row count, distinct batch count and latest ingestion time for each bronze and silver partition."""

    def summarise_partitions(table_name: str, table: Table) -> DataFrame:
        group_keys = F.lit(table_name).alias("table_name"), F.col(
            table.partition_by
        ).cast("string").alias("partition_value")
        return (
            table.read()
            .groupBy(*group_keys)
            .agg(
                F.count("*").alias("row_count"),
                F.count_distinct("_batch_id").alias("batch_count"),
                F.max("_ingested_at").alias("last_ingested_at"),
            )
        )

    return summarise_partitions(BRONZE, warehouse.bronze).unionByName(
        summarise_partitions(SILVER, warehouse.silver)
    )
