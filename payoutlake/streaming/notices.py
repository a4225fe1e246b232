"""Streaming notifications for feed consumers: restated amounts, announced dividends and each symbol's next payment."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payoutlake.analytics.calendars import next_payments
from payoutlake.functions.growth import growth_pct
from payoutlake.layers.silver import KEY_COLUMNS, clean_and_cast, enrich, payments
from payoutlake.plans.repairs import merge_late_rows
from payoutlake.portfolio.holdings import (
    CASH_TYPE,
    compute_entitlements,
    compute_holdings,
)
from payoutlake.sources.merge import stage_changes, unseen
from payoutlake.sources.table import StreamProgress
from payoutlake.sources.warehouse import (
    ANNOUNCEMENTS,
    HOLDER_NOTICES,
    NEXT_PAYMENTS,
    RESTATEMENT_ALERTS,
    Warehouse,
)
from payoutlake.streaming.sinks import TableStream

# Silver columns required by the restatement alerts.
SILVER_LOOKUP_COLUMNS = (*KEY_COLUMNS, "ex_year", "dividend_raw", "_ingested_at")


def alert_on_restatements(
    landed: DataFrame, warehouse: Warehouse, silver: DataFrame
) -> TableStream:
    """Append one alert for each new declared amount of a dividend already in `silver` from an earlier delivery.

    `silver` is static and is read for every micro-batch, so pass a materialised copy of its `SILVER_LOOKUP_COLUMNS`.
    """
    table = warehouse.table(RESTATEMENT_ALERTS)
    alert_keys = [*KEY_COLUMNS, "new_amount"]
    lookup_df = silver.select(
        *KEY_COLUMNS,
        "ex_year",
        F.col("dividend_raw").alias("old_amount"),
        "_ingested_at",
    )
    change_pct = growth_pct(F.col("new_amount"), F.col("old_amount")).alias(
        "change_pct"
    )

    def write_batch(batch_df: DataFrame, progress: StreamProgress) -> None:
        amounts_df = batch_df.groupBy(*alert_keys).agg(
            F.max("_ingested_at").alias("stated_at")
        )
        # Including the year in the join key enables partition pruning on silver.
        joined_df = amounts_df.withColumn("ex_year", F.year("ex_date")).join(
            lookup_df, [*KEY_COLUMNS, "ex_year"]
        )
        restated_df = joined_df.filter(
            "new_amount != old_amount and stated_at > _ingested_at"
        )
        table.append(
            unseen(
                table,
                restated_df.select(*alert_keys, "old_amount", change_pct, "ex_year"),
                alert_keys,
            ),
            progress,
        )

    reported_df = clean_and_cast(landed).select(
        *KEY_COLUMNS, F.col("dividend_raw").alias("new_amount"), "_ingested_at"
    )
    return TableStream(reported_df, table, write_batch)


def notify_holders(
    landed: DataFrame, warehouse: Warehouse, trades: DataFrame, today: date
) -> TableStream:
    """Append one notice per holder and distinct amount for each dividend with an ex-date on or after `today`.

    The announcements table records the micro-batch in which each announcement first appeared, so deduplication never
    has to read the notices table.
    """
    table = warehouse.table(HOLDER_NOTICES)
    announcements_table = warehouse.table(ANNOUNCEMENTS)
    holdings = compute_holdings(trades).lasting_until(today).materialised()
    announcement_keys = [*KEY_COLUMNS, "dividend_adj"]
    expected_cash = (F.col("shares_held") * F.col("dividend_adj")).cast(CASH_TYPE)

    def write_batch(batch_df: DataFrame, progress: StreamProgress) -> None:
        batch_key = F.lit(f"{progress.stream}/{progress.batch}")
        announcements_table.append(
            unseen(
                announcements_table, batch_df.distinct(), announcement_keys
            ).withColumn("first_seen_in", batch_key)
        )
        new_announcements_df = announcements_table.read().filter(
            (F.col("ex_year") >= today.year) & (F.col("first_seen_in") == batch_key)
        )
        entitlements_df = compute_entitlements(
            holdings,
            new_announcements_df.drop("first_seen_in"),
            F.col("ex_date"),
            today,
        )
        table.append(
            entitlements_df.withColumn("expected_cash", expected_cash), progress
        )

    upcoming_df = payments(enrich(clean_and_cast(landed))).filter(
        F.col("ex_date") >= today
    )
    return TableStream(
        upcoming_df.select(*announcement_keys, "ex_year"), table, write_batch
    )


def track_next_payments(landed: DataFrame, warehouse: Warehouse) -> TableStream:
    """Upsert landed rows into silver and refresh each symbol's latest payment and projected next payment.

    A correction can invalidate the latest payment, so the symbols in each micro-batch are recomputed from silver.
    Symbols with no remaining payments are deleted. Only the affected symbol ranges are read and rewritten.
    """
    table = warehouse.table(NEXT_PAYMENTS)

    def write_batch(batch_df: DataFrame, progress: StreamProgress) -> None:
        merge_late_rows(batch_df, warehouse.silver)
        if not table.exists():
            table.overwrite(next_payments(warehouse.silver.read()), progress)
            return
        affected_symbols_df, partitions = stage_changes(
            table, clean_and_cast(batch_df).select("symbol").distinct()
        )
        unchanged_df = table.read(partitions).join(
            affected_symbols_df, "symbol", "left_anti"
        )
        recomputed_df = next_payments(
            warehouse.silver.read(partitions).join(
                affected_symbols_df, "symbol", "left_semi"
            )
        )
        table.replace_partitions(
            unchanged_df.unionByName(recomputed_df), partitions, progress
        )

    return TableStream(landed, table, write_batch)
