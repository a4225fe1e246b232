"""Build and export one document per symbol for stock detail pages."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payoutlake.layers.gold import (
    build_payout_calendar,
    with_growth_metrics,
    with_yield_metrics,
)
from payoutlake.layers.silver import filter_unflagged
from payoutlake.operators.ranking import first_per_key
from payoutlake.sources.table import Table
from payoutlake.sources.warehouse import SYMBOL_PAGES, Warehouse

LATEST_METRIC_COLUMNS = ("ttm_dividend_adj", "cagr_5y_pct", "is_consistent_grower")


def export_pages(
    silver: DataFrame, securities: DataFrame, today: date, warehouse: Warehouse
) -> Table:
    """Overwrite the warehouse's `symbol_pages` export (one JSON line per symbol) and return the table."""
    table = warehouse.table(SYMBOL_PAGES)
    table.overwrite(symbol_pages(silver, securities, today))
    return table


def symbol_pages(silver: DataFrame, securities: DataFrame, today: date) -> DataFrame:
    """Return each symbol's yield history, latest growth metrics and next payment, matching the three gold tables.

    A history has at most one entry per calendar day, which bounds the document size.
    """
    valid_rows = silver.filter("symbol is not null")
    metrics = with_yield_metrics(
        with_growth_metrics(filter_unflagged(valid_rows))
    ).filter("ex_date is not null")
    histories = metrics.groupBy("symbol").agg(
        F.max("ex_date").alias("latest_ex_date"),
        *(F.max_by(name, "ex_date").alias(name) for name in LATEST_METRIC_COLUMNS),
        F.sort_array(
            F.collect_list(F.struct("ex_date", "dividend_adj", "yield_ma_4q"))
        ).alias("history"),
    )
    upcoming = build_payout_calendar(valid_rows, today).filter(
        F.col("payment_date") >= today
    )
    next_payments = first_per_key(
        upcoming, ["symbol"], ["payment_date", "is_projected", "ex_date"]
    )
    joined = histories.join(next_payments, "symbol", "left").join(
        securities, "symbol", "left"
    )
    return joined.select(
        "symbol",
        "issuer_name",
        "latest_ex_date",
        *LATEST_METRIC_COLUMNS,
        F.col("payment_date").alias("next_payment_date"),
        F.col("expected_amount").alias("next_amount"),
        F.col("is_projected").alias("next_is_projected"),
        "history",
    )
