"""Historical and forecast dividend income for portfolios."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payoutlake.analytics.calendars import horizon_end_date, project_payments
from payoutlake.functions.parsing import TOTAL_TYPE
from payoutlake.functions.trailing import cumulative_window
from payoutlake.layers.silver import KEY_COLUMNS, filter_after_earliest_date
from payoutlake.operators.joins import salted_join
from payoutlake.operators.skew import find_hot_keys
from payoutlake.portfolio.holdings import (
    CASH_TYPE,
    POSITION_KEY,
    compute_entitlements,
    compute_holdings,
    compute_open_positions,
)


def compute_income_received(
    payments: DataFrame, trades: DataFrame, today: date
) -> DataFrame:
    """Compute each portfolio's monthly income paid before `today`, on shares held at the start of each ex-date."""
    relevant_payments = filter_after_earliest_date(payments, trades, "trade_date")
    paid = relevant_payments.filter(F.col("payment_date") < today).select(
        *KEY_COLUMNS, _pay_month(), "dividend_adj"
    )
    entitlements = compute_entitlements(
        compute_holdings(trades), paid, F.col("ex_date"), today
    )
    monthly_income = entitlements.groupBy("portfolio_id", "pay_month").agg(
        F.count("*").alias("payment_count"),
        F.count_distinct("symbol").alias("symbol_count"),
        F.sum(F.col("shares_held") * F.col("dividend_adj")).alias("income"),
    )
    year_window = Window.partitionBy("portfolio_id", F.year("pay_month")).orderBy(
        "pay_month"
    )
    return monthly_income.withColumn(
        "year_to_date", F.sum("income").over(cumulative_window(year_window))
    )


def forecast_income(
    payments: DataFrame, trades: DataFrame, today: date, months: int = 12
) -> DataFrame:
    """Forecast each portfolio's monthly income from confirmed and projected payments, assuming no further trades."""
    upcoming = payments.filter(
        F.col("payment_date").between(today, horizon_end_date(today, months))
    )
    confirmed = upcoming.select(
        *KEY_COLUMNS, _pay_month(), F.col("dividend_adj").alias("confirmed")
    )
    projected = project_payments(payments, today, months).select(
        *KEY_COLUMNS, _pay_month(), F.col("expected_amount").alias("projected")
    )
    cash_flows = confirmed.unionByName(projected, allowMissingColumns=True)
    entitlements = compute_entitlements(
        compute_holdings(trades), cash_flows, F.least("ex_date", F.lit(today)), today
    )

    def sum_income(status: str) -> Column:
        return (
            F.zeroifnull(F.sum(F.col("shares_held") * F.col(status)))
            .cast(CASH_TYPE)
            .alias(f"{status}_income")
        )

    return entitlements.groupBy("portfolio_id", "pay_month").agg(
        sum_income("confirmed"),
        sum_income("projected"),
        F.count_distinct("symbol").alias("symbol_count"),
    )


def compute_yield_on_cost(
    payments: DataFrame, trades: DataFrame, today: date
) -> DataFrame:
    """Compute last calendar year's dividends as a percentage of cost for each position open at the start of `today`."""
    last_year_payments = payments.filter(F.col("ex_year") == today.year - 1)
    dividends = last_year_payments.groupBy("symbol").agg(
        F.sum("dividend_adj").alias("paid")
    )
    positions = compute_open_positions(trades.filter(F.col("trade_date") < today))
    joined = salted_join(
        positions,
        dividends,
        ["symbol"],
        find_hot_keys(trades, ["symbol"]),
        "portfolio_id",
        "left",
    )
    annual_dividend = F.zeroifnull("paid").cast(TOTAL_TYPE)
    cost = F.col("cost_basis")
    return joined.select(
        *POSITION_KEY,
        "shares_held",
        "open_lots",
        cost,
        annual_dividend.alias("annual_dividend"),
        F.when(
            cost > 0, F.col("shares_held").cast("double") * annual_dividend * 100 / cost
        ).alias("yield_on_cost_pct"),
    )


def _pay_month() -> Column:
    return F.trunc("payment_date", "month").alias("pay_month")
