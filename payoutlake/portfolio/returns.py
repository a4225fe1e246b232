"""Buy-and-hold returns for dividend-paying securities."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payoutlake.analytics.yields import get_latest_closes
from payoutlake.functions.parsing import TOTAL_TYPE
from payoutlake.functions.rates import annual_factor
from payoutlake.functions.trailing import cumulative_window
from payoutlake.layers.silver import KEY_COLUMNS, filter_after_earliest_date
from payoutlake.operators.joins import salted_join
from payoutlake.operators.skew import find_hot_keys
from payoutlake.operators.timeline import aggregate_as_of
from payoutlake.portfolio.holdings import DIVIDENDS_PER_TRADE

VALUE_TYPE = "decimal(38,6)"


def simulate_reinvestment(
    payments: DataFrame, closes: DataFrame, initial_investment: int = 10_000
) -> DataFrame:
    """Simulate an investment from each symbol's first close to its last, immediately reinvesting cash in whole shares.

    Each step depends on the cash left by the previous one, so a symbol's payments (at most one per day) are aggregated
    in date order. The arithmetic is exact; results are null if the share count overflows a bigint.
    """
    prices = closes.withColumnRenamed("price_date", "ex_date")
    latest_price = {"price": F.last("close_price", ignorenulls=True)}
    relevant_payments = filter_after_earliest_date(
        payments, closes, "price_date"
    ).select(*KEY_COLUMNS, "dividend_adj")
    priced_payments = aggregate_as_of(
        relevant_payments, prices, ["symbol"], "ex_date", latest_price
    )
    schedule = F.sort_array(
        F.collect_list(F.struct("ex_date", "dividend_adj", "price"))
    )
    schedules = (
        priced_payments.filter("price is not null")
        .groupBy("symbol")
        .agg(schedule.alias("schedule"))
    )
    periods = closes.groupBy("symbol").agg(
        F.min("price_date").alias("start_date"),
        F.max("price_date").alias("end_date"),
        F.min_by("close_price", "price_date").alias("first_close"),
        F.max_by("close_price", "price_date").alias("last_close"),
    )

    def is_in_period(payment: Column) -> Column:
        return (payment["ex_date"] > F.col("start_date")) & (
            payment["ex_date"] <= F.col("end_date")
        )

    def reinvest(acc: Column, payment: Column) -> Column:
        return _buy_whole_shares(
            acc["shares"],
            acc["cash"] + acc["shares"] * payment["dividend_adj"],
            payment["price"],
        )

    period_payments = F.coalesce(F.filter("schedule", is_in_period), F.array())
    initial_position = _buy_whole_shares(
        F.lit(0), F.lit(Decimal(initial_investment)), F.col("first_close")
    )
    investments = periods.join(schedules, "symbol", "left").withColumn(
        "applied", period_payments
    )
    shares = F.col("held.shares")
    cash = F.col("held.cash")
    return investments.withColumn(
        "held", F.aggregate("applied", initial_position, reinvest)
    ).select(
        "symbol",
        "start_date",
        "end_date",
        F.size("applied").cast("long").alias("payment_count"),
        shares,
        F.when(shares.isNotNull(), cash).cast(VALUE_TYPE).alias("cash"),
        (shares * F.col("last_close") + cash).cast(VALUE_TYPE).alias("final_value"),
    )


def compute_purchase_returns(
    payments: DataFrame, closes: DataFrame, trades: DataFrame, min_days: int = 365
) -> DataFrame:
    """Compute the annualised money-weighted return of each purchase, assuming it is held to its symbol's last close.

    Purchases held for fewer than `min_days` days are excluded. Each symbol's payments are collected into arrays in
    descending date order, and each purchase slices out the leading payments that fall after its trade date. This
    shuffles one row per purchase instead of one per purchase-payment pair.
    """
    purchases = trades.filter("shares > 0 and trade_price > 0")
    schedules = _build_payment_schedules(
        filter_after_earliest_date(payments, purchases, "trade_date"), closes, purchases
    )
    hot_keys = find_hot_keys(purchases, ["symbol"], DIVIDENDS_PER_TRADE)
    joined = salted_join(
        purchases.distinct(), schedules, ["symbol"], hot_keys, spread_by="trade_id"
    )
    trade_date = F.col("trade_date")
    payment_count = F.col("payment_count")
    eligible_purchases = joined.filter(
        F.datediff("end_date", trade_date) >= min_days
    ).withColumn(
        "payment_count", F.size(F.filter("dates", lambda ex_date: ex_date > trade_date))
    )
    cash_flow_dates = F.array_append(
        F.slice("dates", 1, payment_count), F.col("end_date")
    )
    cash_flows = F.array_append(
        F.slice("amounts", 1, payment_count), F.col("end_close").cast("double")
    )
    return eligible_purchases.select(
        "trade_id",
        "portfolio_id",
        "symbol",
        "end_date",
        payment_count.cast("long"),
        F.zeroifnull(F.get("sums", payment_count - 1))
        .cast(TOTAL_TYPE)
        .alias("dividends"),
        annual_factor(
            F.col("trade_price"), trade_date, cash_flow_dates, cash_flows
        ).alias("annual_factor"),
    )


def _buy_whole_shares(shares: Column, cash: Column, price: Column) -> Column:
    remaining_cash = cash % price
    total_shares = (
        shares + ((cash - remaining_cash) / price).cast("decimal(32,0)")
    ).try_cast("long")
    return F.struct(
        total_shares.alias("shares"), remaining_cash.cast("decimal(16,6)").alias("cash")
    )


def _build_payment_schedules(
    payments: DataFrame, closes: DataFrame, purchases: DataFrame
) -> DataFrame:
    """Return each symbol's last close and the payments between its first purchase and that close.

    Payments are in descending date order, with their running totals in `sums`.
    """
    latest_closes = get_latest_closes(closes, "symbol").toDF(
        "symbol", "end_date", "end_close"
    )
    periods = latest_closes.join(
        purchases.groupBy("symbol").agg(F.min("trade_date").alias("first_bought")),
        "symbol",
    )
    is_in_period = (F.col("ex_date") > F.col("first_bought")) & (
        F.col("ex_date") <= F.col("end_date")
    )
    dividends = payments.select(
        F.col("symbol").alias("payer"), "ex_date", "dividend_adj"
    )
    period_payments = periods.join(
        dividends, (F.col("payer") == F.col("symbol")) & is_in_period, "left"
    )

    descending_window = cumulative_window(
        Window.partitionBy("symbol").orderBy(F.desc("ex_date"))
    )
    running_totals = period_payments.withColumn(
        "since", F.sum("dividend_adj").over(descending_window)
    )
    schedule = F.sort_array(
        F.collect_list(
            F.when(is_in_period, F.struct("ex_date", "dividend_adj", "since"))
        ),
        asc=False,
    )
    return running_totals.groupBy(*latest_closes.columns).agg(
        schedule["ex_date"].alias("dates"),
        schedule["dividend_adj"].cast("array<double>").alias("amounts"),
        schedule["since"].alias("sums"),
    )
