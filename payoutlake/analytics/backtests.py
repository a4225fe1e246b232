"""Backtests of stock screen returns."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payoutlake.functions.trailing import before
from payoutlake.layers.silver import KEY_COLUMNS
from payoutlake.operators.timeline import aggregate_as_of
from payoutlake.sources.scratch import materialise


def build_grower_return_indexes(
    growth: DataFrame, closes: DataFrame, end_date: date
) -> DataFrame:
    """Build month-end total-return indexes for consistent dividend growers and for all other payers.

    A symbol is bought at its last December close, provided it has paid a dividend that year by then. Its latest
    `growth` row determines the portfolio. Positions are equally weighted and held through the next year without
    reinvestment. If a symbol is no longer priced, its last close is forward-filled to avoid survivorship bias.
    """
    growth_status = F.struct("ex_year", "is_consistent_grower").alias("row")
    payments = growth.dropna(subset=KEY_COLUMNS).select(
        "symbol", F.col("ex_date").alias("day"), "dividend_adj", growth_status
    )
    prices = closes.select("symbol", F.col("price_date").alias("day"), "close_price")
    events = materialise(payments.unionByName(prices, allowMissingColumns=True))
    income = F.zeroifnull(F.col("income"))
    price = F.last("close_price", ignorenulls=True)

    december_groups = events.filter(
        "close_price is not null and month(day) = 12"
    ).groupBy("symbol", F.year("day"))
    entry_aggs = {
        "entry": price,
        "income": F.sum("dividend_adj"),
        "latest": F.last("row", ignorenulls=True),
    }
    entry_dates = december_groups.agg(F.max("day").alias("day")).select("symbol", "day")
    entries = aggregate_as_of(entry_dates, events, ["symbol"], "day", entry_aggs)
    month_ends = F.explode(
        F.array(*(F.last_day(F.add_months("day", months)) for months in range(1, 13)))
    )
    holdings = entries.filter("latest.ex_year = year(day)").select(
        "symbol",
        "entry",
        income.alias("earlier_income"),
        "latest.is_consistent_grower",
        month_ends.alias("day"),
    )

    month_end_aggs = {"price": price, "income": F.sum("dividend_adj")}
    valuations = aggregate_as_of(
        holdings.filter(F.col("day") <= end_date),
        events.drop("row"),
        ["symbol"],
        "day",
        month_end_aggs,
    )
    return_factor = (F.col("price") + income - F.col("earlier_income")).cast(
        "double"
    ) / F.col("entry")
    portfolios = valuations.groupBy(
        "is_consistent_grower", F.col("day").alias("month_end")
    ).agg(F.count("*").alias("members"), F.avg(return_factor).alias("year_factor"))
    window = Window.partitionBy("is_consistent_grower").orderBy("month_end")
    prior_years_factor = F.product(
        F.when(F.month("month_end") == 12, F.col("year_factor"))
    ).over(before(window))
    return portfolios.withColumn(
        "index_level",
        100 * F.col("year_factor") * F.coalesce(prior_years_factor, F.lit(1.0)),
    )
