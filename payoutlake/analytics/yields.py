"""Dividend yield and return calculations."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payoutlake.functions.growth import growth_pct, percent_of
from payoutlake.functions.parsing import TOTAL_TYPE
from payoutlake.functions.trailing import cumulative_window
from payoutlake.layers.silver import KEY_COLUMNS, filter_after_earliest_date
from payoutlake.operators.ranking import top_n_per_key
from payoutlake.operators.timeline import aggregate_as_of


def compute_trailing_yields(
    payments: DataFrame, closes: DataFrame, lookback_days: int = 365
) -> DataFrame:
    """Compute the dividend total and yield over the `lookback_days` days ending at each close.

    Each payment is added to a running sum on its ex-date and subtracted `lookback_days` later, so the per-row cost
    is no higher for daily prices than for monthly prices.
    """
    sign = F.col("step")
    in_range = filter_after_earliest_date(
        payments, closes, F.date_sub("price_date", lookback_days)
    )
    deltas = in_range.withColumn("step", F.explode(F.lit([1, -1]))).select(
        "symbol",
        F.date_add("ex_date", F.when(sign == 1, 0).otherwise(lookback_days)).alias(
            "price_date"
        ),
        sign,
        F.when(sign == 1, F.col("dividend_adj"))
        .otherwise(-F.col("dividend_adj"))
        .alias("change"),
    )
    totals = aggregate_as_of(
        closes,
        deltas,
        ["symbol"],
        "price_date",
        {"steps": F.sum(sign), "paid": F.sum("change")},
    )
    ttm_dividend = F.zeroifnull("paid").cast(TOTAL_TYPE)
    return totals.select(
        *closes.columns,
        F.zeroifnull("steps").alias("payment_count"),
        ttm_dividend.alias("ttm_dividend"),
        (ttm_dividend.cast("double") * 100 / F.col("close_price")).alias(
            "ttm_yield_pct"
        ),
    )


def get_top_yielders(
    payments: DataFrame,
    closes: DataFrame,
    securities: DataFrame,
    as_of: date,
    limit: int = 10,
) -> DataFrame:
    """Return the top `limit` trailing yields per stock index, using the month's latest close on or before `as_of`."""
    latest = get_latest_closes(
        closes.filter(F.col("price_date").between(as_of.replace(day=1), as_of)),
        "symbol",
    )
    exact_yield = (F.col("ttm_dividend") * 100 / F.col("close_price")).cast(
        "decimal(24,6)"
    )
    payers = (
        compute_trailing_yields(payments, latest)
        .filter("ttm_dividend > 0")
        .withColumn("ttm_yield_pct", exact_yield)
    )
    listed = securities.filter(
        F.col("delisted_on").isNull() | (F.col("delisted_on") > as_of)
    )
    index_code = F.explode(F.array_distinct(F.array_compact("index_codes")))
    constituents = payers.join(listed, "symbol").withColumn("index_code", index_code)
    ranked = top_n_per_key(
        constituents, ["index_code"], [F.desc("ttm_yield_pct"), "symbol"], limit
    )
    return ranked.select(
        "index_code",
        "position",
        "symbol",
        "price_date",
        "ttm_dividend",
        "ttm_yield_pct",
    )


def compute_yearly_returns(payments: DataFrame, closes: DataFrame) -> DataFrame:
    """Compute price and income returns between consecutive year-end closes, compounded into a total-return index."""
    december_closes = closes.filter(F.month("price_date") == 12).withColumn(
        "return_year", F.year("price_date")
    )
    in_range = filter_after_earliest_date(payments, december_closes, "price_date")
    payment_events = in_range.select(
        "symbol", F.col("ex_date").alias("price_date"), "dividend_adj"
    )
    year_ends = get_latest_closes(december_closes, "symbol", "return_year")
    year_ends = aggregate_as_of(
        year_ends,
        payment_events,
        ["symbol"],
        "price_date",
        {"paid": F.sum("dividend_adj")},
    )

    window = Window.partitionBy("symbol").orderBy("price_date")
    periods = year_ends.withColumns(
        {
            "start_year": F.lag("return_year").over(window),
            "start_close": F.lag("close_price").over(window),
            "dividends": (
                F.zeroifnull("paid") - F.zeroifnull(F.lag("paid").over(window))
            ).cast(TOTAL_TYPE),
        }
    )
    start = F.col("start_close")
    end = F.col("close_price")
    dividends = F.col("dividends")
    return periods.filter("start_year = return_year - 1").select(
        "symbol",
        "return_year",
        start,
        end.alias("end_close"),
        dividends,
        growth_pct(end, start).alias("price_return_pct"),
        percent_of(dividends, start).alias("income_return_pct"),
        F.product((end + dividends).cast("double") / start)
        .over(cumulative_window(window))
        .alias("total_return_index"),
    )


def resample_yields_to_month_end(
    yield_history: DataFrame, end_date: date, max_age_days: int = 400
) -> DataFrame:
    """Resample the yield history to month ends, forward-filling each row for at most `max_age_days` days."""
    next_ex_date = F.lead("ex_date").over(
        Window.partitionBy("symbol").orderBy("ex_date")
    )
    expiry_date = F.least(
        next_ex_date,
        F.date_add("ex_date", max_age_days + 1),
        F.date_add(F.lit(end_date), 1),
    )
    # The number of month ends in [ex_date, expires) equals the difference in calendar months.
    month_count = (
        (F.year("expires") - F.year("ex_date")) * 12
        + F.month("expires")
        - F.month("ex_date")
    )
    intervals = (
        yield_history.dropna(subset=KEY_COLUMNS)
        .withColumn("expires", expiry_date)
        .filter(month_count > 0)
    )
    low = F.col("yield_min_8q")
    high = F.col("yield_max_8q")
    range_position = F.try_divide(
        (F.col("yield_pct") - low).cast("double"), (high - low).cast("double")
    )
    with_position = intervals.withColumn("range_position", range_position)
    return with_position.withColumn(
        "month", F.explode(F.sequence(F.lit(0), month_count - 1))
    ).select(
        "symbol",
        F.last_day(F.add_months("ex_date", "month")).alias("month_end"),
        "ex_date",
        "yield_pct",
        "yield_ma_4q",
        "range_position",
    )


def get_latest_closes(closes: DataFrame, *keys: str) -> DataFrame:
    """Return the latest `price_date` and its `close_price` for each key."""
    return closes.groupBy(*keys).agg(
        F.max("price_date").alias("price_date"),
        F.max_by("close_price", "price_date").alias("close_price"),
    )
