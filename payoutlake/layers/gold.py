"""Gold layer: rolling yields, growth rates and the payout calendar, built from unflagged silver rows.

Flagged rows are filtered out first, so they don't count towards window frames or lags. Each table needs one shuffle by
symbol, or none if silver is already partitioned by symbol.
"""

from datetime import date
from functools import cache

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from payoutlake.functions.dates import run_date
from payoutlake.functions.growth import (
    cagr_pct,
    is_consistent_grower,
    cumulative_raises,
    growth_pct,
    lag_by_years,
)
from payoutlake.functions.trailing import (
    cumulative_window,
    trailing_stats,
    trailing_mean,
    trailing_sum,
    whole,
)
from payoutlake.layers.silver import KEY_COLUMNS, filter_unflagged

ROLLING_YIELD_TYPE = "decimal(20,6)"

SERIES_ORDER = ("ex_date", "_ingested_at")


def payment_window() -> WindowSpec:
    """Return a window partitioned by symbol and ordered by ex-date, nulls first.

    Only null keys can have duplicates; ingestion time breaks those ties.
    """
    return Window.partitionBy("symbol").orderBy(*SERIES_ORDER)


def build_yield_history(silver: DataFrame) -> DataFrame:
    """Compute the trailing dividend and the rolling mean, min and max yield for each payment."""
    passthrough_columns = (
        *KEY_COLUMNS,
        "ex_year",
        "payment_date",
        "frequency",
        "dividend_adj",
        "yield_pct",
    )
    return with_yield_metrics(filter_unflagged(silver)).select(
        *passthrough_columns, *_yield_metric_columns()
    )


def build_dividend_growth(silver: DataFrame) -> DataFrame:
    """Compute period-over-period, year-over-year and five-year dividend growth for each payment."""
    return with_growth_metrics(filter_unflagged(silver)).select(
        *KEY_COLUMNS,
        "ex_year",
        "frequency",
        "dividend_adj",
        "prev_dividend_adj",
        "yoy_prev_dividend_adj",
        "five_yr_prev_dividend_adj",
        *_growth_rate_columns(),
        "is_consistent_grower",
    )


def build_payout_calendar(silver: DataFrame, today: date | None = None) -> DataFrame:
    """Build a calendar of all known payments and each symbol's next projected payment.

    The projection takes the latest payment with a non-null payment date and shifts it forward by one regular interval,
    keeping the amount. Its `days_to_payment` holds that interval. Projections before `today` (default: the run date)
    are omitted. Known payments are marked as confirmed even without a declaration date.
    """
    window = payment_window()
    interval = F.col("frequency_days")
    date_count = F.count("payment_date")
    is_base = F.col("payment_date").isNotNull() & (
        date_count.over(cumulative_window(window)) == date_count.over(whole(window))
    )
    days_left = F.datediff(
        F.date_add("payment_date", interval), F.lit(today or run_date())
    )
    projection_flags = F.when(
        F.col("_is_base") & (days_left >= 0), F.lit([False, True])
    ).otherwise(F.lit([False]))
    entries_df = (
        filter_unflagged(silver)
        .withColumn("_is_base", is_base)
        .withColumn("is_projected", F.explode(projection_flags))
    )

    is_projected = F.col("is_projected")
    offset_days = F.when(is_projected, interval).otherwise(0)
    return entries_df.select(
        "symbol",
        F.date_add("ex_date", offset_days).alias("ex_date"),
        F.date_add("payment_date", offset_days).alias("payment_date"),
        F.when(~is_projected, F.col("declaration_date")).alias("declaration_date"),
        F.col("dividend_adj").alias("expected_amount"),
        "frequency",
        F.when(is_projected, interval)
        .otherwise(F.col("days_to_payment"))
        .alias("days_to_payment"),
        (~is_projected).alias("is_confirmed"),
        is_projected,
        F.when(is_projected, days_left).alias("days_until_payment"),
    )


def with_yield_metrics(df: DataFrame) -> DataFrame:
    """Add the yield history metrics to silver rows.

    Frames are four and eight rows regardless of frequency, so they span one and two years only for quarterly payers.
    """
    return df.withColumns(_yield_metric_columns())


def with_growth_metrics(df: DataFrame) -> DataFrame:
    """Add the dividend growth metrics to silver rows."""
    growth_df = df.withColumns(_lagged_dividend_columns()).withColumns(
        _growth_rate_columns()
    )
    is_consistent = is_consistent_grower(
        F.col("cagr_5y_pct"), F.col("cumulative_increases")
    )
    return growth_df.withColumn("is_consistent_grower", is_consistent)


@cache
def _yield_metric_columns() -> dict[str, Column]:
    # All yields fit in 18 digits, the maximum precision at which Spark stores a decimal as a long.
    window = payment_window()
    yield_pct = F.col("yield_pct").cast("decimal(18,6)")
    stats = trailing_stats(yield_pct, window)
    return {
        "ttm_dividend_adj": trailing_sum(F.col("dividend_adj"), window),
        "yield_ma_4q": trailing_mean(yield_pct, window).cast(ROLLING_YIELD_TYPE),
        "yield_ma_8q": stats.mean.cast(ROLLING_YIELD_TYPE),
        "yield_min_8q": stats.low.cast(ROLLING_YIELD_TYPE),
        "yield_max_8q": stats.high.cast(ROLLING_YIELD_TYPE),
    }


@cache
def _lagged_dividend_columns() -> dict[str, Column]:
    window = payment_window()
    amount = F.col("dividend_adj")
    frequency = F.col("frequency")
    return {
        "prev_dividend_adj": F.lag(amount).over(window),
        "yoy_prev_dividend_adj": lag_by_years(amount, frequency, window, 1),
        "five_yr_prev_dividend_adj": lag_by_years(amount, frequency, window, 5),
        "_five_year_span": F.datediff(
            "ex_date", lag_by_years(F.col("ex_date"), frequency, window, 5)
        ),
    }


@cache
def _growth_rate_columns() -> dict[str, Column]:
    amount = F.col("dividend_adj")
    prev_amount = F.col("prev_dividend_adj")
    return {
        "qoq_growth_pct": growth_pct(amount, prev_amount),
        "yoy_growth_pct": growth_pct(amount, F.col("yoy_prev_dividend_adj")),
        "cagr_5y_pct": cagr_pct(
            amount, F.col("five_yr_prev_dividend_adj"), F.col("_five_year_span")
        ),
        "cumulative_increases": cumulative_raises(
            amount, prev_amount, payment_window()
        ),
    }
