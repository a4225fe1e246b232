"""Entry points for running analytics queries against a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from payoutlake.analytics import (
    backtests,
    calendars,
    growth,
    identity,
    market,
    pages,
    splits,
    yields,
)
from payoutlake.defaults import REPORT_DATE, REPORT_YEAR
from payoutlake.layers.dataset import Dataset
from payoutlake.layers.gold import (
    build_dividend_growth,
    build_payout_calendar,
    build_yield_history,
)
from payoutlake.layers.silver import filter_cash_payments
from payoutlake.sources.warehouse import Warehouse

YEAR_END = date(REPORT_YEAR, 12, 31)


def annual_dividend_totals(
    spark: SparkSession, data_dir: str, last_year: int = REPORT_YEAR
) -> DataFrame:
    """Return dividend totals and year-over-year growth by symbol and calendar year."""
    return growth.compute_annual_growth(Dataset(spark, data_dir).payments(), last_year)


def aristocrat_streaks(
    spark: SparkSession, data_dir: str, last_year: int = REPORT_YEAR
) -> DataFrame:
    """Return each symbol's current and longest streak of increasing annual totals."""
    return growth.compute_growth_streaks(Dataset(spark, data_dir).payments(), last_year)


def consecutive_raises(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count consecutive raises at each payment. Unlike the gold layer's cumulative count, this count resets."""
    return growth.compute_raise_streaks(Dataset(spark, data_dir).payments())


def date_matched_yoy_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute growth over the payment closest to a year earlier, so gaps and frequency changes don't shift the base."""
    return growth.compute_date_matched_growth(Dataset(spark, data_dir).payments())


def cuts_and_recoveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dividend cuts of 20% or more and their recovery times."""
    return growth.cuts(Dataset(spark, data_dir).payments())


def payer_lifecycle_events(
    spark: SparkSession, data_dir: str, today: date = REPORT_DATE
) -> DataFrame:
    """Return initiations, suspensions, resumptions and frequency changes of regular dividends."""
    return growth.detect_lifecycle_events(
        filter_cash_payments(Dataset(spark, data_dir).silver()), today
    )


def compounder_screen(
    spark: SparkSession, data_dir: str, today: date = REPORT_DATE, count: int = 100
) -> DataFrame:
    """Return the top consistent growers by five-year CAGR that are still paying and growing their dividend."""
    dataset = Dataset(spark, data_dir)
    return market.get_top_compounders(
        dataset.silver(), dataset.securities(), today, count
    )


def grower_screen_backtest(
    spark: SparkSession, data_dir: str, last_day: date = YEAR_END
) -> DataFrame:
    """Return monthly total-return indexes for consistent growers and for all other payers."""
    dataset = Dataset(spark, data_dir)
    return backtests.build_grower_return_indexes(
        build_dividend_growth(dataset.silver()), dataset.closes(), last_day
    )


def sector_growth_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each symbol's five-year CAGR with its sector peers for each year."""
    dataset = Dataset(spark, data_dir)
    return market.rank_growth_by_sector(
        build_dividend_growth(dataset.silver()), dataset.securities()
    )


def raise_cut_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count market-wide raises, holds and cuts by year and sector, with subtotals."""
    dataset = Dataset(spark, data_dir)
    return market.compute_market_breadth(
        build_dividend_growth(dataset.silver()), dataset.securities()
    )


def payment_lag_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact percentiles of the declaration, record and payment lags."""
    return market.compute_lag_percentiles(Dataset(spark, data_dir).silver())


def approx_yield_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate market-wide yield quantiles by year and frequency."""
    return market.estimate_yield_quantiles(Dataset(spark, data_dir).silver())


def trailing_yield_on_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date-based trailing twelve-month (TTM) dividend and yield at each close."""
    dataset = Dataset(spark, data_dir)
    return yields.compute_trailing_yields(dataset.payments(), dataset.closes())


def top_yielders_per_index(
    spark: SparkSession, data_dir: str, day: date = YEAR_END, count: int = 10
) -> DataFrame:
    """Return the symbols with the highest trailing yields in each stock index."""
    dataset = Dataset(spark, data_dir)
    return yields.get_top_yielders(
        dataset.payments(), dataset.closes(), dataset.securities(), day, count
    )


def income_return_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's annual price return, income return and total-return index."""
    dataset = Dataset(spark, data_dir)
    return yields.compute_yearly_returns(dataset.payments(), dataset.closes())


def monthly_yield_trend(
    spark: SparkSession, data_dir: str, last_day: date = YEAR_END
) -> DataFrame:
    """Resample the yield history to month ends for trend charts."""
    return yields.resample_yields_to_month_end(
        build_yield_history(Dataset(spark, data_dir).silver()), last_day
    )


def split_adjusted_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dividends adjusted for recorded splits, including rows normally excluded by the quality flag."""
    dataset = Dataset(spark, data_dir)
    return splits.adjust_for_splits(dataset.silver(), dataset.table("share_splits"))


def split_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mismatches between the splits implied by the feed and the recorded corporate actions."""
    return splits.find_split_mismatches(split_adjusted_history(spark, data_dir))


def twelve_month_projection(
    spark: SparkSession, data_dir: str, today: date = REPORT_DATE
) -> DataFrame:
    """Return all projected payments for the next twelve months."""
    return calendars.project_payments(Dataset(spark, data_dir).payments(), today)


def projection_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest fixed-interval, constant-amount projections against historical payments."""
    return calendars.compute_projection_errors(Dataset(spark, data_dir).payments())


def business_day_calendar(
    spark: SparkSession, data_dir: str, today: date = REPORT_DATE
) -> DataFrame:
    """Return the payout calendar with business-day settlement dates."""
    dataset = Dataset(spark, data_dir)
    calendar = build_payout_calendar(dataset.silver(), today)
    return calendars.build_settlement_calendar(
        calendar, dataset.securities(), dataset.table("market_holidays")
    )


def ticker_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each retired ticker to its current ticker."""
    return identity.resolve_ticker_lineage(
        Dataset(spark, data_dir).table("ticker_changes")
    )


def history_across_renames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return continuous dividend growth histories across ticker changes."""
    return identity.compute_growth_across_renames(
        Dataset(spark, data_dir).payments(), ticker_lineage(spark, data_dir)
    )


def duplicate_listing_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group listings of the same payer so that screens can deduplicate them."""
    return identity.group_duplicate_listings(Dataset(spark, data_dir).payments())


def symbol_page_export(
    spark: SparkSession, data_dir: str, today: date = REPORT_DATE
) -> DataFrame:
    """Export one JSON document per symbol and read the result back."""
    dataset = Dataset(spark, data_dir)
    return pages.export_pages(
        dataset.silver(), dataset.securities(), today, Warehouse.temporary(spark)
    ).read()
