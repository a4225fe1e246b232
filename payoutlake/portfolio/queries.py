"""Portfolio reports that run against a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from payoutlake.analytics.growth import sum_payments_by_year
from payoutlake.defaults import REPORT_DATE
from payoutlake.layers.dataset import Dataset
from payoutlake.models.outlook import predict_cut_risk
from payoutlake.portfolio import exposure, income, returns
from payoutlake.sources.scratch import materialise


def portfolio_income_received(
    spark: SparkSession, data_dir: str, today: date = REPORT_DATE
) -> DataFrame:
    """Return each portfolio's monthly dividend income."""
    dataset = Dataset(spark, data_dir)
    return income.compute_income_received(dataset.payments(), dataset.trades(), today)


def portfolio_cashflow_forecast(
    spark: SparkSession, data_dir: str, today: date = REPORT_DATE
) -> DataFrame:
    """Return each portfolio's confirmed and projected dividend cash flows for the next twelve months."""
    dataset = Dataset(spark, data_dir)
    return income.forecast_income(dataset.payments(), dataset.trades(), today)


def portfolio_yield_on_cost(
    spark: SparkSession, data_dir: str, today: date = REPORT_DATE
) -> DataFrame:
    """Return each open position's dividend yield on the cost basis of its remaining shares."""
    dataset = Dataset(spark, data_dir)
    return income.compute_yield_on_cost(dataset.payments(), dataset.trades(), today)


def portfolio_income_exposure(
    spark: SparkSession, data_dir: str, today: date = REPORT_DATE
) -> DataFrame:
    """Return each portfolio's income concentration and exposure to cuts, based on last year's dividends."""
    dataset = Dataset(spark, data_dir)
    last_year = today.year - 1
    payments = materialise(
        dataset.payments().select(
            "symbol", "ex_date", "ex_year", "dividend_adj", "yield_pct"
        )
    )
    totals = sum_payments_by_year(payments.filter(payments.ex_year == last_year))
    payers = totals.join(
        predict_cut_risk(payments, last_year).select("symbol", "cut_probability"),
        "symbol",
        "left",
    )
    return exposure.compute_income_exposure(payers, dataset.trades(), today)


def dividend_reinvestment(
    spark: SparkSession, data_dir: str, stake: int = 10_000
) -> DataFrame:
    """Return the final value of investing `stake` in each symbol with dividends reinvested."""
    dataset = Dataset(spark, data_dir)
    return returns.simulate_reinvestment(dataset.payments(), dataset.closes(), stake)


def purchase_annual_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the annualised return of each purchase, including dividends."""
    dataset = Dataset(spark, data_dir)
    return returns.compute_purchase_returns(
        dataset.payments(), dataset.closes(), dataset.trades()
    )
