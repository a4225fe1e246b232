"""Queries that train and apply the models on a data directory. The last complete year is held out for evaluation."""

from pyspark.sql import DataFrame, SparkSession

from payoutlake.defaults import REPORT_YEAR
from payoutlake.layers.dataset import Dataset
from payoutlake.layers.gold import build_dividend_growth
from payoutlake.models import imputation, outlook, peers, spikes


def cut_risk_scores(
    spark: SparkSession, data_dir: str, base_year: int = REPORT_YEAR - 1
) -> DataFrame:
    """Return each payer's probability of a cut in the year after `base_year`, with the actual outcome."""
    scores = outlook.predict_cut_risk(Dataset(spark, data_dir).payments(), base_year)
    return scores.withColumnRenamed("total", f"total_{base_year}")


def annual_dividend_forecast(
    spark: SparkSession, data_dir: str, base_year: int = REPORT_YEAR - 1
) -> DataFrame:
    """Return each payer's forecast and actual totals for the year after `base_year`."""
    forecasts = outlook.forecast_annual_totals(
        Dataset(spark, data_dir).payments(), base_year
    )
    return forecasts.toDF(
        "symbol",
        f"total_{base_year}",
        f"total_{base_year + 1}",
        f"forecast_{base_year + 1}",
    )


def similar_payers(
    spark: SparkSession, data_dir: str, last_year: int = REPORT_YEAR
) -> DataFrame:
    """Return each symbol's five nearest peers by recent dividend growth."""
    return peers.find_growth_peers(Dataset(spark, data_dir).payments(), last_year)


def payer_segments(
    spark: SparkSession,
    data_dir: str,
    last_year: int = REPORT_YEAR,
    count: int = 6,
    tasks: int = 8,
) -> DataFrame:
    """Cluster payers by yield, growth and payment frequency into peer groups for screening."""
    return peers.cluster_profiles(
        peers.build_payer_profiles(Dataset(spark, data_dir).payments(), last_year),
        count,
        tasks=tasks,
    )


def frequency_imputation(
    spark: SparkSession, data_dir: str, held_out_from: int = REPORT_YEAR
) -> DataFrame:
    """Impute a regular frequency for payments that lack one, so that they can be projected."""
    return imputation.impute_frequencies(
        Dataset(spark, data_dir).payments(), held_out_from
    )


def payment_date_imputation(
    spark: SparkSession, data_dir: str, held_out_from: int = REPORT_YEAR
) -> DataFrame:
    """Impute missing payment dates so that those dividends can be included in the calendar."""
    return imputation.impute_payment_dates(
        Dataset(spark, data_dir).payments(), held_out_from
    )


def special_dividend_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find special dividends that the feed labels as regular."""
    return spikes.find_special_dividends(Dataset(spark, data_dir).payments())


def amount_unit_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find amounts reported in the wrong unit, which the quality flag does not catch."""
    return spikes.find_unit_errors(Dataset(spark, data_dir).payments())


def regular_dividend_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the growth table from regular payments only, avoiding the false raises and cuts caused by spikes."""
    return build_dividend_growth(
        spikes.get_regular_payments(Dataset(spark, data_dir).payments())
    )
