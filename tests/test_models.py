"""Tests for model accuracy on held-out data and for data leakage."""

import math
from collections import defaultdict
from datetime import timedelta
from decimal import Decimal
from statistics import mean, median

import numpy as np
import pytest
from pyspark.sql import functions as F

from payoutlake.layers.dataset import Dataset
from payoutlake.layers.gold import build_dividend_growth
from payoutlake.models import imputation, outlook, peers, spikes
from payoutlake.sources.scratch import materialise
from tests.rows import (
    row_multiset,
    column,
    collect_dicts,
    record,
    make_payment_series,
    make_silver_df,
)


@pytest.fixture(scope="module")
def payments(spark, medium_dir):
    return materialise(Dataset(spark, medium_dir).payments())


def override_column_from_2025(payments, column_name, value):
    return payments.withColumn(
        column_name,
        F.when(F.col("ex_year") >= 2025, value).otherwise(F.col(column_name)),
    ).repartition(3)


def values_by_key(rows, column_name):
    return {(row["symbol"], row.get("ex_date")): row[column_name] for row in rows}


def test_cut_risk_ranks_actual_cuts_higher_without_leakage(payments):
    scores = collect_dicts(outlook.predict_cut_risk(payments, 2024))
    positives, negatives = (
        [row["cut_probability"] for row in scores if row["was_cut"] is outcome]
        for outcome in (True, False)
    )
    assert all(0 <= probability <= 1 for probability in positives + negatives)
    assert (
        mean(positive > negative for positive in positives for negative in negatives)
        > 0.7
    )
    masked_scores = collect_dicts(
        outlook.predict_cut_risk(
            payments.filter("ex_year <= 2024").repartition(3), 2024
        )
    )
    assert values_by_key(masked_scores, "cut_probability") == values_by_key(
        scores, "cut_probability"
    )


def test_forecasts_beat_naive_baseline_without_leakage(payments):
    forecasts = collect_dicts(outlook.forecast_annual_totals(payments, 2024))

    def median_abs_log_error(column_name):
        ratios = [
            float(row[column_name]) / float(row["next_total"])
            for row in forecasts
            if row["next_total"]
        ]
        return median(abs(math.log(ratio)) for ratio in ratios)

    assert median_abs_log_error("forecast") < 0.5 * median_abs_log_error("total")
    masked_forecasts = collect_dicts(
        outlook.forecast_annual_totals(
            override_column_from_2025(payments, "dividend_adj", Decimal(7)), 2024
        )
    )
    assert values_by_key(masked_forecasts, "forecast") == values_by_key(
        forecasts, "forecast"
    )


def test_outlook_models_handle_empty_training_set(spark):
    short_history_df = make_silver_df(
        spark, *make_payment_series([1] * 8, start="2023-01-10", ratio=None)
    )
    assert list(row_multiset(outlook.predict_cut_risk(short_history_df, 2024))) == [
        ("AAA", 4, True, 0.0)
    ]
    assert list(
        row_multiset(outlook.forecast_annual_totals(short_history_df, 2024))
    ) == [("AAA", 4, None, 4.0)]


def test_frequency_imputation_is_accurate_without_leakage(payments):
    predictions = collect_dicts(imputation.impute_frequencies(payments, 2025))
    assert (
        len(predictions)
        == payments.filter("frequency_days is null or ex_year >= 2025").count()
    )
    assert (
        mean(
            row["predicted_frequency"] == row["frequency"]
            for row in predictions
            if row["held_out"]
        )
        > 0.95
    )
    masked_predictions = collect_dicts(
        imputation.impute_frequencies(
            override_column_from_2025(payments, "frequency", "Annual"), 2025
        )
    )
    assert values_by_key(masked_predictions, "predicted_frequency") == values_by_key(
        predictions, "predicted_frequency"
    )


def test_payment_date_imputation_beats_median_baseline_without_leakage(payments):
    predictions = collect_dicts(imputation.impute_payment_dates(payments, 2025))
    assert (
        len(predictions)
        == payments.filter("payment_date is null or ex_year >= 2025").count()
    )
    assert all(
        row["predicted_payment_date"]
        == row["ex_date"] + timedelta(row["predicted_days"])
        for row in predictions
    )
    baseline = (
        payments.filter("ex_year < 2025").agg(F.median("days_to_payment")).first()[0]
    )
    pairs = [(row["days_to_payment"], row["predicted_days"]) for row in predictions]
    held_out = [
        (actual, predicted) for actual, predicted in pairs if actual is not None
    ]
    assert median(
        abs(actual - predicted) for actual, predicted in held_out
    ) < 0.3 * median(abs(actual - baseline) for actual, _ in held_out)
    masked_predictions = collect_dicts(
        imputation.impute_payment_dates(
            override_column_from_2025(payments, "days_to_payment", 99), 2025
        )
    )
    assert values_by_key(masked_predictions, "predicted_days") == values_by_key(
        predictions, "predicted_days"
    )


def test_imputation_for_single_payment_uses_fallbacks_and_skips_weekends(spark):
    saturday = "2025-03-01"
    single_payment = record("LONE", saturday, frequency=None)
    for history, frequency, days in (
        ([], "Quarterly", 2),
        (make_payment_series([1] * 3, frequency="Annual"), "Annual", 10),
    ):
        silver_df = make_silver_df(spark, single_payment, *history)
        assert column(
            imputation.impute_frequencies(silver_df, 2025), "predicted_frequency"
        ) == [frequency]
        assert column(
            imputation.impute_payment_dates(silver_df, 2025), "predicted_days"
        ) == [days]


def test_growth_peers_match_brute_force_nearest_neighbours(payments):
    annual_totals = defaultdict(lambda: np.zeros(6))
    for row in collect_dicts(payments.filter("ex_year between 2020 and 2025")):
        annual_totals[row["symbol"]][row["ex_year"] - 2020] += float(
            row["dividend_adj"]
        )
    growth_vectors = {
        symbol: np.diff(np.log(totals))
        for symbol, totals in annual_totals.items()
        if totals.all()
    }
    actual = row_multiset(peers.find_growth_peers(payments, 2025))
    assert (
        len({(symbol, peer) for symbol, _, peer, _ in actual if peer != symbol})
        == 5 * len(growth_vectors)
        == actual.total()
    )
    for symbol, rank, peer, distance in actual:
        sorted_distances = sorted(
            math.dist(growth_vectors[symbol], vector)
            for vector in growth_vectors.values()
        )
        assert [distance] * 2 == pytest.approx(
            [
                sorted_distances[rank],
                math.dist(growth_vectors[symbol], growth_vectors[peer]),
            ],
            abs=1e-6,
        )


def test_clusters_are_compact_and_deterministic(payments):
    clustered = collect_dicts(
        peers.cluster_profiles(peers.build_payer_profiles(payments, 2025))
    )
    points = np.array(
        [[row[feature] for feature in peers.PROFILE_FEATURES] for row in clustered]
    )
    points, labels = (points - points.mean(0)) / points.std(0), np.array(
        [row["segment"] for row in clustered]
    )
    assert set(labels) == set(range(6))
    squared_distances = np.array(
        [((points - points[labels == label].mean(0)) ** 2).sum(1) for label in range(6)]
    )
    assert (squared_distances.argmin(0) == labels).mean() >= 0.98
    assert squared_distances[labels, range(len(labels))].sum() < 0.4 * (points**2).sum()
    reclustered = collect_dicts(
        peers.cluster_profiles(
            peers.build_payer_profiles(payments.repartition(5), 2025).repartition(3)
        )
    )
    assert values_by_key(reclustered, "segment") == values_by_key(clustered, "segment")


def test_profile_features_match_expected_values_and_clustering_spans_partitions(
    spark, payments
):
    rows = [
        record("A", "2020-03-01", 1),
        *make_payment_series([1, 1], "A", "2025-01-10"),
        record("B", "2020-03-01", 100),
    ]
    profiles = collect_dicts(
        peers.build_payer_profiles(
            make_silver_df(spark, *rows, record("B", "2025-03-01", 1)), 2025
        ).orderBy("symbol")
    )
    feature_values = [
        row[feature] for row in profiles for feature in peers.PROFILE_FEATURES
    ]
    assert feature_values == pytest.approx(
        [math.log(2), math.log(2) / 5, math.log(2), 0, -0.5, 0]
    )
    assert (
        len(
            row_multiset(
                peers.cluster_profiles(
                    peers.build_payer_profiles(payments, 2025), starts=1
                ).select(F.spark_partition_id())
            )
        )
        == 8
    )


def test_identical_payers_share_a_segment(spark):
    rows = [
        record(symbol, f"{year}-03-01") for symbol in "ABC" for year in (2020, 2025)
    ]
    clustered_df = peers.cluster_profiles(
        peers.build_payer_profiles(
            make_silver_df(spark, *rows, record("YOUNG", "2025-03-01")), 2025
        )
    )
    assert row_multiset(clustered_df, "segment") == {(0,): 3}


def test_special_dividends_are_detected_when_labels_are_masked(payments):
    is_labelled = F.col("frequency").eqNullSafe("Special")
    modal_frequency_df = (
        payments.groupBy("symbol").agg(F.mode("frequency_days").alias("usual")).dropna()
    )
    masked_df = payments.join(modal_frequency_df, "symbol").withColumn(
        "frequency_days",
        F.when(is_labelled, F.col("usual")).otherwise(F.col("frequency_days")),
    )
    detection_counts = row_multiset(
        spikes.find_special_dividends(masked_df).select(
            is_labelled.alias("is_labelled")
        )
    )
    assert detection_counts[True,] > 0.9 * masked_df.filter(is_labelled).count()
    assert detection_counts[False,] < 0.005 * masked_df.count()


def test_spikes_are_classified_by_yield_and_level_shifts_are_ignored(spark):
    rows = make_payment_series([1, 1, 3, 1, 1, 1, 100, 1, 1, 2, 2, 2, 4])
    rows[2]["yield"] = "0.03"
    silver_df = make_silver_df(spark, *rows, record("LONE"))
    assert list(
        row_multiset(
            spikes.find_special_dividends(silver_df), "dividend_adj", "usual_amount"
        )
    ) == [(3, 1)]
    assert list(
        row_multiset(
            spikes.find_unit_errors(silver_df), "dividend_adj", "likely_amount"
        )
    ) == [(100, 1)]
    growth_df = build_dividend_growth(spikes.get_regular_payments(silver_df))
    assert column(growth_df.filter("qoq_growth_pct != 0"), "qoq_growth_pct") == [
        100,
        100,
    ]


def test_regular_growth_rate_is_unaffected_by_unit_errors_and_special_dividends(spark):
    rows = make_payment_series(
        [Decimal("1.1") ** (quarter // 4) for quarter in range(20)]
    )
    rows[6] |= dict.fromkeys(["adjDividend", "dividend"], "110")
    rows[9] |= dict.fromkeys(["adjDividend", "dividend"], "5") | {
        "frequency": "Special"
    }
    rows[14] |= dict.fromkeys(["adjDividend", "dividend"], "4") | {"yield": "0.03"}
    off_cycle_special = record(date="2016-02-01", amount=3, frequency="Special")
    growth_df = build_dividend_growth(
        spikes.get_regular_payments(make_silver_df(spark, *rows, off_cycle_special))
    )
    assert column(growth_df, "yoy_growth_pct") == [None] * 4 + [10] * 16


@pytest.mark.parametrize(
    ("amount", "frequency", "slips"),
    [(25, "Quarterly", 0), (100, "Special", 0), (100, "Quarterly", 1)],
)
def test_unit_error_without_yield_requires_power_of_ten_and_no_special_label(
    spark, amount, frequency, slips
):
    rows = make_payment_series([1, 1, 1, amount, 1, 1], ratio=None)
    rows[3]["frequency"] = frequency
    assert spikes.find_unit_errors(make_silver_df(spark, *rows)).count() == slips
