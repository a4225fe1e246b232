"""Tests for the analytics: hand-computed edge cases and error bounds of approximate results."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import timedelta
from decimal import Decimal

import pytest

from payoutlake.analytics import backtests, calendars, growth, market, splits, yields
from payoutlake.layers.dataset import Dataset
from payoutlake.layers.gold import build_dividend_growth, build_payout_calendar
from payoutlake.layers.silver import filter_cash_payments, filter_unflagged
from payoutlake.sources.inputs import SCHEMAS
from tests.rows import (
    row_multiset,
    column,
    day,
    collect_dicts,
    make_dataframe,
    record,
    make_payment_series,
    make_silver_df,
)


def test_aristocrat_requires_25_years_of_growth_and_missing_year_resets_streak(spark):
    years = {
        "A": range(2000, 2027),
        "B": range(2001, 2026),
        "C": [2010, 2011, 2013, 2014],
        "D": [2025],
    }
    payments_df = make_silver_df(
        spark,
        *(
            record(symbol, f"{year}-06-01", year)
            for symbol in years
            for year in years[symbol]
        ),
    )
    assert sorted(row_multiset(growth.compute_growth_streaks(payments_df, 2025))) == [
        ("A", 25, 25, 2025, True),
        ("B", 24, 24, 2025, False),
        ("C", 0, 1, 2014, False),
        ("D", 0, 0, None, False),
    ]


def test_date_matched_growth_uses_nearest_prior_year_payment_and_earlier_on_ties(spark):
    latest_date = day("2024-06-01")
    days_back = {
        "A": [370, 360],
        "B": [371, 360],
        "C": [410],
        "D": [411, 319],
        "E": [320],
    }
    rows = [
        record(symbol, latest_date - timedelta(offset), offset)
        for symbol in days_back
        for offset in days_back[symbol]
    ]
    rows += [record(symbol, latest_date, 1) for symbol in days_back]
    matched_df = growth.compute_date_matched_growth(
        make_silver_df(spark, *rows)
    ).filter("dividend_adj = 1")
    assert column(matched_df, "base_dividend_adj", "symbol") == [
        370,
        360,
        410,
        None,
        320,
    ]


def test_days_to_recover_ignores_earlier_payments_and_spans_further_cuts(spark):
    amounts = [5, 10, 8, 9, 9, 9, 9, 9, 2, 9, 9, 9, 10, "8.01", 1]
    assert column(
        growth.cuts(make_silver_df(spark, *make_payment_series(amounts))),
        "days_to_recover",
    ) == [10 * 91, 91, None]


def test_trailing_yield_includes_payment_for_exactly_one_year(spark):
    ex_date = day("2024-03-01")
    close_prices = [
        ("AAA", ex_date + timedelta(days), Decimal(50)) for days in (-1, 0, 364, 365)
    ]
    yields_df = yields.compute_trailing_yields(
        make_silver_df(spark, record(date=ex_date)),
        make_dataframe(spark, SCHEMAS["close_prices"], close_prices),
    )
    assert column(yields_df, "ttm_yield_pct", "price_date") == [0, 0.5, 0.5, 0]


def test_projection_drops_payers_after_two_intervals_and_preserves_step_numbers(spark):
    today = day("2026-01-01")
    rows = [
        record(
            str(days_ago), "2025-01-01", paymentDate=str(today - timedelta(days_ago))
        )
        for days_ago in (182, 183)
    ]
    assert sorted(
        row_multiset(
            calendars.project_payments(make_silver_df(spark, *rows), today),
            "symbol",
            "step",
        )
    ) == [("182", step) for step in (2, 3, 4, 5, 6)]


def test_settlement_skips_holidays_before_and_after_weekend(spark):
    silver_df = make_silver_df(
        spark,
        *(
            record(symbol, paymentDate="2024-12-26")
            for symbol in ("LISTED", "UNLISTED")
        ),
    )
    securities_df = make_dataframe(
        spark, SCHEMAS["securities"], [{"symbol": "LISTED", "exchange": "EAST"}]
    )
    holidays_df = make_dataframe(
        spark,
        SCHEMAS["market_holidays"],
        [("EAST", day(f"2024-12-{n}")) for n in (26, 27, 28, 30)],
    )
    settlement_df = calendars.build_settlement_calendar(
        build_payout_calendar(silver_df, day("2026-01-01")), securities_df, holidays_df
    )
    assert column(settlement_df, "settle_date", "symbol") == [
        day("2024-12-31"),
        day("2024-12-26"),
    ]


def test_detects_unrecorded_and_unadjusted_splits_but_ignores_outlier_amount(spark):
    declared_amounts = {
        "AGREED": "222111",
        "FAULTY": "112111",
        "UNRECORDED": "222111",
        "UNADJUSTED": "111111",
    }
    rows = [
        {**row, "dividend": amount}
        for symbol, amounts in declared_amounts.items()
        for row, amount in zip(
            make_payment_series([1] * 6, symbol), amounts, strict=True
        )
    ]
    recorded_splits = [
        (symbol, day("2015-08-01"), 2, 1) for symbol in ("AGREED", "UNADJUSTED")
    ]
    adjusted_df = splits.adjust_for_splits(
        make_silver_df(spark, *rows),
        make_dataframe(spark, SCHEMAS["share_splits"], recorded_splits),
    )
    mismatches = row_multiset(
        splits.find_split_mismatches(adjusted_df),
        "symbol",
        "feed_ratio",
        "recorded_ratio",
        "finding",
    )
    assert set(mismatches) == {
        ("UNRECORDED", 2, 1, "unrecorded"),
        ("UNADJUSTED", 1, 2, "unadjusted"),
    }


def test_detects_split_mismatches_around_last_payment(spark):
    declared_amounts = {
        "AFTER": "3333",
        "BEFORE": "2221",
        "FAULTY": "1112",
        "FIRST": "2111",
        "RECORDED": "1111",
    }
    rows = [
        {**row, "dividend": amount}
        for symbol, amounts in declared_amounts.items()
        for row, amount in zip(
            make_payment_series([1] * 4, symbol), amounts, strict=True
        )
    ]
    splits_df = make_dataframe(
        spark, SCHEMAS["share_splits"], [("RECORDED", day("2020-01-01"), 4, 1)]
    )
    mismatches_df = splits.find_split_mismatches(
        splits.adjust_for_splits(make_silver_df(spark, *rows), splits_df)
    )
    assert set(row_multiset(mismatches_df.drop("ex_date"))) == {
        ("AFTER", None, 3, 1, "unrecorded"),
        ("BEFORE", day("2015-10-05"), 2, 1, "unrecorded"),
        ("RECORDED", None, 1, 4, "unadjusted"),
    }


def test_lifecycle_events_include_pre_split_payments_and_exclude_placeholder_date(
    spark,
):
    pre_split = make_payment_series([1] * 4, start="2020-01-01", dividend="2")
    post_split = make_payment_series([1] * 2, start="2021-01-01")
    extra_rows = [
        record(date="2024-01-01"),
        record(date="2024-03-01", frequency="Annual"),
        record(date="1970-01-01"),
    ]
    events_df = growth.detect_lifecycle_events(
        filter_cash_payments(
            make_silver_df(spark, *pre_split, *post_split, *extra_rows)
        ),
        day("2026-01-01"),
    )
    assert sorted(row_multiset(events_df, "event_date", "event")) == [
        (day("2020-01-01"), "initiated"),
        (day("2021-07-02"), "suspended"),
        (day("2024-01-01"), "resumed"),
        (day("2024-03-01"), "changed_frequency"),
    ]


def test_return_index_compounds_across_years_and_forward_fills_prices(spark):
    payments_df = make_silver_df(
        spark,
        *(
            record(date=date, amount=1)
            for date in ("2022-12-30", "2023-02-28", "2024-01-31")
        ),
    )
    prices = {"2022-12-01": 7, "2022-12-30": 10, "2023-12-29": 20}
    prices_df = make_dataframe(
        spark,
        SCHEMAS["close_prices"],
        [("AAA", day(date), Decimal(prices[date])) for date in prices],
    )
    index_df = backtests.build_grower_return_indexes(
        build_dividend_growth(payments_df), prices_df, day("2024-01-31")
    )
    assert column(index_df, "index_level", "month_end") == pytest.approx(
        [100, *[110] * 10, 210, 210 * 1.05]
    )


def test_yield_quantiles_are_observed_values_within_rank_error(spark, medium_dir):
    silver_df = Dataset(spark, medium_dir).silver()
    yields_by_group = defaultdict(list)
    for row in collect_dicts(
        filter_unflagged(silver_df).dropna(subset=["ex_date", "yield_pct"])
    ):
        yields_by_group[row["ex_year"], row["frequency"]].append(row["yield_pct"])
    quantiles = collect_dicts(market.estimate_yield_quantiles(silver_df, accuracy=200))
    assert len(quantiles) == len(yields_by_group)
    for row in quantiles:
        values = sorted(yields_by_group[row["ex_year"], row["frequency"]])
        assert row["n"] == len(values)
        for name, probability in market.YIELD_QUANTILES.items():
            min_rank = bisect_left(values, row[name]) + 1
            max_rank = bisect_right(values, row[name])
            tolerance = len(values) / 200 + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= probability * len(values)
                <= max_rank + tolerance
            )
