"""Unit tests for the bronze, silver and gold transformations, using small hand-built inputs."""

from collections import Counter
from decimal import Decimal

import pytest

from payoutlake.layers.bronze import build_bronze, find_missing_rows, filter_new_batches
from payoutlake.layers.gold import (
    build_dividend_growth,
    build_payout_calendar,
    build_yield_history,
)
from payoutlake.layers.silver import (
    build_silver,
    changed_since_watermark,
    high_watermark,
)
from tests.rows import (
    at,
    row_multiset,
    column,
    day,
    collect_dicts,
    landed,
    record,
    make_payment_series,
    make_silver_df,
)


def test_bronze_preserves_raw_records(spark):
    raw_df = landed(
        spark,
        record(" a ", "", "1,0"),
        record(None, None, _ingested_at=None),
        record(),
        record(),
    )
    assert row_multiset(build_bronze(raw_df).drop("_ingested_date")) == row_multiset(
        raw_df
    )


@pytest.mark.parametrize(
    ("stored", "taken"),
    [
        ([], ["old", "new", None]),
        (["old"], ["new"]),
        (["OLD"], ["old", "new"]),
        ([None], []),
    ],
)
def test_filter_new_batches_follows_sql_not_in_semantics(spark, stored, taken):
    incoming_df = landed(
        spark, *(record(_batch_id=batch_id) for batch_id in ("old", "new", None))
    )
    bronze_df = landed(spark, *(record(_batch_id=batch_id) for batch_id in stored))
    assert row_multiset(
        filter_new_batches(incoming_df, bronze_df), "_batch_id"
    ) == Counter(zip(taken))


def test_find_missing_rows_matches_on_raw_key(spark):
    bronze_df = landed(spark, record(), record(_batch_id=None))
    missing_rows = [record("aaa"), record("aaa"), record(date=None, _batch_id=None)]
    incoming_df = landed(
        spark, record(amount="9"), record(_batch_id=None), *missing_rows
    )
    assert row_multiset(find_missing_rows(incoming_df, bronze_df)) == row_multiset(
        landed(spark, *missing_rows)
    )


def test_deduplication_keeps_latest_record_even_if_flagged_and_breaks_ties_deterministically(
    spark,
):
    rows = [
        record("A", amount="1"),
        record(" a", amount="-2", _ingested_at=at(seconds=1)),
        record("A", amount="3", _ingested_at=None),
        record("B", amount="4", _batch_id="b2"),
        record("B", amount="5"),
        record(None, "N/A", amount="6"),
        record(None, None, amount=None),
    ]
    for ordered_rows in (rows, rows[::-1]):
        assert column(
            build_silver(landed(spark, *ordered_rows)), "dividend_adj", "symbol"
        ) == [6, -2, 4]


def test_dq_flag_is_set_for_each_rule_violation_but_not_for_missing_values(spark):
    flagged = [
        {"adjDividend": "0.1"},
        {"ratio": "0.000000001"},
        {"amount": "0"},
        {"paymentDate": "2024-02-29"},
    ]
    passing = [
        {"adjDividend": "0.250"},
        {"amount": None},
        {"ratio": "NaN"},
        {"paymentDate": "2024-03-01"},
    ]
    silver_df = make_silver_df(
        spark, *(record(str(i), **fields) for i, fields in enumerate(flagged + passing))
    )
    assert column(silver_df, "dq_flag", "symbol") == [True] * 4 + [False] * 4


def test_date_lags_are_relative_to_ex_date(spark):
    silver_df = make_silver_df(
        spark,
        record(
            declarationDate="2024-02-10",
            recordDate="2024-03-03",
            paymentDate="2024-03-15",
        ),
    )
    assert list(
        row_multiset(
            silver_df, "declaration_to_ex_lag", "ex_to_record_lag", "days_to_payment"
        )
    ) == [(20, 2, 14)]


def test_strict_parsing_reports_invalid_value_and_accepts_blanks(spark):
    assert (
        len(
            collect_dicts(
                build_silver(landed(spark, record(recordDate=" ")), strict=True)
            )
        )
        == 1
    )
    with pytest.raises(Exception, match="unreadable recordDate: soon"):
        collect_dicts(
            build_silver(landed(spark, record(recordDate="soon")), strict=True)
        )


def test_watermark_is_exclusive_and_has_default(spark):
    timestamps = [None, at(), at(microseconds=1)]
    bronze_df = build_bronze(
        landed(spark, *(record(_ingested_at=ts) for ts in timestamps))
    )
    for last_ingested_at, expected in ((at(), timestamps[2:]), (None, timestamps[1:])):
        watermark = high_watermark(
            make_silver_df(spark, record(_ingested_at=last_ingested_at))
        )
        assert (
            column(
                changed_since_watermark(bronze_df, watermark),
                "_ingested_at",
                "_ingested_at",
            )
            == expected
        )


def test_yield_windows_count_unflagged_rows_regardless_of_frequency(spark):
    rows = make_payment_series([1, 2, -5, None, 4, 8], step=30, frequency="Monthly")
    for row, ratio in zip(
        rows, ["0.01", "0.02", "0.5", None, "0.06", "0.01"], strict=True
    ):
        row["yield"] = ratio
    history = (
        build_yield_history(make_silver_df(spark, *rows))
        .orderBy("ex_date")
        .toArrow()
        .to_pydict()
    )
    assert history["ttm_dividend_adj"] == [1, 3, 3, 7, 14]
    assert history["yield_ma_4q"] == [1, 1.5, 1.5, 3, 3]
    assert history["yield_ma_8q"] == [None, None, None, 3, 2.5]
    assert history["yield_min_8q"] == [None, None, None, 1, 1]
    assert history["yield_max_8q"] == [None, None, None, 6, 6]


def test_lag_offsets_depend_on_current_row_frequency(spark):
    lag_by_frequency = {
        "Monthly": 12,
        "Quarterly": 4,
        "Semi-annual": 2,
        "Annual": 1,
        "Weekly": 4,
        None: 4,
    }
    rows = []
    for frequency in lag_by_frequency:
        rows += make_payment_series(range(1, 62), symbol=str(frequency))
        rows[-1]["frequency"] = frequency
    latest_df = build_dividend_growth(make_silver_df(spark, *rows)).filter(
        "dividend_adj = 61"
    )
    actual = set(
        row_multiset(
            latest_df,
            "frequency",
            "prev_dividend_adj",
            "yoy_prev_dividend_adj",
            "five_yr_prev_dividend_adj",
        )
    )
    assert actual == {
        (frequency, 60, 61 - lag, 61 - 5 * lag)
        for frequency, lag in lag_by_frequency.items()
    }


def test_cumulative_increases_persist_after_cut_and_flag_consistent_grower_at_twenty(
    spark,
):
    growth = (
        build_dividend_growth(
            make_silver_df(spark, *make_payment_series([2, 3, *range(1, 21)]))
        )
        .orderBy("ex_date")
        .toArrow()
        .to_pydict()
    )
    assert growth["cumulative_increases"] == [0, 1, *range(1, 21)]
    assert growth["is_consistent_grower"] == [False] * 21 + [True]


@pytest.mark.parametrize(
    ("today", "days_left"),
    [("2024-02-29", [1]), ("2024-03-01", [0]), ("2024-03-02", [])],
)
def test_calendar_projects_one_payment_from_latest_record_with_payment_date(
    spark, today, days_left
):
    silver_df = make_silver_df(
        spark,
        record(
            "A",
            "2024-01-20",
            "0.3",
            paymentDate="2024-01-31",
            declarationDate="2024-01-01",
            frequency="Monthly",
        ),
        record("A", "2024-02-20"),
        record("B", "2024-01-20", paymentDate="2024-01-31"),
        record("B", "2024-02-20", paymentDate="2024-02-28", frequency="Special"),
    )
    entries = row_multiset(build_payout_calendar(silver_df, day(today)))
    projection = (
        "A",
        day("2024-02-19"),
        day("2024-03-01"),
        None,
        Decimal("0.3"),
        "Monthly",
        30,
        False,
        True,
    )
    assert [entry for entry in entries if entry[-2]] == [
        (*projection, days) for days in days_left
    ]
    assert entries.total() == 4 + len(days_left)
