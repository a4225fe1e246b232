"""Test portfolio metrics against hand-computed values, or plain Python for folds and root finding SQL can't express."""

from collections import defaultdict
from decimal import Decimal
from fractions import Fraction

import pytest

from payoutlake.portfolio import exposure, holdings, income, queries, returns
from payoutlake.sources.inputs import SCHEMAS
from payoutlake.sqltext import statement
from tests.compare import run_sql
from tests.rows import (
    row_multiset,
    day,
    make_dataframe,
    landed,
    record,
    make_payment_series,
    make_silver_df,
)


def trades(spark, *entries):
    rows = [
        (trade_id, 1, "AAA", day(trade_date), shares, price)
        for trade_id, (trade_date, shares, price) in enumerate(entries)
    ]
    return make_dataframe(spark, SCHEMAS["portfolio_trades"], rows + rows[:1])


def group_by_symbol(query_name, data_dir, date_col, amount_col):
    grouped = defaultdict(list)
    for row in run_sql(statement(query_name), data_dir).sort_by(date_col).to_pylist():
        grouped[row["symbol"]].append((row[date_col], Fraction(row[amount_col])))
    return grouped


@pytest.fixture(params=["odd_dir", "small_dir"])
def market(request):
    data_dir = request.getfixturevalue(request.param)
    payments = group_by_symbol("payments", data_dir, "ex_date", "dividend_adj")
    return (
        data_dir,
        payments,
        group_by_symbol("closes", data_dir, "price_date", "close_price"),
    )


def test_income_counts_only_shares_held_before_ex_date(spark):
    payments_df = make_silver_df(
        spark, record(date="2024-03-01", paymentDate="2024-04-02")
    )
    trades_df = trades(
        spark,
        ("2022-05-05", 4, 1),
        ("2024-02-29", 4, 1),
        ("2024-03-01", -8, 1),
        ("2024-03-01", 100, 1),
    )
    income_df = income.compute_income_received(
        payments_df, trades_df, day("2026-01-01")
    )
    assert list(row_multiset(income_df, "pay_month", "income")) == [
        (day("2024-04-01"), 2)
    ]


def test_sales_are_matched_fifo_even_if_they_precede_purchases(spark):
    trades_df = trades(
        spark,
        ("2024-01-01", -12, 9),
        ("2024-02-01", 10, None),
        ("2024-03-01", 5, 2),
        ("2024-03-01", 1, 7),
    )
    assert list(row_multiset(holdings.compute_open_positions(trades_df))) == [
        (1, "AAA", 4, 2, 3 * 2 + 7)
    ]


def test_open_positions_exclude_large_net_short_position(spark):
    trades_df = trades(
        spark, ("2024-01-01", 1, 1), *[("2024-02-01", -9_999_999_999, 1)] * 2
    )
    assert not row_multiset(holdings.compute_open_positions(trades_df))


def test_exposure_weights_each_open_holding_by_its_income(spark):
    entries = [
        ("A", "2025-01-01", 30),
        ("B", "2025-01-01", 5),
        ("C", "2025-01-01", -5),
        ("C", "2026-01-01", 99),
    ]
    trade_rows = [
        (trade_id, 1, symbol, day(trade_date), shares, None)
        for trade_id, (symbol, trade_date, shares) in enumerate(entries)
    ]
    payer_rows = [("A", 1, 0.5), ("B", 2, None), ("C", 1, 1.0)]
    exposure_df = exposure.compute_income_exposure(
        make_dataframe(
            spark,
            "symbol string, total decimal(22,6), cut_probability double",
            payer_rows,
        ),
        make_dataframe(spark, SCHEMAS["portfolio_trades"], trade_rows * 2),
        day("2026-01-01"),
    )
    assert list(row_multiset(exposure_df)) == [(1, 2, 40, "A", 0.75, 1.6, 15, 1)]


def test_reinvestment_returns_null_on_overflow(spark):
    prices = [("AAA", day(f"{year}-01-01"), Decimal("0.0001")) for year in (2015, 2017)]
    closes_df = make_dataframe(spark, SCHEMAS["close_prices"], prices)
    result_df = returns.simulate_reinvestment(
        make_silver_df(spark, *make_payment_series([999_999] * 4)), closes_df
    )
    assert list(
        row_multiset(result_df, "payment_count", "shares", "cash", "final_value")
    ) == [(4, None, None, None)]


def test_exposure_report_uses_previous_year_totals(spark, tmp_path):
    payment_rows = [
        *make_payment_series([1] * 8, "AAA", "2024-01-10"),
        *make_payment_series([3] * 2, "BBB", "2025-01-10"),
        record("OLD", "2024-05-01"),
    ]
    trade_rows = [
        (trade_id, 1, symbol, day("2025-06-01"), 10, None)
        for trade_id, symbol in enumerate([" aaa", "BBB", "OLD"])
    ]
    landed(spark, *payment_rows).write.parquet(f"{tmp_path}/raw_dividends.parquet")
    make_dataframe(spark, SCHEMAS["portfolio_trades"], trade_rows).write.parquet(
        f"{tmp_path}/portfolio_trades.parquet"
    )
    (row,) = row_multiset(queries.portfolio_income_exposure(spark, str(tmp_path)))
    assert row == (1, 2, 100, "BBB", 0.6, pytest.approx(100**2 / (40**2 + 60**2)), 0, 0)
