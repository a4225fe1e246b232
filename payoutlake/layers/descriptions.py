"""Catalog descriptions for the five tables and their columns."""

from payoutlake.sources.warehouse import (
    BRONZE,
    DIVIDEND_GROWTH,
    PAYOUT_CALENDAR,
    SILVER,
    YIELD_HISTORY,
)

TABLE_DESCRIPTIONS = {
    BRONZE: "Every landed row, with its fields as text exactly as they came. Only ever appended to.",
    SILVER: "The best record of each symbol and ex-date: typed, enriched and flagged.",
    YIELD_HISTORY: "Each unflagged payment with its trailing dividend and its recent yields.",
    DIVIDEND_GROWTH: "Each unflagged payment with its growth over one payment, one year and five years.",
    PAYOUT_CALENDAR: "All known payments, and the projected next one of each symbol.",
}

# A column name has the same meaning in every table, so descriptions are shared.
COLUMN_DESCRIPTIONS = {
    "symbol": "The ticker: as sent in bronze, trimmed and in upper case from silver on.",
    "date": "The ex-dividend date as sent, normally yyyy-MM-dd.",
    "recordDate": "The record date as sent; often empty.",
    "paymentDate": "The payment date as sent; often empty.",
    "declarationDate": "The declaration date as sent; often empty.",
    "adjDividend": "The amount per share, adjusted for later splits, as sent.",
    "dividend": "The amount per share that was declared, as sent.",
    "yield": "This payment over the share price, as a ratio, as sent.",
    "frequency": "How often the payer pays, in the source's words.",
    "_ingested_at": "When the row was written to the landing table.",
    "_ingested_date": "The UTC date of _ingested_at.",
    "_source": "Who delivered the row.",
    "_batch_id": "The run and shard that delivered the row.",
    "ex_date": "The first day on which a buyer no longer gets the dividend.",
    "record_date": "The day on which the holders are determined.",
    "payment_date": "The day on which the cash is paid.",
    "declaration_date": "The day on which the dividend was announced.",
    "ex_year": "The year of ex_date.",
    "dividend_adj": "The amount per share, adjusted for later splits.",
    "dividend_raw": "The amount per share as declared.",
    "yield_pct": "This one payment as a percentage of the share price.",
    "frequency_days": "The days expected between payments; null unless the frequency is regular.",
    "days_to_payment": "The days from ex_date to payment_date; in a projected row, the expected interval.",
    "declaration_to_ex_lag": "The days from declaration_date to ex_date.",
    "ex_to_record_lag": "The days from ex_date to record_date.",
    "dq_flag": "Whether the amount is adjusted or not positive, the yield is zero, or payment precedes the ex-date.",
    "_silver_loaded_at": "When the row was written to silver.",
    "ttm_dividend_adj": "The sum of the last four payments, at any frequency.",
    "yield_ma_4q": "The mean yield of the last four payments.",
    "yield_ma_8q": "The mean yield of the last eight payments; null before the fourth.",
    "yield_min_8q": "The lowest yield of the last eight payments; null before the fourth.",
    "yield_max_8q": "The highest yield of the last eight payments; null before the fourth.",
    "prev_dividend_adj": "The amount of the previous payment.",
    "yoy_prev_dividend_adj": "The amount one year's worth of payments earlier.",
    "five_yr_prev_dividend_adj": "The amount five years' worth of payments earlier.",
    "qoq_growth_pct": "The growth over prev_dividend_adj, in percent.",
    "yoy_growth_pct": "The growth over yoy_prev_dividend_adj, in percent.",
    "cagr_5y_pct": "The compound yearly growth since five_yr_prev_dividend_adj, in percent.",
    "cumulative_increases": "The raises so far. A cut doesn't reset the count.",
    "is_consistent_grower": "Whether five-year growth is positive and there have been twenty raises.",
    "expected_amount": "The amount per share; in a projected row, that of the latest payment.",
    "is_confirmed": "Whether the row is a known payment.",
    "is_projected": "Whether the row is a projection.",
    "days_until_payment": "In a projected row, the days from the run to the payment.",
    "_gold_loaded_at": "When the row was written to gold.",
}
