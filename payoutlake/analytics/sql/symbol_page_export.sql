WITH yields AS (FROM $gold_yield_history WHERE symbol IS NOT NULL AND ex_date IS NOT NULL),
histories AS (
    SELECT
        symbol, max(ex_date) AS ex_date,
        list(struct_pack(ex_date, dividend_adj, yield_ma_4q) ORDER BY ex_date) AS history
    FROM yields
    GROUP BY symbol
),
upcoming AS (
    SELECT symbol, payment_date AS next_payment_date, expected_amount AS next_amount, is_projected AS next_is_projected
    FROM $gold_payout_calendar
    WHERE payment_date >= DATE '2026-01-01'
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY payment_date, is_projected, ex_date NULLS FIRST) = 1
)
SELECT
    symbol, issuer_name, ex_date AS latest_ex_date, ttm_dividend_adj, cagr_5y_pct, is_consistent_grower,
    next_payment_date, next_amount, next_is_projected, history
FROM histories
JOIN yields USING (symbol, ex_date)
JOIN $gold_dividend_growth USING (symbol, ex_date)
LEFT JOIN upcoming USING (symbol)
LEFT JOIN securities USING (symbol)
