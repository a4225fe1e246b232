WITH flows AS (
    SELECT symbol, ex_date, payment_date, dividend_adj AS amount, true AS is_confirmed
    FROM $payments
    WHERE year(payment_date) = 2026
    UNION ALL
    SELECT symbol, ex_date, payment_date, expected_amount, false FROM $twelve_month_projection
),
earned AS (
    SELECT portfolio_id, flows.*, sum(shares)::DECIMAL(24, 4) AS holding
    FROM flows JOIN $trades USING (symbol)
    WHERE trade_date < ex_date AND trade_date < DATE '2026-01-01'
    GROUP BY ALL
    HAVING holding > 0
)
SELECT
    portfolio_id, date_trunc('month', payment_date)::DATE AS pay_month,
    coalesce(sum(holding * amount) FILTER (is_confirmed), 0)::DECIMAL(38, 10) AS confirmed_income,
    coalesce(sum(holding * amount) FILTER (NOT is_confirmed), 0)::DECIMAL(38, 10) AS projected_income,
    count(DISTINCT symbol) AS symbol_count
FROM earned
GROUP BY ALL
