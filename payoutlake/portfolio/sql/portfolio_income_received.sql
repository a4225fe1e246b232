WITH earned AS (
    SELECT portfolio_id, symbol, ex_date, payment_date, dividend_adj, sum(shares)::DECIMAL(24, 4) AS holding
    FROM $payments JOIN $trades USING (symbol)
    WHERE trade_date < ex_date AND payment_date < DATE '2026-01-01'
    GROUP BY ALL
    HAVING holding > 0
),
months AS (
    SELECT
        portfolio_id, date_trunc('month', payment_date)::DATE AS pay_month,
        count(*) AS payment_count, count(DISTINCT symbol) AS symbol_count, sum(holding * dividend_adj) AS income
    FROM earned
    GROUP BY ALL
)
SELECT *, sum(income) OVER (PARTITION BY portfolio_id, year(pay_month) ORDER BY pay_month) AS year_to_date FROM months
