WITH landed AS (FROM raw_dividends_next),
announced AS (
    SELECT DISTINCT symbol, ex_date, dividend_adj
    FROM $typed_rows
    WHERE NOT dq_flag AND ex_date >= DATE '2026-01-01' AND dividend_adj IS NOT NULL
)
SELECT
    portfolio_id, symbol, ex_date, dividend_adj,
    sum(shares)::DECIMAL(24, 4) AS shares_held,
    (shares_held * dividend_adj)::DECIMAL(38, 10) AS expected_cash
FROM announced JOIN $trades USING (symbol)
WHERE trade_date < ex_date
GROUP BY 1, 2, 3, 4
HAVING shares_held > 0
