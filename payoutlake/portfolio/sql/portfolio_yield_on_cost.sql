WITH booked AS (FROM $trades WHERE trade_date < DATE '2026-01-01'),
positions AS (
    SELECT portfolio_id, symbol, sum(shares)::DECIMAL(24, 4) AS shares_held
    FROM booked
    GROUP BY ALL
    HAVING shares_held > 0
),
-- The shares still held are the newest ones bought.
lots AS (
    SELECT *, least(shares, shares_held + shares - sum(shares) OVER newest_first)::DECIMAL(24, 4) AS remaining
    FROM booked JOIN positions USING (portfolio_id, symbol)
    WHERE shares > 0
    WINDOW newest_first AS (PARTITION BY portfolio_id, symbol ORDER BY trade_date DESC, trade_id DESC)
),
dividends AS (SELECT symbol, sum(dividend_adj) AS paid FROM $payments WHERE ex_year = 2025 GROUP BY symbol)
SELECT
    portfolio_id, symbol, shares_held,
    count(*) AS open_lots,
    CASE WHEN bool_and(trade_price IS NOT NULL) THEN sum(remaining * trade_price) END AS cost_basis,
    coalesce(paid, 0)::DECIMAL(22, 6) AS annual_dividend,
    CASE WHEN cost_basis > 0 THEN 100 * shares_held::DOUBLE * annual_dividend / cost_basis END AS yield_on_cost_pct
FROM lots LEFT JOIN dividends USING (symbol)
WHERE remaining > 0
GROUP BY portfolio_id, symbol, shares_held, paid
