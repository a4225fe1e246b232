-- The yield history of the relation `records`, by pairing each row with its last eight.
WITH series AS $numbered_series
SELECT
    this.symbol, this.ex_date, this.ex_year, this.payment_date, this.frequency, this.dividend_adj, this.yield_pct,
    (sum(past.dividend_adj) FILTER (this.nth - past.nth < 4))::DECIMAL(22, 6) AS ttm_dividend_adj,
    round((avg(past.yield_pct) FILTER (this.nth - past.nth < 4))::DECIMAL(38, 8), 6)::DECIMAL(20, 6) AS yield_ma_4q,
    round((avg(past.yield_pct) FILTER (this.nth > 3))::DECIMAL(38, 8), 6)::DECIMAL(20, 6) AS yield_ma_8q,
    (min(past.yield_pct) FILTER (this.nth > 3))::DECIMAL(20, 6) AS yield_min_8q,
    (max(past.yield_pct) FILTER (this.nth > 3))::DECIMAL(20, 6) AS yield_max_8q
FROM series AS this
JOIN series AS past ON past.symbol IS NOT DISTINCT FROM this.symbol AND this.nth - past.nth BETWEEN 0 AND 7
GROUP BY 1, 2, 3, 4, 5, 6, 7, this.nth
