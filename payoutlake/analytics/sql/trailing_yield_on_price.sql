SELECT
    price.symbol, price_date, close_price,
    count(dividend_adj) AS payment_count,
    coalesce(sum(dividend_adj), 0)::DECIMAL(22, 6) AS ttm_dividend,
    100 * ttm_dividend / close_price AS ttm_yield_pct
FROM $closes AS price
LEFT JOIN $payments AS paid ON paid.symbol = price.symbol AND ex_date BETWEEN price_date - 364 AND price_date
GROUP BY 1, 2, 3
