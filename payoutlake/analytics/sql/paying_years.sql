SELECT symbol, ex_year, count(*) AS payment_count, sum(dividend_adj) AS total
FROM $payments
WHERE ex_year <= 2025
GROUP BY symbol, ex_year
