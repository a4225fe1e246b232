WITH splits AS (SELECT DISTINCT * FROM share_splits WHERE new_shares > 0 AND old_shares > 0)
SELECT
    silver.symbol, ex_date, dividend_raw, dividend_adj,
    count(split_date)::INTEGER AS split_count,
    coalesce(product(new_shares / old_shares), 1) AS split_factor,
    dividend_raw / split_factor AS recomputed_adj,
    round(abs(dividend_adj - recomputed_adj), 12) <= 0.000005 AS feed_agrees
FROM $silver_full_refresh AS silver
LEFT JOIN splits ON splits.symbol = silver.symbol AND split_date > ex_date
WHERE silver.symbol IS NOT NULL AND ex_date IS NOT NULL AND dividend_raw IS NOT NULL
GROUP BY 1, 2, 3, 4
