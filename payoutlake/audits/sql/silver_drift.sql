WITH stored AS (SELECT *, count(*) OVER (PARTITION BY symbol, ex_date) AS copies FROM $silver_incremental_merge)
SELECT DISTINCT
    rebuilt.symbol, rebuilt.ex_date,
    CASE
        WHEN copies IS NULL THEN 'missing'
        WHEN copies > 1 THEN 'doubled'
        WHEN stored.record_date IS DISTINCT FROM rebuilt.record_date
            OR stored.payment_date IS DISTINCT FROM rebuilt.payment_date
            OR stored.declaration_date IS DISTINCT FROM rebuilt.declaration_date
            OR stored.dividend_adj IS DISTINCT FROM rebuilt.dividend_adj
            OR stored.dividend_raw IS DISTINCT FROM rebuilt.dividend_raw
            OR stored.yield_pct IS DISTINCT FROM rebuilt.yield_pct
            OR stored.frequency IS DISTINCT FROM rebuilt.frequency THEN 'outdated'
    END AS finding,
    coalesce(copies, 0) AS stored_rows,
    rebuilt.dividend_adj AS rebuilt_dividend_adj
FROM $silver_merge_late_rows AS rebuilt
LEFT JOIN stored
    ON stored.symbol IS NOT DISTINCT FROM rebuilt.symbol AND stored.ex_date IS NOT DISTINCT FROM rebuilt.ex_date
WHERE finding IS NOT NULL
