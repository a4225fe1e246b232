WITH lags AS (
    SELECT
        unnest(['days_to_payment', 'declaration_to_ex_lag', 'ex_to_record_lag']) AS metric,
        unnest([days_to_payment, declaration_to_ex_lag, ex_to_record_lag]) AS days,
        ex_year, frequency
    FROM $silver_full_refresh
    WHERE NOT dq_flag
),
sorted AS (
    SELECT metric, ex_year, frequency, count(*) AS n, list(days ORDER BY days) AS ascending
    FROM lags
    WHERE days IS NOT NULL
    GROUP BY ALL
)
SELECT
    * EXCLUDE (ascending),
    ascending[1] AS min_days,
    ascending[(50 * n + 99) // 100] AS p50_days,
    ascending[(90 * n + 99) // 100] AS p90_days,
    ascending[(99 * n + 99) // 100] AS p99_days,
    ascending[n] AS max_days
FROM sorted
