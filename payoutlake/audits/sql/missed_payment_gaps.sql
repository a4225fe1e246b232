WITH silver AS $silver_full_refresh,
paired AS (SELECT *, lead(ex_date) OVER (PARTITION BY symbol ORDER BY ex_date) AS next_ex_date FROM $payments)
SELECT
    symbol, ex_date, next_ex_date, frequency,
    (next_ex_date - ex_date)::INTEGER AS gap_days,
    (2 * gap_days + frequency_days) // (2 * frequency_days) - 1 AS missed_payments,
    (
        SELECT count(*) FROM silver
        WHERE silver.dq_flag AND silver.symbol = paired.symbol
            AND silver.ex_date > paired.ex_date AND silver.ex_date < paired.next_ex_date
    ) AS flagged_between
FROM paired
WHERE gap_days > 1.5 * frequency_days
