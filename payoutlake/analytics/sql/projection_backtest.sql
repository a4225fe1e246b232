WITH paired AS (
    SELECT
        frequency, ex_year,
        lead(payment_date) OVER series - (payment_date + frequency_days) AS miss,
        lead(dividend_adj) OVER series = dividend_adj AS is_same
    FROM $payments
    WHERE payment_date IS NOT NULL
    WINDOW series AS (PARTITION BY symbol ORDER BY ex_date)
)
SELECT
    frequency, ex_year,
    count(*) AS pairs,
    count(*) FILTER (miss BETWEEN -7 AND 7) AS within_week,
    count(*) FILTER (is_same) AS same_amount,
    round(avg(miss)::DECIMAL(38, 10), 4)::DECIMAL(14, 4) AS mean_error_days,
    round(avg(abs(miss))::DECIMAL(38, 10), 4)::DECIMAL(14, 4) AS mean_abs_error_days
FROM paired
WHERE miss IS NOT NULL
GROUP BY frequency, ex_year
