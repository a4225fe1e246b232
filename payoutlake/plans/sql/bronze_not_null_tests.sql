SELECT *, failures = 0 AS passed
FROM (
    SELECT 'symbol' AS column_name, count(*) AS rows_checked, count(*) - count(symbol) AS failures FROM raw_dividends
    UNION ALL
    SELECT 'date', count(*), count(*) - count(date) FROM raw_dividends
    UNION ALL
    SELECT '_ingested_at', count(*), count(*) - count(_ingested_at) FROM raw_dividends
)
