WITH landed AS (FROM raw_dividends UNION ALL FROM raw_dividends_next)
FROM $best_rows
