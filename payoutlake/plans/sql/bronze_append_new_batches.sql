WITH landed AS (FROM raw_dividends UNION ALL FROM $admitted_rows)
FROM $dated_rows
