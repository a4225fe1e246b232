WITH landed AS (FROM raw_dividends)
FROM $dated_rows
