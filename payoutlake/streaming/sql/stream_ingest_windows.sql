WITH landed AS (FROM raw_dividends WHERE _ingested_at IS NOT NULL)
SELECT
    _source,
    to_timestamp(floor(epoch_us(_ingested_at) / 3600000000) * 3600) AS window_start,
    count(*) AS row_count,
    count(*) FILTER (dq_flag) AS flagged_rows,
    count(*) FILTER (symbol IS NULL OR ex_date IS NULL) AS broken_key_rows,
    max(ex_date) AS newest_ex_date
FROM $typed_rows
GROUP BY ALL
