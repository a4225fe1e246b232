SELECT
    _batch_id,
    count(*) AS row_count,
    count(*) FILTER (len(unreadable) > 0) AS unreadable_rows,
    count(*) FILTER (symbol IS NULL OR date IS NULL OR _ingested_at IS NULL) AS null_rows,
    unreadable_rows = 0 AND null_rows = 0 AS accepted,
    min(_ingested_at) AS first_ingested_at,
    max(_ingested_at) AS last_ingested_at
FROM $inspected_rows
GROUP BY _batch_id
