WITH instants AS (
    SELECT
        _batch_id, _ingested_at, count(*) AS written,
        epoch_us(_ingested_at) - epoch_us(lag(_ingested_at) OVER (PARTITION BY _batch_id ORDER BY _ingested_at))
            AS pause
    FROM raw_dividends
    WHERE _batch_id IS NOT NULL AND _ingested_at IS NOT NULL
    GROUP BY _batch_id, _ingested_at
),
numbered AS (
    SELECT *, count(*) FILTER (pause > 600000000) OVER (PARTITION BY _batch_id ORDER BY _ingested_at) AS burst
    FROM instants
)
SELECT
    _batch_id, min(_ingested_at) AS session_start, max(_ingested_at) AS session_end, sum(written)::BIGINT AS row_count
FROM numbered
GROUP BY _batch_id, burst
