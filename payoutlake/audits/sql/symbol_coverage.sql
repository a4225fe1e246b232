WITH feed AS (
    SELECT upper(trim(symbol, ' ')) AS ticker, count(*) AS landed_rows, max(_ingested_at) AS last_ingested_at
    FROM raw_dividends
    WHERE symbol IS NOT NULL
    GROUP BY ticker
)
SELECT
    coalesce(ticker, securities.symbol) AS symbol,
    CASE
        WHEN securities.symbol IS NULL THEN 'unlisted'
        WHEN ticker IS NULL THEN 'never_delivered'
        WHEN delisted_on <= DATE '2026-01-01' THEN 'delisted'
        WHEN last_ingested_at IS NULL OR last_ingested_at < TIMESTAMPTZ '2025-11-01 00:00:00+00' THEN 'stale'
        ELSE 'fresh'
    END AS status,
    coalesce(landed_rows, 0) AS feed_rows,
    last_ingested_at
FROM feed FULL JOIN securities ON securities.symbol = ticker
