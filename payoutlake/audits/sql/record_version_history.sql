WITH landed AS (FROM raw_dividends),
counted AS (
    SELECT *, (dividend_adj, dividend_raw, payment_date, frequency) AS content
    FROM $ranked_rows
    WHERE symbol IS NOT NULL AND ex_date IS NOT NULL AND _ingested_at IS NOT NULL
    QUALIFY place = min(place) OVER (PARTITION BY symbol, ex_date, _ingested_at)
),
marked AS (
    SELECT *, content IS DISTINCT FROM lag(content) OVER (PARTITION BY symbol, ex_date ORDER BY _ingested_at) AS opens
    FROM counted
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY symbol, ex_date ORDER BY _ingested_at)::INTEGER AS version
    FROM marked
)
SELECT
    symbol, ex_date, version, dividend_adj, dividend_raw, payment_date, frequency,
    min(_ingested_at) AS valid_from,
    lead(min(_ingested_at)) OVER (PARTITION BY symbol, ex_date ORDER BY version) AS valid_to,
    count(*) AS deliveries
FROM numbered
GROUP BY 1, 2, 3, 4, 5, 6, 7
