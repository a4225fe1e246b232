WITH landed AS (FROM raw_dividends),
ranked AS (FROM $ranked_rows WHERE symbol IS NOT NULL AND ex_date IS NOT NULL),
reports AS (
    SELECT
        symbol, ex_date, _source,
        min(_ingested_at) AS first_at, count(DISTINCT dividend_raw) AS amounts,
        first(dividend_raw ORDER BY place) AS own_amount
    FROM ranked
    GROUP BY ALL
),
dividends AS (
    SELECT
        symbol, ex_date,
        min(_ingested_at) AS known_since, count(DISTINCT [_source]) AS sources,
        first(dividend_raw ORDER BY place) AS final_amount
    FROM ranked
    GROUP BY ALL
)
SELECT
    _source,
    count(*) AS dividends,
    count(*) FILTER (sources = 1) AS alone,
    count(*) FILTER (sources > 1 AND first_at = known_since) AS earliest,
    count(*) FILTER (amounts > 1) AS restated,
    count(*) FILTER (own_amount <> final_amount) AS overruled
FROM reports JOIN dividends USING (symbol, ex_date)
GROUP BY _source
