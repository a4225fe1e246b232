WITH landed AS (FROM raw_dividends),
reports AS (SELECT DISTINCT symbol, ex_date, dividend_raw, _source, _ingested_at FROM $typed_rows)
SELECT symbol, ex_date, dividend_raw, min(greatest(one._ingested_at, other._ingested_at)) AS confirmed_at
FROM (FROM reports WHERE _source = 'primary_api') AS one
JOIN (FROM reports WHERE _source = 'backup_api') AS other USING (symbol, ex_date, dividend_raw)
WHERE abs(epoch_us(one._ingested_at) - epoch_us(other._ingested_at)) <= 86400000000
GROUP BY ALL
