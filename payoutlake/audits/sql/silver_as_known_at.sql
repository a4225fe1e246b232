WITH landed AS (FROM raw_dividends),
snapshots AS (SELECT *, unnest([DATE '2025-04-01', DATE '2025-07-01', DATE '2025-10-01']) AS known_at FROM $ranked_rows)
SELECT known_at, symbol, ex_date, payment_date, dividend_adj, dividend_raw, yield_pct, frequency, dq_flag, _ingested_at
FROM snapshots
WHERE epoch_us(_ingested_at) < epoch_us(known_at)
QUALIFY place = min(place) OVER (PARTITION BY known_at, symbol, ex_date)
