WITH landed AS (FROM raw_dividends),
counted AS (
    FROM $ranked_rows
    WHERE symbol IS NOT NULL AND ex_date IS NOT NULL AND _source IS NOT NULL
    QUALIFY place = min(place) OVER (PARTITION BY symbol, ex_date, _source)
)
SELECT
    symbol, ex_date, count(*) AS source_count,
    min(dividend_raw) AS min_amount, max(dividend_raw) AS max_amount,
    min(payment_date) AS min_payment_date, max(payment_date) AS max_payment_date,
    arg_min(_source, place) AS winning_source
FROM counted
GROUP BY symbol, ex_date
HAVING count(DISTINCT dividend_raw) > 1 OR count(DISTINCT payment_date) > 1
