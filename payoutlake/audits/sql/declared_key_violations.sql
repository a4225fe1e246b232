SELECT
    symbol, date, _batch_id,
    count(*) AS row_count,
    count(DISTINCT [recordDate, paymentDate, declarationDate, adjDividend, dividend, yield, frequency]) AS variants,
    variants > 1 AS conflicting
FROM raw_dividends
GROUP BY symbol, date, _batch_id
HAVING row_count > 1
