-- The payout calendar of the relation `records`, on the `today` of the one-row relation `run`.
WITH series AS $numbered_series,
bases AS (
    SELECT *, payment_date + frequency_days - (SELECT today FROM run) AS days_left
    FROM series
    WHERE payment_date IS NOT NULL
    QUALIFY nth = max(nth) OVER (PARTITION BY symbol)
)
SELECT
    symbol, ex_date, payment_date, declaration_date, dividend_adj AS expected_amount, frequency, days_to_payment,
    true AS is_confirmed, false AS is_projected, NULL::INTEGER AS days_until_payment
FROM series
UNION ALL
SELECT
    symbol, ex_date + frequency_days, payment_date + frequency_days, NULL, dividend_adj, frequency, frequency_days,
    false, true, days_left::INTEGER
FROM bases
WHERE days_left >= 0
