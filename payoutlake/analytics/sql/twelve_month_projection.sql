WITH bases AS (
    FROM $payments WHERE payment_date IS NOT NULL QUALIFY ex_date = max(ex_date) OVER (PARTITION BY symbol)
),
steps AS (
    SELECT *, unnest(range(1, 20))::INTEGER AS step
    FROM bases
    WHERE payment_date >= DATE '2026-01-01' - 2 * frequency_days
),
projected AS (
    SELECT
        symbol, step, ex_date + step * frequency_days AS ex_date, payment_date + step * frequency_days AS payment_date,
        dividend_adj AS expected_amount, frequency
    FROM steps
)
SELECT *, (payment_date - DATE '2026-01-01')::INTEGER AS days_until_payment
FROM projected
WHERE year(payment_date) = 2026
