WITH RECURSIVE due AS (
    FROM $gold_payout_calendar LEFT JOIN securities USING (symbol) WHERE symbol IS NOT NULL AND payment_date IS NOT NULL
),
tried AS (
    SELECT DISTINCT exchange AS venue, payment_date AS due_on, payment_date AS day FROM due
    UNION ALL
    SELECT venue, due_on, day + 1
    FROM tried
    WHERE isodow(day) > 5 OR EXISTS (FROM market_holidays WHERE exchange = venue AND holiday_date = day)
),
settled AS (SELECT venue, due_on, max(day) AS settle_date FROM tried GROUP BY ALL)
SELECT
    symbol, ex_date, is_projected, exchange, payment_date, settle_date, expected_amount,
    CASE WHEN is_projected THEN 'projected' WHEN declaration_date IS NULL THEN 'undeclared' ELSE 'declared' END
        AS status
FROM due
JOIN settled ON venue IS NOT DISTINCT FROM exchange AND due_on = payment_date
