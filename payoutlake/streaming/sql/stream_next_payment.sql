SELECT
    symbol, ex_date AS latest_ex_date, payment_date AS latest_payment_date, dividend_adj AS expected_amount, frequency,
    ex_date + frequency_days AS next_ex_date, payment_date + frequency_days AS next_payment_date
FROM $silver_full_refresh
WHERE NOT dq_flag AND symbol IS NOT NULL AND days_to_payment IS NOT NULL
QUALIFY ex_date = max(ex_date) OVER (PARTITION BY symbol)
