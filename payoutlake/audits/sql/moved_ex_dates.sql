WITH paid AS (SELECT *, coalesce(_ingested_at, '-infinity') AS stamp FROM $payments)
SELECT
    kept.symbol, kept.ex_date AS kept_ex_date, stale.ex_date AS stale_ex_date, kept.payment_date,
    kept.dividend_adj AS kept_amount, stale.dividend_adj AS stale_amount
FROM paid AS kept
JOIN paid AS stale USING (symbol, payment_date)
WHERE abs(kept.ex_date - stale.ex_date) BETWEEN 1 AND 5 AND (kept.stamp, kept.ex_date) > (stale.stamp, stale.ex_date)
