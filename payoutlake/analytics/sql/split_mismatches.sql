WITH steps AS (
    SELECT
        symbol, ex_date,
        lead(ex_date) OVER series AS next_ex_date,
        dividend_raw / dividend_adj / lead(dividend_raw / dividend_adj, 1, 1) OVER series AS feed_ratio,
        split_factor / lead(split_factor, 1, 1) OVER series AS recorded_ratio
    FROM $split_adjusted_history
    WHERE dividend_raw > 0 AND dividend_adj > 0
    WINDOW series AS (PARTITION BY symbol ORDER BY ex_date)
)
SELECT *, CASE
    WHEN abs(ln(recorded_ratio)) <= 0.05 THEN 'unrecorded'
    WHEN abs(ln(feed_ratio)) <= 0.05 THEN 'unadjusted'
    ELSE 'different'
END AS finding
FROM steps
WINDOW series AS (PARTITION BY symbol ORDER BY ex_date)
QUALIFY abs(ln(feed_ratio / recorded_ratio)) > 0.05
    AND coalesce(lag(abs(ln(feed_ratio / recorded_ratio))) OVER series <= 0.05, finding <> 'unrecorded')
    AND lead(abs(ln(feed_ratio / recorded_ratio)), 1, 0) OVER series <= 0.05
