WITH moves AS (
    SELECT
        symbol, ex_date, dividend_adj,
        CASE sign(dividend_adj - lag(dividend_adj) OVER (PARTITION BY symbol ORDER BY ex_date))
            WHEN 1 THEN 'raise' WHEN 0 THEN 'hold' WHEN -1 THEN 'cut' ELSE 'first'
        END AS direction
    FROM $payments
),
phases AS (
    SELECT
        *,
        count(*) FILTER (direction <> 'raise') OVER series AS pauses,
        count(*) FILTER (direction = 'cut') OVER series AS cuts
    FROM moves
    WINDOW series AS (PARTITION BY symbol ORDER BY ex_date)
)
SELECT
    symbol, ex_date, dividend_adj, direction,
    count(*) FILTER (direction = 'raise') OVER (PARTITION BY symbol, pauses ORDER BY ex_date)::INTEGER
        AS consecutive_raises,
    count(*) FILTER (direction = 'raise') OVER (PARTITION BY symbol, cuts ORDER BY ex_date)::INTEGER
        AS raises_since_cut,
    max(ex_date) FILTER (direction = 'raise') OVER (PARTITION BY symbol ORDER BY ex_date) AS last_raise_date
FROM phases
