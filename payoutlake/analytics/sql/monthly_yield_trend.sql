WITH history AS (FROM $gold_yield_history WHERE symbol IS NOT NULL AND ex_date IS NOT NULL),
grid AS (SELECT DISTINCT symbol, last_day(ex_date + to_months(unnest(range(15))::INTEGER)) AS month_end FROM history)
SELECT
    grid.symbol, month_end, ex_date, yield_pct, yield_ma_4q,
    (yield_pct - yield_min_8q) / nullif(yield_max_8q - yield_min_8q, 0) AS range_position
FROM grid
ASOF JOIN history ON history.symbol = grid.symbol AND month_end >= ex_date
WHERE month_end <= DATE '2025-12-31' AND month_end - ex_date <= 400
