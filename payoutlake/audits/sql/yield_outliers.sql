WITH yields AS (SELECT symbol, ex_date, yield_pct FROM $payments WHERE yield_pct IS NOT NULL),
centred AS (
    SELECT *, median(yield_pct::DECIMAL(22, 8)) OVER (PARTITION BY symbol) AS median_yield
    FROM yields
    QUALIFY count(*) OVER (PARTITION BY symbol) >= 8
)
SELECT *, median(abs(yield_pct - median_yield)::DECIMAL(22, 8)) OVER (PARTITION BY symbol) AS median_deviation
FROM centred
QUALIFY median_deviation > 0 AND abs(yield_pct - median_yield) > 10 * median_deviation
