WITH latest AS (
    FROM $trailing_yield_on_price
    WHERE price_date BETWEEN DATE '2025-12-01' AND DATE '2025-12-31'
    QUALIFY price_date = max(price_date) OVER (PARTITION BY symbol)
),
members AS (
    SELECT DISTINCT
        unnest(index_codes) AS index_code, symbol, price_date, ttm_dividend,
        round(ttm_yield_pct::DECIMAL(38, 12), 6)::DECIMAL(24, 6) AS ttm_yield_pct
    FROM latest JOIN securities USING (symbol)
    WHERE ttm_dividend > 0 AND (delisted_on <= DATE '2025-12-31') IS NOT TRUE
)
SELECT
    index_code,
    row_number() OVER (PARTITION BY index_code ORDER BY ttm_yield_pct DESC, symbol)::INTEGER AS position,
    * EXCLUDE (index_code)
FROM members
WHERE index_code IS NOT NULL
QUALIFY position <= 10
