WITH latest AS (
    FROM $gold_dividend_growth
    WHERE ex_date <= DATE '2026-01-01'
    QUALIFY ex_date = max(ex_date) OVER (PARTITION BY symbol)
)
SELECT
    row_number() OVER (ORDER BY cagr_5y_pct DESC, symbol)::INTEGER AS position,
    symbol, issuer_name, sector, ex_date, cagr_5y_pct, yoy_growth_pct, cumulative_increases, yield_ma_4q
FROM latest
JOIN securities USING (symbol)
JOIN $gold_yield_history USING (symbol, ex_date)
WHERE ex_date >= DATE '2025-01-01' AND is_consistent_grower AND yoy_growth_pct > 0
QUALIFY position <= 100
