WITH moved AS (
    SELECT * REPLACE (coalesce(current_symbol, symbol) AS symbol), symbol AS original_symbol
    FROM $payments LEFT JOIN $ticker_lineage ON old_symbol = symbol
),
records AS (
    FROM moved
    QUALIFY row_number() OVER (PARTITION BY symbol, ex_date ORDER BY coalesce(hops, 0), original_symbol DESC) = 1
)
SELECT
    symbol AS current_symbol, ex_date, original_symbol, records.dividend_adj,
    yoy_growth_pct, cagr_5y_pct, cumulative_increases, is_consistent_grower
FROM $growth_figures JOIN records USING (symbol, ex_date)
