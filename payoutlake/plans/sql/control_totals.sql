-- The control totals of the relations `bronze` and `records`, and of the gold tables that `records` gives.
SELECT 'bronze_dividends' AS table_name, count(*) AS row_count, count(DISTINCT symbol) AS symbol_count,
    NULL::DECIMAL(38, 6) AS control_total
FROM bronze
UNION ALL
SELECT 'silver_dividends', count(*), count(DISTINCT symbol), sum(dividend_adj) FROM records
UNION ALL
SELECT 'gold_yield_history', count(*), count(DISTINCT symbol), sum(ttm_dividend_adj) FROM $yield_figures
UNION ALL
SELECT 'gold_dividend_growth', count(*), count(DISTINCT symbol), sum(yoy_prev_dividend_adj) FROM $growth_figures
UNION ALL
SELECT 'gold_payout_calendar', count(*), count(DISTINCT symbol), sum(expected_amount) FROM $calendar_entries
