WITH bronze AS $bronze_initial_load, records AS $silver_full_refresh, run AS (SELECT DATE '2026-01-01' AS today)
FROM $control_totals
