WITH bronze AS $bronze_append_new_batches,
records AS $silver_incremental_merge,
run AS (SELECT DATE '2026-01-15' AS today)
FROM $control_totals
