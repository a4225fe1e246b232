FROM $silver_merge_late_rows WHERE ex_year IN (2024, 2025)
UNION ALL
FROM $silver_full_refresh WHERE (ex_year IN (2024, 2025)) IS NOT TRUE
