WITH records AS $silver_merge_late_rows
FROM $growth_figures
