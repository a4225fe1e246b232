WITH records AS $silver_full_refresh
FROM $growth_figures
