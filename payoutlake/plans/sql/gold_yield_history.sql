WITH records AS $silver_full_refresh
FROM $yield_figures
