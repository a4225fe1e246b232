SELECT * FROM $silver_full_refresh
WHERE NOT dq_flag AND symbol IS NOT NULL AND ex_date IS NOT NULL AND dividend_adj IS NOT NULL
