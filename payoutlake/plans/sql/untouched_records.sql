-- The records of the first run that the second leaves in place.
SELECT * FROM $silver_full_refresh ANTI JOIN $incoming_records USING (symbol, ex_date)
