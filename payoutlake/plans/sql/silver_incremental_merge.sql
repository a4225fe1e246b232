FROM $untouched_records UNION ALL FROM $incoming_records
