SELECT field[1] AS column_name, field[2] AS raw_value, symbol, date, _batch_id, _ingested_at
FROM (SELECT *, unnest(unreadable) AS field FROM $inspected_rows)
