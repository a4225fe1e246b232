-- The records that the second run merges into silver.
WITH landed AS (FROM $admitted_rows WHERE _ingested_at > $watermark)
FROM $best_rows
