WITH landed AS (
    FROM raw_dividends WHERE _batch_id NOT IN (SELECT _batch_id FROM raw_dividends_legacy)
    UNION ALL BY NAME
    SELECT * EXCLUDE (label) FROM raw_dividends_legacy
)
FROM $dated_rows
