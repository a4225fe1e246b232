WITH landed AS (
    FROM raw_dividends_next AS new
    WHERE NOT EXISTS (
        FROM raw_dividends AS old
        WHERE old.symbol IS NOT DISTINCT FROM new.symbol
            AND old.date IS NOT DISTINCT FROM new.date
            AND old._batch_id IS NOT DISTINCT FROM new._batch_id
    )
)
FROM $dated_rows
