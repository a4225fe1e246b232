WITH outcomes AS (
    SELECT _batch_id, upper(trim(symbol, ' ')) AS ticker, CASE
        WHEN EXISTS (FROM raw_dividends AS old WHERE old IS NOT DISTINCT FROM new) THEN 'resent'
        WHEN (_batch_id NOT IN (SELECT _batch_id FROM raw_dividends)) IS NOT TRUE
            THEN if(_batch_id IS NULL, 'no_batch_id', 'batch_skipped')
        WHEN _ingested_at IS NULL THEN 'no_timestamp'
        WHEN _ingested_at > $watermark THEN 'processed'
        ELSE 'behind_watermark'
    END AS outcome
    FROM raw_dividends_next AS new
)
SELECT _batch_id, outcome, count(*) AS row_count, count(DISTINCT ticker) AS symbol_count FROM outcomes GROUP BY ALL
