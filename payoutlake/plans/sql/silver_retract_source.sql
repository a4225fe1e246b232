WITH remaining AS (
    WITH landed AS (FROM raw_dividends WHERE _source IS DISTINCT FROM 'backup_api')
    SELECT *, 'restored' AS action FROM $best_rows
)
SELECT
    old.symbol, old.ex_date, coalesce(new.action, 'deleted') AS action,
    old.dividend_adj AS old_dividend_adj, old._batch_id AS old_batch_id,
    new.dividend_adj AS new_dividend_adj, new._source AS new_source, new._batch_id AS new_batch_id
FROM $silver_full_refresh AS old
LEFT JOIN remaining AS new
    ON new.symbol IS NOT DISTINCT FROM old.symbol AND new.ex_date IS NOT DISTINCT FROM old.ex_date
WHERE old._source = 'backup_api'
