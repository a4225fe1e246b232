-- The rows of the next delivery that bronze appends.
FROM raw_dividends_next WHERE _batch_id NOT IN (SELECT _batch_id FROM raw_dividends)
