-- The rows of the relation `landed` in bronze's layout.
SELECT
    * EXCLUDE (_source, _batch_id), make_timestamp(epoch_us(_ingested_at))::DATE AS _ingested_date, _source, _batch_id
FROM landed
