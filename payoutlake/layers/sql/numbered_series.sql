-- The unflagged rows of the relation `records`, numbered along each symbol's series.
SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY ex_date NULLS FIRST, _ingested_at NULLS FIRST) AS nth
FROM records
WHERE NOT dq_flag
