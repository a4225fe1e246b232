-- The typed rows of the relation `landed`, each with its place among the rows of its dividend.
SELECT *, row_number() OVER (
    PARTITION BY symbol, ex_date
    ORDER BY _ingested_at DESC NULLS LAST, _batch_id DESC NULLS LAST, dividend_adj DESC NULLS LAST,
        dividend_raw DESC NULLS LAST, yield_pct DESC NULLS LAST, payment_date DESC NULLS LAST,
        record_date DESC NULLS LAST, declaration_date DESC NULLS LAST, frequency DESC NULLS LAST,
        _source DESC NULLS LAST
) AS place
FROM $typed_rows
