WITH compared AS (
    SELECT new, old, old.symbol IS NULL AS is_insert, concat_ws(
        ',',
        if(new.record_date IS DISTINCT FROM old.record_date, 'record_date', NULL),
        if(new.payment_date IS DISTINCT FROM old.payment_date, 'payment_date', NULL),
        if(new.declaration_date IS DISTINCT FROM old.declaration_date, 'declaration_date', NULL),
        if(new.dividend_adj IS DISTINCT FROM old.dividend_adj, 'dividend_adj', NULL),
        if(new.dividend_raw IS DISTINCT FROM old.dividend_raw, 'dividend_raw', NULL),
        if(new.yield_pct IS DISTINCT FROM old.yield_pct, 'yield_pct', NULL),
        if(new.frequency IS DISTINCT FROM old.frequency, 'frequency', NULL)
    ) AS differences
    FROM $incoming_records AS new
    LEFT JOIN $silver_full_refresh AS old ON old.symbol = new.symbol AND old.ex_date = new.ex_date
)
SELECT
    new.symbol, new.ex_date,
    CASE WHEN is_insert THEN 'insert' WHEN differences = '' THEN 'redelivered' ELSE 'update' END AS change_type,
    CASE WHEN change_type = 'update' THEN differences END AS changed_columns,
    old.dividend_adj AS old_dividend_adj, new.dividend_adj AS new_dividend_adj,
    old.payment_date AS old_payment_date, new.payment_date AS new_payment_date,
    old.dq_flag AS old_dq_flag, new.dq_flag AS new_dq_flag,
    new._batch_id
FROM compared
