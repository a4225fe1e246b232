WITH streamed AS (WITH landed AS (FROM raw_dividends_next) FROM $typed_rows)
SELECT DISTINCT
    symbol, ex_date, streamed.dividend_raw AS new_amount, held.dividend_raw AS old_amount,
    round((100 * (new_amount - old_amount) / if(old_amount > 0, old_amount, NULL))::DECIMAL(38, 10), 4)::DECIMAL(22, 4)
        AS change_pct
FROM streamed JOIN $silver_full_refresh AS held USING (symbol, ex_date)
WHERE streamed.dividend_raw <> held.dividend_raw AND streamed._ingested_at > held._ingested_at
