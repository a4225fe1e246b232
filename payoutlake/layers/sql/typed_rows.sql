-- Every row of the relation `landed` with silver's names, types and derived columns.
WITH parsed AS (
    SELECT
        upper(trim(symbol, ' ')) AS symbol,
        list_transform([date, recordDate, paymentDate, declarationDate], lambda text:
            CASE WHEN regexp_full_match(text, '\d{4}-\d{2}-\d{2}') AND text >= '0001' THEN try_cast(text AS DATE) END
        ) AS days,
        list_transform([adjDividend, dividend, yield], lambda text:
            CASE WHEN regexp_full_match(text, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') THEN text END
        ) AS numbers,
        array_to_string(
            list_transform(string_split(lower(trim(frequency, ' ')), ' '), lambda word: upper(word[1]) || word[2:]), ' '
        ) AS frequency,
        _ingested_at, _source, _batch_id
    FROM landed
)
SELECT
    symbol, days[1] AS ex_date, days[2] AS record_date, days[3] AS payment_date, days[4] AS declaration_date,
    year(ex_date)::INTEGER AS ex_year,
    try_cast(numbers[1] AS DECIMAL(12, 6)) AS dividend_adj,
    try_cast(numbers[2] AS DECIMAL(12, 6)) AS dividend_raw,
    round(try_cast(numbers[3] AS DECIMAL(18, 10))::DECIMAL(28, 10) * 100, 6)::DECIMAL(19, 6) AS yield_pct,
    frequency,
    MAP {'Monthly': 30, 'Quarterly': 91, 'Semi-annual': 182, 'Annual': 365}[frequency] AS frequency_days,
    (payment_date - ex_date)::INTEGER AS days_to_payment,
    (ex_date - declaration_date)::INTEGER AS declaration_to_ex_lag,
    (record_date - ex_date)::INTEGER AS ex_to_record_lag,
    (dividend_adj <> dividend_raw OR yield_pct = 0 OR dividend_adj <= 0 OR days_to_payment < 0) IS TRUE AS dq_flag,
    _ingested_at, _source, _batch_id
FROM parsed
