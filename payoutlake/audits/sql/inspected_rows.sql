-- Every landed row with the list of its unreadable values.
SELECT *, list_filter(
    list_filter(
        [('date', date), ('recordDate', recordDate), ('paymentDate', paymentDate),
            ('declarationDate', declarationDate)],
        lambda field: NOT regexp_full_match(field[2], '\d{4}-\d{2}-\d{2}') OR field[2] < '0001'
            OR try_cast(field[2] AS DATE) IS NULL
    ) || list_filter(
        [('adjDividend', adjDividend), ('dividend', dividend), ('yield', yield)],
        lambda field: NOT regexp_full_match(field[2], '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
            OR if(field[1] = 'yield', try_cast(field[2] AS DECIMAL(18, 10)), try_cast(field[2] AS DECIMAL(12, 6)))
                IS NULL
    ),
    lambda field: trim(field[2], ' ') <> ''
) AS unreadable
FROM raw_dividends
