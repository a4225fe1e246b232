WITH RECURSIVE schedules AS (
    SELECT symbol, list((ex_date, payment_date, dividend_adj) ORDER BY ex_date) AS schedule
    FROM $payments
    WHERE payment_date IS NOT NULL
    GROUP BY symbol, ex_year
    HAVING count(*) > 1
),
links AS (
    SELECT DISTINCT one.symbol, other.symbol AS reached
    FROM schedules AS one JOIN schedules AS other USING (schedule)
    WHERE one.symbol <> other.symbol
),
connected AS (
    FROM links
    UNION
    SELECT connected.symbol, links.reached FROM connected JOIN links ON links.symbol = connected.reached
)
SELECT symbol, min(reached) AS group_symbol, count(*) AS group_size FROM connected GROUP BY symbol
