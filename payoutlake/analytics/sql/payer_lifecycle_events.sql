WITH regular AS (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY ex_date) AS nth
    FROM $silver_full_refresh
    WHERE frequency_days IS NOT NULL AND ex_date <= DATE '2026-01-01'
        AND symbol IS NOT NULL AND ex_date <> DATE '1970-01-01' AND dividend_adj > 0
),
pairs AS (
    SELECT this, next, coalesce(next.ex_date, DATE '2026-01-01') - this.ex_date > 3 * this.frequency_days AS is_break
    FROM regular AS this LEFT JOIN regular AS next ON next.symbol = this.symbol AND next.nth = this.nth + 1
)
SELECT symbol, 'initiated' AS event, ex_date AS event_date, frequency, dividend_adj FROM regular WHERE nth = 1
UNION ALL
SELECT this.symbol, 'suspended', this.ex_date + this.frequency_days, this.frequency, this.dividend_adj
FROM pairs
WHERE is_break
UNION ALL
SELECT this.symbol, if(is_break, 'resumed', 'changed_frequency'), next.ex_date, next.frequency, next.dividend_adj
FROM pairs
WHERE next.ex_date IS NOT NULL AND (is_break OR next.frequency <> this.frequency)
