WITH steps AS (
    SELECT *, lag(dividend_adj) OVER (PARTITION BY symbol, frequency ORDER BY ex_date) AS prev_dividend_adj
    FROM $payments
    WHERE frequency_days IS NOT NULL
),
cuts AS (
    SELECT
        symbol, ex_date, frequency, prev_dividend_adj, dividend_adj,
        round((100 * (prev_dividend_adj - dividend_adj) / prev_dividend_adj)::DECIMAL(38, 10), 4)::DECIMAL(22, 4)
            AS cut_pct,
        (
            SELECT min(later.ex_date) FROM steps AS later
            WHERE later.symbol = cut.symbol AND later.frequency = cut.frequency
                AND later.ex_date > cut.ex_date AND later.dividend_adj >= cut.prev_dividend_adj
        ) AS recovered_on
    FROM steps AS cut
    WHERE dividend_adj <= 0.8 * prev_dividend_adj
)
SELECT *, (recovered_on - ex_date)::INTEGER AS days_to_recover FROM cuts
