SELECT
    ['year_sector', 'year', 'sector', 'all'][grouping(ex_year, sector) + 1] AS level,
    ex_year, sector,
    count(*) FILTER (dividend_adj > prev_dividend_adj) AS raises,
    count(*) FILTER (dividend_adj = prev_dividend_adj) AS holds,
    count(*) FILTER (dividend_adj < prev_dividend_adj) AS cuts,
    count(DISTINCT symbol) AS symbols,
    count(DISTINCT symbol) FILTER (dividend_adj < prev_dividend_adj) AS symbols_cutting
FROM $gold_dividend_growth LEFT JOIN securities USING (symbol)
WHERE symbol IS NOT NULL AND ex_date IS NOT NULL AND dividend_adj IS NOT NULL AND prev_dividend_adj IS NOT NULL
GROUP BY CUBE (ex_year, sector)
HAVING count(*) > 0
