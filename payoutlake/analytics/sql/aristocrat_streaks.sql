WITH paying AS $paying_years,
rising AS (
    SELECT this.symbol, this.ex_year, this.ex_year - rank() OVER (PARTITION BY this.symbol ORDER BY this.ex_year) AS run
    FROM paying AS this
    JOIN paying AS prior ON prior.symbol = this.symbol AND prior.ex_year = this.ex_year - 1 AND this.total > prior.total
),
runs AS (SELECT symbol, count(*) AS years, max(ex_year) AS end_year FROM rising GROUP BY symbol, run)
SELECT
    symbol,
    coalesce(max(years) FILTER (end_year = 2025), 0)::INTEGER AS current_streak,
    coalesce(max(years), 0)::INTEGER AS longest_streak,
    last(end_year ORDER BY years, end_year) AS longest_end_year,
    current_streak >= 25 AS is_aristocrat
FROM (SELECT DISTINCT symbol FROM paying) LEFT JOIN runs USING (symbol)
GROUP BY symbol
