WITH members AS (
    SELECT symbol, ex_year, sector, cagr_5y_pct
    FROM $gold_dividend_growth JOIN securities USING (symbol)
    WHERE cagr_5y_pct IS NOT NULL
    QUALIFY ex_date = max(ex_date) OVER (PARTITION BY symbol, ex_year)
)
SELECT
    *,
    count(*) OVER peer_group AS peers,
    median(cagr_5y_pct) OVER peer_group AS sector_median,
    rank() OVER (peer_group ORDER BY cagr_5y_pct DESC)::INTEGER AS growth_rank,
    percent_rank() OVER (peer_group ORDER BY cagr_5y_pct) AS percentile
FROM members
WINDOW peer_group AS (PARTITION BY sector, ex_year)
