-- The growth table of the relation `records`, by looking up the earlier rows by their number.
WITH series AS (
    SELECT *, coalesce(MAP {'Monthly': 12, 'Semi-annual': 2, 'Annual': 1}[frequency], 4) AS per_year
    FROM $numbered_series
),
compared AS (
    SELECT
        this.symbol, this.ex_date, this.ex_year, this.frequency, this.dividend_adj,
        step.dividend_adj AS prev_dividend_adj,
        one.dividend_adj AS yoy_prev_dividend_adj,
        five.dividend_adj AS five_yr_prev_dividend_adj,
        round((100 * (this.dividend_adj - step.dividend_adj) / step.dividend_adj)::DECIMAL(38, 10), 4)::DECIMAL(22, 4)
            AS qoq_growth_pct,
        round((100 * (this.dividend_adj - one.dividend_adj) / one.dividend_adj)::DECIMAL(38, 10), 4)::DECIMAL(22, 4)
            AS yoy_growth_pct,
        round(100 * (
            pow(this.dividend_adj / five.dividend_adj, 1 / round((this.ex_date - five.ex_date) / 365.25, 6)) - 1
        ), 4) AS cagr_5y_pct,
        count(*) FILTER (this.dividend_adj > step.dividend_adj) OVER (PARTITION BY this.symbol ORDER BY this.nth)
            AS cumulative_increases
    FROM series AS this
    LEFT JOIN series AS step ON step.symbol IS NOT DISTINCT FROM this.symbol AND step.nth = this.nth - 1
    LEFT JOIN series AS one ON one.symbol IS NOT DISTINCT FROM this.symbol AND one.nth = this.nth - this.per_year
    LEFT JOIN series AS five ON five.symbol IS NOT DISTINCT FROM this.symbol AND five.nth = this.nth - 5 * this.per_year
)
SELECT *, (cagr_5y_pct > 0 AND cumulative_increases >= 20) IS TRUE AS is_consistent_grower FROM compared
