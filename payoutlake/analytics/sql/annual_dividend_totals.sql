WITH paying AS $paying_years,
grid AS (
    SELECT symbol, unnest(generate_series(min(ex_year), max(ex_year)))::INTEGER AS ex_year FROM paying GROUP BY symbol
),
filled AS (
    SELECT symbol, ex_year, coalesce(payment_count, 0) AS payment_count, coalesce(total, 0)::DECIMAL(22, 6) AS total
    FROM grid LEFT JOIN paying USING (symbol, ex_year)
)
SELECT
    this.*,
    prior.total AS prior_total,
    round((100 * (this.total - prior.total) / nullif(prior.total, 0))::DECIMAL(38, 10), 4)::DECIMAL(22, 4) AS growth_pct
FROM filled AS this
LEFT JOIN filled AS prior ON prior.symbol = this.symbol AND prior.ex_year = this.ex_year - 1
