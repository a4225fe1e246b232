WITH ends AS (
    FROM $closes
    WHERE month(price_date) = 12
    QUALIFY price_date = max(price_date) OVER (PARTITION BY symbol, year(price_date))
),
years AS (
    SELECT
        this.symbol, year(this.price_date)::INTEGER AS return_year,
        prior.close_price AS start_close, this.close_price AS end_close,
        coalesce(sum(dividend_adj), 0)::DECIMAL(22, 6) AS dividends
    FROM ends AS this
    JOIN ends AS prior ON prior.symbol = this.symbol AND year(prior.price_date) = year(this.price_date) - 1
    LEFT JOIN $payments AS paid
        ON paid.symbol = this.symbol AND ex_date > prior.price_date AND ex_date <= this.price_date
    GROUP BY ALL
)
SELECT
    *,
    round((100 * (end_close - start_close) / start_close)::DECIMAL(38, 11), 4)::DECIMAL(22, 4) AS price_return_pct,
    round((100 * dividends / start_close)::DECIMAL(38, 11), 4)::DECIMAL(22, 4) AS income_return_pct,
    product((end_close + dividends) / start_close) OVER (PARTITION BY symbol ORDER BY return_year) AS total_return_index
FROM years
