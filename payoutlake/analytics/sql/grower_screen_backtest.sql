WITH entries AS (
    FROM $closes
    WHERE month(price_date) = 12
    QUALIFY price_date = max(price_date) OVER (PARTITION BY symbol, year(price_date))
),
held AS (
    SELECT entries.*, arg_max(is_consistent_grower, ex_date) AS is_consistent_grower
    FROM entries
    JOIN $gold_dividend_growth AS growth
        ON growth.symbol = entries.symbol AND ex_year = year(price_date) AND ex_date <= price_date
    GROUP BY ALL
),
months AS (
    SELECT held.*, last_day(make_date(year(price_date) + 1, number, 1)) AS month_end
    FROM held, range(1, 13) AS numbers (number)
),
factors AS (
    SELECT is_consistent_grower, month_end, (
        (
            SELECT arg_max(close_price, price_date) FROM $closes AS c
            WHERE c.symbol = m.symbol AND c.price_date <= month_end
        )
        + (
            SELECT coalesce(sum(dividend_adj), 0) FROM $payments AS p
            WHERE p.symbol = m.symbol AND ex_date > m.price_date AND ex_date <= month_end
        )
    ) / close_price AS factor
    FROM months AS m
    WHERE month_end <= DATE '2025-12-31'
),
baskets AS (
    SELECT is_consistent_grower, month_end, count(*) AS members, avg(factor) AS year_factor FROM factors GROUP BY ALL
)
SELECT *, 100 * year_factor * (
    SELECT coalesce(product(year_factor), 1) FROM baskets AS past
    WHERE past.is_consistent_grower = this.is_consistent_grower
        AND month(past.month_end) = 12 AND year(past.month_end) < year(this.month_end)
) AS index_level
FROM baskets AS this
