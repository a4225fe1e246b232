WITH paid AS $payments
SELECT
    this.symbol, this.ex_date, this.dividend_adj, base.ex_date AS base_ex_date, base.dividend_adj AS base_dividend_adj,
    round((100 * (this.dividend_adj - base.dividend_adj) / base.dividend_adj)::DECIMAL(38, 10), 4)::DECIMAL(22, 4)
        AS yoy_growth_pct
FROM paid AS this
LEFT JOIN paid AS base ON base.symbol = this.symbol AND base.ex_date BETWEEN this.ex_date - 410 AND this.ex_date - 320
QUALIFY 1 = row_number() OVER (
    PARTITION BY this.symbol, this.ex_date ORDER BY abs(this.ex_date - base.ex_date - 365), base.ex_date
)
