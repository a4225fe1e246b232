SELECT
    ex_year, _source,
    count(*) AS row_count,
    count(*) FILTER (dq_flag) AS flagged,
    count(*) FILTER (dividend_adj <> dividend_raw) AS adjusted,
    count(*) FILTER (yield_pct = 0) AS zero_yield,
    count(*) FILTER (dividend_adj <= 0) AS non_positive,
    count(*) FILTER (days_to_payment < 0) AS paid_before_ex,
    count(*) FILTER (NOT dq_flag AND (symbol IS NULL OR ex_date IS NULL OR dividend_adj IS NULL))
        AS unflagged_incomplete
FROM $silver_full_refresh
GROUP BY ex_year, _source
