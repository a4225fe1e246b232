"""Market-wide comparisons of dividend payers: screens, sector rankings, breadth and distributions."""

from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payoutlake.functions.trailing import cumulative_window, whole
from payoutlake.layers.gold import with_growth_metrics, with_yield_metrics
from payoutlake.layers.silver import KEY_COLUMNS, LAGS, filter_unflagged
from payoutlake.operators.joins import join_null_safe
from payoutlake.operators.ranking import first_per_key, top_n_overall
from payoutlake.operators.sequences import with_running_totals
from payoutlake.operators.skew import find_hot_keys
from payoutlake.sources.scratch import materialise

LAG_PERCENTILES = {
    "p50_days": Decimal("0.5"),
    "p90_days": Decimal("0.9"),
    "p99_days": Decimal("0.99"),
}
YIELD_QUANTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}

# Aggregation levels of the year and sector cube, indexed by grouping ID.
_GROUPING_LEVELS = ["year_sector", "year", "sector", "all"]


def get_top_compounders(
    silver: DataFrame, securities: DataFrame, today: date, limit: int = 100
) -> DataFrame:
    """Return the `limit` fastest consistent growers whose latest payment is within 365 days and up year over year."""
    metrics = with_yield_metrics(with_growth_metrics(filter_unflagged(silver)))
    recent = metrics.filter(
        F.col("ex_date").between(today - timedelta(days=365), today)
    )
    growers = first_per_key(recent, ["symbol"], [F.desc("ex_date")]).filter(
        "is_consistent_grower and yoy_growth_pct > 0"
    )
    ranked = top_n_overall(
        growers.join(securities, "symbol"), [F.desc("cagr_5y_pct"), "symbol"], limit
    )
    growth_cols = ("cagr_5y_pct", "yoy_growth_pct", "cumulative_increases")
    return ranked.select(
        "position",
        "symbol",
        "issuer_name",
        "sector",
        "ex_date",
        *growth_cols,
        "yield_ma_4q",
    )


def rank_growth_by_sector(growth: DataFrame, securities: DataFrame) -> DataFrame:
    """Rank each symbol's year-end five-year CAGR within its sector and add the sector median.

    Sector size scales with the market, so ranks are derived from cumulative counts over distinct values, with large
    groups split across multiple tasks.
    """
    keys = ["sector", "ex_year"]
    metric = "cagr_5y_pct"
    year_ends = (
        growth.dropna(subset=[metric])
        .groupBy("symbol", "ex_year")
        .agg(F.max_by(metric, "ex_date").alias(metric))
    )
    members = materialise(
        year_ends.join(securities.select("symbol", "sector"), "symbol")
    )
    value_counts = with_running_totals(
        members.groupBy(*keys, metric).count(),
        keys,
        [metric],
        ["count"],
        find_hot_keys(members, keys),
    )

    peer_count = F.col("count_total")
    cumulative_count = F.col("count_so_far")
    count_below = cumulative_count - F.col("count")
    median_rows = value_counts.filter(
        (cumulative_count * 2 >= peer_count) & (count_below * 2 <= peer_count)
    )
    medians = median_rows.groupBy(*keys).agg(F.avg(metric).alias("sector_median"))
    return join_null_safe(
        join_null_safe(members, value_counts, [*keys, metric]), medians, keys
    ).select(
        "symbol",
        "ex_year",
        "sector",
        metric,
        peer_count.alias("peers"),
        "sector_median",
        (peer_count - cumulative_count + 1).cast("int").alias("growth_rank"),
        (count_below / F.greatest(peer_count - 1, F.lit(1))).alias("percentile"),
    )


def compute_market_breadth(growth: DataFrame, securities: DataFrame) -> DataFrame:
    """Count raises, holds, cuts and distinct symbols by year and sector, including all subtotals."""
    amount = F.col("dividend_adj")
    previous = F.col("prev_dividend_adj")
    changes = {
        "raises": amount > previous,
        "holds": amount == previous,
        "cuts": amount < previous,
    }
    comparable = growth.dropna(
        subset=[*KEY_COLUMNS, "dividend_adj", "prev_dividend_adj"]
    )
    yearly = comparable.groupBy("symbol", "ex_year").agg(
        *(F.count_if(changes[name]).alias(name) for name in changes)
    )

    # For totals across years, count each symbol only in its first qualifying year to avoid a distinct count.
    has_cut = F.col("cuts") > 0
    window = cumulative_window(Window.partitionBy("symbol").orderBy("ex_year"))
    numbered = yearly.withColumns(
        {
            "nth_year": F.count("*").over(window),
            "nth_cut_year": F.count_if(has_cut).over(window),
        }
    )

    def count_symbols(condition: Column, ordinal_col: str) -> Column:
        distinct_count = F.count_if(condition & (F.col(ordinal_col) == 1))
        return F.when(F.grouping("ex_year") == 1, distinct_count).otherwise(
            F.count_if(condition)
        )

    cube = numbered.join(securities.select("symbol", "sector"), "symbol", "left").cube(
        "ex_year", "sector"
    )
    counts = cube.agg(
        F.lit(_GROUPING_LEVELS)[F.grouping_id().cast("int")].alias("level"),
        *(F.sum(name).alias(name) for name in changes),
        count_symbols(F.lit(True), "nth_year").alias("symbols"),
        count_symbols(has_cut, "nth_cut_year").alias("symbols_cutting"),
    )
    return counts.select(
        "level", "ex_year", "sector", *changes, "symbols", "symbols_cutting"
    )


def compute_lag_percentiles(silver: DataFrame) -> DataFrame:
    """Compute exact percentiles of each lag by year and frequency.

    Lags are whole days, so each group is pre-aggregated to a small histogram before the shuffle, regardless of size.
    """
    keys = ["metric", "ex_year", "frequency"]
    days = F.col("days")
    lags = (
        filter_unflagged(silver)
        .unpivot(["ex_year", "frequency"], list(LAGS), "metric", "days")
        .filter(days.isNotNull())
    )
    window = Window.partitionBy(*keys).orderBy(days)
    histogram = lags.groupBy(*keys, days).count()
    cumulative = histogram.withColumns(
        {
            "through": F.sum("count").over(cumulative_window(window)),
            "n": F.sum("count").over(whole(window)),
        }
    )
    percentiles = (
        F.min(F.when(F.col("through") >= F.col("n") * quantile, days)).alias(name)
        for name, quantile in LAG_PERCENTILES.items()
    )
    return cumulative.groupBy(*keys, "n").agg(
        F.min(days).alias("min_days"), *percentiles, F.max(days).alias("max_days")
    )


def estimate_yield_quantiles(silver: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate yield quantiles by year and frequency, with a rank error of at most group size / `accuracy`."""
    quantiles = F.percentile_approx(
        "yield_pct", list(YIELD_QUANTILES.values()), accuracy
    )
    groups = (
        filter_unflagged(silver)
        .dropna(subset=["ex_date", "yield_pct"])
        .groupBy("ex_year", "frequency")
    )
    return groups.agg(
        F.count("*").alias("n"),
        *(quantiles[i].alias(name) for i, name in enumerate(YIELD_QUANTILES)),
    )
