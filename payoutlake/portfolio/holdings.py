"""Holding periods, dividend entitlements and cost basis derived from trades."""

from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payoutlake.functions.trailing import cumulative_window
from payoutlake.operators.joins import salted_join, split_by_match
from payoutlake.operators.sequences import with_running_totals
from payoutlake.operators.skew import HotKeys, find_hot_keys
from payoutlake.sources.scratch import materialise

POSITION_KEY = ("portfolio_id", "symbol")
SHARES_TYPE = "decimal(24,4)"
CASH_TYPE = "decimal(38,10)"

# Estimated number of dividends per trade. This fan-out makes widely held symbols expensive to join.
DIVIDENDS_PER_TRADE = 20


class Holdings(NamedTuple):
    """Portfolio holding periods (`spells`) and hot symbols with too many holders for a single task (`crowded`).

    `shares_held` is the start-of-day balance from `held_after` (exclusive) to `held_through` (inclusive).
    `held_through` is null for open-ended periods.
    """

    spells: DataFrame
    crowded: HotKeys | None

    def lasting_until(self, cutoff_date: date) -> "Holdings":
        """Return the holdings clipped to dates on or after `cutoff_date`."""
        active_periods = self.spells.filter(
            F.col("held_through").isNull() | (F.col("held_through") >= cutoff_date)
        )
        clipped_start = F.greatest("held_after", F.date_sub(F.lit(cutoff_date), 1))
        return self._replace(
            spells=active_periods.withColumn("held_after", clipped_start)
        )

    def materialised(self) -> "Holdings":
        """Return a copy with the holding periods materialised for reuse."""
        return Holdings(materialise(self.spells), self.crowded)


def compute_holdings(trades: DataFrame) -> Holdings:
    """Build holdings from deduplicated `trades`, excluding closed and oversold positions.

    Non-skewed symbols need a single shuffle. Trades in hot symbols are deduplicated and netted per day in separate
    shuffles, so even the most active position reaches its window task with at most one row per calendar day.
    """
    hot_keys = find_hot_keys(trades, ["symbol"], DIVIDENDS_PER_TRADE)
    if hot_keys is None:
        return Holdings(_build_holding_periods(trades.repartition(*POSITION_KEY)), None)
    skewed, regular = split_by_match(trades, hot_keys.rows, hot_keys.key)
    return Holdings(
        _build_holding_periods(regular.repartition(*POSITION_KEY)).union(
            _build_holding_periods(skewed)
        ),
        hot_keys,
    )


def compute_entitlements(
    holdings: Holdings, dividends: DataFrame, as_of_date: Column, today: date
) -> DataFrame:
    """Return one row per dividend and portfolio holding its symbol at the start of `as_of_date`, with `shares_held`.

    The range join is binned by calendar year, so short holding periods aren't compared with the full dividend history.
    All dates from the year of `today` onwards share one bin, which bounds open-ended periods.
    """

    def to_year_bin(date_column: Column | str) -> Column:
        return F.year(F.least(date_column, F.lit(today)))

    periods = holdings.spells.withColumn(
        "_year",
        F.explode(F.sequence(to_year_bin("held_after"), to_year_bin("held_through"))),
    )
    binned_dividends = dividends.withColumn("_year", to_year_bin(as_of_date))
    joined = salted_join(
        periods,
        binned_dividends,
        ["symbol", "_year"],
        holdings.crowded,
        spread_by="portfolio_id",
    )
    is_held = (as_of_date > F.col("held_after")) & (
        as_of_date <= F.coalesce("held_through", as_of_date)
    )
    return joined.filter(is_held).select(
        "portfolio_id", *dividends.columns, "shares_held"
    )


def compute_open_positions(trades: DataFrame) -> DataFrame:
    """Compute `shares_held`, `open_lots` and `cost_basis` for each open position using FIFO lot matching.

    Trades are deduplicated first. The cost basis is null if any open lot has no price.
    """
    shares, zero = F.col("shares"), F.lit(0)
    sides = {"bought": F.greatest(shares, zero), "sold": F.greatest(-shares, zero)}
    deduplicated = trades.distinct().withColumns(sides)
    running_totals = with_running_totals(
        deduplicated,
        POSITION_KEY,
        ["trade_date", "trade_id"],
        list(sides),
        find_hot_keys(trades, POSITION_KEY),
    )
    unsold = F.greatest(F.col("bought_so_far") - F.col("sold_total"), zero)
    open_lots = running_totals.withColumn(
        "left", F.least("bought", unsold).cast("decimal(14,4)")
    ).filter("left > 0")
    cost_basis = F.when(
        F.count("trade_price") == F.count("*"),
        F.sum(F.col("left") * F.col("trade_price")),
    )
    return open_lots.groupBy(*POSITION_KEY).agg(
        F.sum("left").alias("shares_held"),
        F.count("*").alias("open_lots"),
        cost_basis.alias("cost_basis"),
    )


def _build_holding_periods(trades: DataFrame) -> DataFrame:
    daily_net_shares = (
        trades.distinct()
        .groupBy(*POSITION_KEY, "trade_date")
        .agg(F.sum("shares").alias("shares"))
    )
    position_window = Window.partitionBy(*POSITION_KEY).orderBy("trade_date")
    periods = daily_net_shares.select(
        *POSITION_KEY,
        F.col("trade_date").alias("held_after"),
        F.lead("trade_date").over(position_window).alias("held_through"),
        F.sum("shares")
        .over(cumulative_window(position_window))
        .cast(SHARES_TYPE)
        .alias("shares_held"),
    )
    return periods.filter("shares_held > 0")
