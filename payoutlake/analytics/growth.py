"""Dividend growth, raises and cuts per payer, based on calendar dates rather than row offsets."""

from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payoutlake.functions.growth import growth_pct, percent_of
from payoutlake.functions.parsing import TOTAL_TYPE
from payoutlake.functions.trailing import cumulative_window
from payoutlake.layers.silver import KEY_COLUMNS


def sum_payments_by_year(payments: DataFrame) -> DataFrame:
    """Aggregate `payment_count` and `total` for each symbol and year with payments."""
    return payments.groupBy("symbol", "ex_year").agg(
        F.count("*").alias("payment_count"), F.sum("dividend_adj").alias("total")
    )


def compute_annual_growth(payments: DataFrame, end_year: int) -> DataFrame:
    """Compute annual totals and growth from each symbol's first to last paying year, zero-filling missing years."""
    window = Window.partitionBy("symbol").orderBy("ex_year")
    year = F.col("ex_year")
    paying_years = sum_payments_by_year(
        _repartition_by_symbol(payments.filter(year <= end_year))
    )
    spans = paying_years.withColumn(
        "span", F.sequence(year, F.coalesce(F.lead(year).over(window) - 1, year))
    )
    all_years = spans.select(
        "symbol",
        "payment_count",
        "total",
        F.posexplode("span").alias("silence", "ex_year"),
    )
    totals = all_years.select(
        "symbol",
        year,
        F.when(F.col("silence") == 0, F.col("payment_count"))
        .otherwise(0)
        .alias("payment_count"),
        F.when(F.col("silence") == 0, F.col("total"))
        .otherwise(0)
        .cast(TOTAL_TYPE)
        .alias("total"),
    )
    with_prior_total = totals.withColumn("prior_total", F.lag("total").over(window))
    return with_prior_total.withColumn(
        "growth_pct", growth_pct(F.col("total"), F.col("prior_total"))
    )


def compute_growth_streaks(
    payments: DataFrame, end_year: int, aristocrat_years: int = 25
) -> DataFrame:
    """Compute each symbol's longest streak of increasing annual totals and its current streak as of `end_year`."""
    window = Window.partitionBy("symbol").orderBy("ex_year")
    year, streak = F.col("ex_year"), F.col("streak")
    is_increase = (F.lag(year).over(window) == year - 1) & (
        F.col("total") > F.lag("total").over(window)
    )
    totals = sum_payments_by_year(
        _repartition_by_symbol(payments.filter(year <= end_year))
    )
    streak_starts = totals.withColumn(
        "start", F.when(is_increase, None).otherwise(year)
    )
    streaks = streak_starts.withColumn(
        "streak", year - F.max("start").over(cumulative_window(window))
    )
    current_streak = F.max(F.when(year == end_year, streak).otherwise(0))
    return streaks.groupBy("symbol").agg(
        current_streak.alias("current_streak"),
        F.max(streak).alias("longest_streak"),
        F.max(F.when(streak > 0, F.struct(streak, year)))["ex_year"].alias(
            "longest_end_year"
        ),
        (current_streak >= aristocrat_years).alias("is_aristocrat"),
    )


def compute_raise_streaks(payments: DataFrame) -> DataFrame:
    """Label payments 'first', 'raise', 'hold' or 'cut', and count consecutive raises and raises since the last cut."""
    window = Window.partitionBy("symbol").orderBy("ex_date")
    amount = F.col("dividend_adj")
    previous = F.lag("dividend_adj").over(window)
    change = (
        F.when(amount > previous, "raise")
        .when(amount == previous, "hold")
        .when(amount < previous, "cut")
    )
    direction = F.col("direction")
    raises = F.col("raises")

    def count_raises_since(is_reset: Column) -> Column:
        return (
            raises
            - F.max(F.when(is_reset, raises).otherwise(0)).over(
                cumulative_window(window)
            )
        ).cast("int")

    classified = payments.withColumn("direction", change.otherwise("first"))
    return classified.withColumn(
        "raises", F.count_if(direction == "raise").over(cumulative_window(window))
    ).select(
        *KEY_COLUMNS,
        amount,
        direction,
        count_raises_since(direction != "raise").alias("consecutive_raises"),
        count_raises_since(direction == "cut").alias("raises_since_cut"),
        F.max(F.when(direction == "raise", F.col("ex_date")))
        .over(cumulative_window(window))
        .alias("last_raise_date"),
    )


def compute_date_matched_growth(
    payments: DataFrame, lookback_days: int = 365, tolerance_days: int = 45
) -> DataFrame:
    """Compute growth over the payment nearest `lookback_days` earlier, within `tolerance_days` (earliest on ties)."""
    window = Window.partitionBy("symbol").orderBy("day")
    payment = F.struct("ex_date", "dividend_adj")
    with_candidates = payments.withColumn("day", F.unix_date("ex_date")).withColumns(
        {
            "early": F.last(payment).over(
                window.rangeBetween(-lookback_days - tolerance_days, -lookback_days)
            ),
            "late": F.first(payment).over(
                window.rangeBetween(1 - lookback_days, tolerance_days - lookback_days)
            ),
        }
    )

    def days_from_target(candidate_col: str) -> Column:
        return F.abs(F.datediff("ex_date", f"{candidate_col}.ex_date") - lookback_days)

    base = F.when(
        days_from_target("late") < days_from_target("early"), F.col("late")
    ).otherwise(F.coalesce("early", "late"))
    return with_candidates.withColumn("base", base).select(
        *KEY_COLUMNS,
        "dividend_adj",
        F.col("base.ex_date").alias("base_ex_date"),
        F.col("base.dividend_adj").alias("base_dividend_adj"),
        growth_pct(F.col("dividend_adj"), F.col("base.dividend_adj")).alias(
            "yoy_growth_pct"
        ),
    )


def cuts(payments: DataFrame, max_ratio: Decimal = Decimal("0.8")) -> DataFrame:
    """Find regular payments of at most `max_ratio` times the previous amount, and when they recovered to that amount.

    Payments are compared within each symbol and frequency, so switching to smaller, more frequent ones is not a cut.
    """
    partition_cols = ("symbol", "frequency")
    amount = F.col("dividend_adj")
    previous = F.col("prev_dividend_adj")
    with_previous = payments.filter("frequency_days is not null").withColumn(
        "prev_dividend_adj",
        F.lag(amount).over(Window.partitionBy(*partition_cols).orderBy("ex_date")),
    )
    # Recovery requires a raise. Group raises by year with their maximum so the search can skip entire years.
    yearly_changes = with_previous.groupBy(*partition_cols, "ex_year").agg(
        F.collect_list(
            F.when(
                amount <= previous * max_ratio, F.struct("ex_date", previous, amount)
            )
        ).alias("cuts"),
        F.collect_list(F.when(amount > previous, F.struct("ex_date", amount))).alias(
            "raises"
        ),
        F.max(F.when(amount > previous, amount)).alias("peak"),
    )
    histories = yearly_changes.groupBy(*partition_cols).agg(
        F.flatten(F.collect_list("cuts")).alias("cuts"),
        F.sort_array(F.collect_list(F.struct("ex_year", "peak", "raises"))).alias(
            "years"
        ),
    )
    with_recovery = F.transform(
        "cuts",
        lambda cut: cut.withField("recovered_on", _recovery_date(cut, F.col("years"))),
    )
    return histories.select(*partition_cols, F.inline(with_recovery)).select(
        *KEY_COLUMNS,
        "frequency",
        previous,
        amount,
        percent_of(previous - amount, previous).alias("cut_pct"),
        "recovered_on",
        F.datediff("recovered_on", "ex_date").alias("days_to_recover"),
    )


def detect_lifecycle_events(
    payments: DataFrame, today: date, max_gap_intervals: int = 3
) -> DataFrame:
    """Detect 'initiated', 'suspended', 'resumed' and 'changed_frequency' events in each payer's regular dividends.

    A gap longer than `max_gap_intervals` intervals is a suspension, dated to when the first missed payment was due.
    Payments with an ex-date after `today` are ignored.
    """
    window = Window.partitionBy("symbol").orderBy("ex_date")
    gap_days = F.datediff(
        F.coalesce(F.lead("ex_date").over(window), F.lit(today)), "ex_date"
    )
    regular_payments = payments.filter(
        F.col("frequency_days").isNotNull() & (F.col("ex_date") <= today)
    )
    with_gap_flag = regular_payments.withColumn(
        "breaks_off", gap_days > F.col("frequency_days") * max_gap_intervals
    )
    start_event = (
        F.when(F.lag("ex_date").over(window).isNull(), "initiated")
        .when(F.lag("breaks_off").over(window), "resumed")
        .when(
            F.lag("frequency").over(window) != F.col("frequency"), "changed_frequency"
        )
    )
    end_event = F.when(F.col("breaks_off"), "suspended")
    due_date = F.date_add("ex_date", "frequency_days")
    stacked_events = F.stack(F.lit(2), "opening", "ex_date", end_event, due_date).alias(
        "event", "event_date"
    )
    events = with_gap_flag.withColumn("opening", start_event).select(
        "symbol", stacked_events, "frequency", "dividend_adj"
    )
    return events.filter("event is not null")


def _recovery_date(cut: Column, years: Column) -> Column:
    cut_date = cut["ex_date"]
    target = cut["prev_dividend_adj"]
    candidate_years = F.filter(
        years,
        lambda year: (year["ex_year"] >= F.year(cut_date)) & (year["peak"] >= target),
    )
    # The peak in the year of the cut may precede the cut, so check the first two candidate years.
    raises = F.flatten(F.slice(candidate_years, 1, 2)["raises"])
    recoveries = F.filter(
        raises,
        lambda payment: (payment["ex_date"] > cut_date)
        & (payment["dividend_adj"] >= target),
    )
    return F.array_min(recoveries["ex_date"])


def _repartition_by_symbol(payments: DataFrame) -> DataFrame:
    # Lets the yearly aggregation and the subsequent window functions share a single shuffle.
    return payments.repartition("symbol")
