"""Growth rates and their supporting window expressions over a payment series."""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

from payoutlake.functions.dates import DAYS_PER_YEAR
from payoutlake.functions.frequency import DEFAULT_FREQUENCY, map_frequency
from payoutlake.functions.trailing import cumulative_window

GROWTH_TYPE = "decimal(22,4)"


def percent_of(part: Column, total: Column) -> Column:
    """Return decimal `part` as a percentage of `total`, rounded half-up to four places; null unless `total` > 0."""
    return F.when(
        total > 0, ((part / total).cast("decimal(24,6)") * 100).cast(GROWTH_TYPE)
    )


def growth_pct(current: Column, earlier: Column) -> Column:
    """Return the percentage change from `earlier` to `current`; null unless `earlier` is positive."""
    return percent_of(current - earlier, earlier)


def cagr_pct(current: Column, earlier: Column, days: Column) -> Column:
    """Return the compound annual growth rate over `days` in percent; null unless `earlier` and `days` are positive."""
    years = F.round(days / DAYS_PER_YEAR, 6)
    factor = F.pow(current.cast("double") / earlier.cast("double"), 1 / years)
    return F.when((earlier > 0) & (days > 0), F.round((factor - 1) * 100, 4))


def lag_by_years(
    value: Column, frequency: Column, window: WindowSpec, years: int
) -> Column:
    """Lag `value` by the number of payments in `years` at the current row's frequency, defaulting to quarterly.

    The offset is in rows, not days, so a gap or a frequency change shifts the comparison.
    """
    return map_frequency(
        frequency,
        lambda schedule: F.lag(value, schedule.per_year * years).over(window),
        DEFAULT_FREQUENCY,
    )


def cumulative_raises(current: Column, previous: Column, window: WindowSpec) -> Column:
    """Return the running count of dividend raises, including the current row. A cut doesn't reset the count."""
    return F.count_if(current > previous).over(cumulative_window(window))


def is_consistent_grower(
    cagr: Column, raise_count: Column, min_raises: int = 20
) -> Column:
    """Return whether the dividend has a positive CAGR and at least `min_raises` raises. Never null."""
    return F.coalesce((cagr > 0) & (raise_count >= min_raises), F.lit(False))
