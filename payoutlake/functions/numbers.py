"""Row-level numeric helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp `value` between `low` and `high`, treating null as zero."""
    return F.greatest(
        F.least(F.coalesce(value.cast("double"), F.lit(0.0)), F.lit(high)), F.lit(low)
    )


def log_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the natural logarithm of a ratio; null unless both operands are positive."""
    numer, denom = (
        F.col(operand) if isinstance(operand, str) else operand
        for operand in (numerator, denominator)
    )
    return F.when(denom > 0, F.log(numer.cast("double") / denom))


def lower_median(values: Column) -> Column:
    """Return the median of an array without nulls, using the lower middle value for even lengths; null if empty."""
    return F.get(F.sort_array(values), F.shiftright(F.size(values) - 1, 1))
