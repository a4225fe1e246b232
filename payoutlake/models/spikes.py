"""Detect payment spikes: special dividends labelled as regular, and unit errors.

Both appear in the growth table as a raise followed by a cut, but the yield distinguishes them. A special dividend is
a real payout, so the yield rises with it; an amount reported in cents leaves the yield unchanged.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payoutlake.functions.parsing import AMOUNT_TYPE
from payoutlake.layers.silver import KEY_COLUMNS

# Minimum multiple of the usual amount for a special dividend. Off-cycle payments have a lower threshold.
MIN_MULTIPLE = 1.4
MIN_MULTIPLE_OFF_CYCLE = 1.2

# A payment is off-cycle if the gap to an adjacent payment is below this fraction of the regular interval.
OFF_CYCLE_RATIO = 0.6

# A unit error exceeds the amount implied by its yield (or by nearby payments, if it has no yield) by this factor,
# and the log10 of its multiple of the usual amount is within this tolerance of an integer.
UNIT_ERROR_FACTOR = 20
UNIT_ERROR_TOLERANCE = 0.15

# A special dividend has displaced a regular one if the adjacent payments are at least this many regular intervals apart.
DISPLACING_GAP = 1.5


def with_spikes(payments: DataFrame) -> DataFrame:
    """Add `usual_amount`, `multiple`, `off_cycle` and `spike` ('special', 'slip' for a unit error, or null).

    The usual amount is the higher of the medians of the previous three and next three payments, so a lasting raise
    or cut is not flagged and one spike doesn't mask the next. A symbol's first or last payment could be part of such a
    level shift, so it is special only if it is also off-cycle. Payments without a regular frequency are never special.
    """
    symbol_window = Window.partitionBy("symbol").orderBy("ex_date")

    def neighbour_median(column: str, direction: int) -> Column:
        near, middle, far = (
            F.lead(column, offset * direction).over(symbol_window)
            for offset in (1, 2, 3)
        )
        lower = F.least(near, middle)
        upper = F.greatest(near, middle)
        return F.greatest(lower, F.least(upper, F.coalesce(far, lower)))

    neighbour_columns = {
        "usual_amount": F.greatest(
            neighbour_median("dividend_adj", -1), neighbour_median("dividend_adj", 1)
        ),
        "_usual_yield": F.greatest(
            neighbour_median("yield_pct", -1), neighbour_median("yield_pct", 1)
        ),
        "_days_before": F.datediff("ex_date", F.lag("ex_date").over(symbol_window)),
        "_days_after": F.datediff(F.lead("ex_date").over(symbol_window), "ex_date"),
    }
    multiple = F.col("dividend_adj").cast("double") / F.col("usual_amount")
    yield_multiple = F.try_divide(F.col("yield_pct").cast("double"), "_usual_yield")
    off_cycle = (
        F.least("_days_before", "_days_after")
        < F.col("frequency_days") * OFF_CYCLE_RATIO
    )
    has_both_neighbours = (
        F.col("_days_before").isNotNull() & F.col("_days_after").isNotNull()
    )
    special_threshold = F.when(off_cycle, MIN_MULTIPLE_OFF_CYCLE).when(
        ~off_cycle & has_both_neighbours, MIN_MULTIPLE
    )
    is_unit_error = (
        (multiple > F.greatest(yield_multiple, F.lit(1)) * UNIT_ERROR_FACTOR)
        & (
            F.abs(F.log10(multiple) - F.round(F.log10(multiple)))
            <= UNIT_ERROR_TOLERANCE
        )
        & ~(_is_labelled_special() & yield_multiple.isNull())
    )
    spike_columns = {
        "multiple": F.round(multiple, 4),
        "off_cycle": off_cycle,
        "spike": F.when(is_unit_error, "slip").when(
            multiple >= special_threshold, "special"
        ),
    }
    return (
        payments.withColumns(neighbour_columns)
        .withColumns(spike_columns)
        .select(*payments.columns, "usual_amount", *spike_columns)
    )


def find_special_dividends(payments: DataFrame) -> DataFrame:
    """Return special dividends labelled with a regular frequency, along with the columns used to detect them."""
    specials = with_spikes(payments).filter("spike = 'special'")
    return specials.select(
        *KEY_COLUMNS,
        "frequency",
        "dividend_adj",
        "usual_amount",
        "multiple",
        "off_cycle"
    )


def find_unit_errors(payments: DataFrame) -> DataFrame:
    """Return payments that are too large by a power of ten, with their likely correct amount and lineage columns."""
    unit_errors = (
        with_spikes(payments)
        .filter("spike = 'slip'")
        .withColumn("likely_amount", _corrected_amount())
    )
    return unit_errors.select(
        *KEY_COLUMNS,
        "dividend_adj",
        "usual_amount",
        "likely_amount",
        "_source",
        "_batch_id"
    )


def get_regular_payments(payments: DataFrame) -> DataFrame:
    """Remove special dividends, whether labelled or detected, and correct unit errors to their likely amount.

    Growth uses row-based lookbacks, so every regular period must keep a row. Silver has one row per ex-date, so a special
    dividend that displaced a regular one is kept as a placeholder. It takes the amount of the adjacent payments if they
    are equal, and null otherwise.
    """
    symbol_window = Window.partitionBy("symbol").orderBy("ex_date")
    corrected_amount = F.when(F.col("spike") == "slip", _corrected_amount()).otherwise(
        F.col("dividend_adj")
    )
    is_special = F.col("spike").eqNullSafe("special") | _is_labelled_special()
    gap_days = F.datediff(
        F.lead("ex_date").over(symbol_window), F.lag("ex_date").over(symbol_window)
    )
    fill_values = {
        name: F.lag(name).over(symbol_window)
        for name in ("dividend_adj", "frequency", "frequency_days")
    }
    keep_row = ~is_special | (
        gap_days >= fill_values["frequency_days"] * DISPLACING_GAP
    )
    previous_amount = fill_values["dividend_adj"]
    fill_values["dividend_adj"] = F.when(
        previous_amount == F.lead("dividend_adj").over(symbol_window), previous_amount
    )
    regular_columns = {
        name: F.when(is_special, value).otherwise(F.col(name))
        for name, value in fill_values.items()
    }
    flagged = (
        with_spikes(payments)
        .withColumn("dividend_adj", corrected_amount)
        .withColumns({"_stays": keep_row, **regular_columns})
    )
    return flagged.filter("_stays").select(*payments.columns)


def _is_labelled_special() -> Column:
    return F.col("frequency").eqNullSafe("Special")


def _corrected_amount() -> Column:
    return (
        F.col("dividend_adj")
        / F.pow(10, F.round(F.log10("multiple"))).cast("decimal(13,0)")
    ).cast(AMOUNT_TYPE)
