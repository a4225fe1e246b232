"""Payment frequencies and their expected schedules."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F


class PaymentSchedule(NamedTuple):
    days: int
    per_year: int


# Days between payments and payments per year for each regular frequency.
FREQUENCIES = {
    "Monthly": PaymentSchedule(days=30, per_year=12),
    "Quarterly": PaymentSchedule(days=91, per_year=4),
    "Semi-annual": PaymentSchedule(days=182, per_year=2),
    "Annual": PaymentSchedule(days=365, per_year=1),
}

# Assumed when a payer's frequency is unknown.
DEFAULT_FREQUENCY = "Quarterly"


def map_frequency(
    frequency: Column,
    mapper: Callable[[PaymentSchedule], Column],
    fallback: str | None = None,
) -> Column:
    """Apply `mapper` to each row's payment schedule. Unrecognised labels use `fallback`, or return null without one."""
    case_expr = F
    for label, schedule in FREQUENCIES.items():
        if label != fallback:
            case_expr = case_expr.when(frequency == label, mapper(schedule))
    return case_expr.otherwise(mapper(FREQUENCIES[fallback])) if fallback else case_expr


def frequency_days(frequency: Column) -> Column:
    """Return the expected days between payments, or null for an irregular or unknown frequency."""
    return map_frequency(frequency, lambda schedule: F.lit(schedule.days))
