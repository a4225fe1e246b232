"""Data quality rules for the silver layer."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def any_of(conditions: Iterable[Column]) -> Column:
    """Return whether at least one condition is true. Never null."""
    return F.coalesce(reduce(operator.or_, conditions), F.lit(False))


def flag_reasons() -> dict[str, Column]:
    """Return the conditions that flag a typed record, keyed by rule name."""
    return {
        "adjusted": F.col("dividend_adj") != F.col("dividend_raw"),
        "zero_yield": F.col("yield_pct") == 0,
        "non_positive": F.col("dividend_adj") <= 0,
        "paid_before_ex": F.col("payment_date") < F.col("ex_date"),
    }


def quality_flag() -> Column:
    """Return whether any quality rule is violated. Nulls don't trigger a rule, so incomplete records pass."""
    return any_of(flag_reasons().values())
