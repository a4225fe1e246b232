"""Internal rate of return (IRR) calculations."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from payoutlake.functions.dates import DAYS_PER_YEAR
from payoutlake.functions.shipping import pickle_by_value

_TOLERANCE = 1e-13
_MAX_STEPS = 200


def annual_factor(
    price: Column, purchase_date: Column, cash_flow_dates: Column, cash_flows: Column
) -> Column:
    """Return the annual growth factor (1 + IRR) at which the discounted cash flows equal the price; 1.07 means 7%.

    The price and all cash flows must be positive. There must be at least one cash flow, all after `purchase_date`.
    """

    @F.arrow_udf("double")
    def solve(
        prices: pa.Array, purchase_dates: pa.Array, dates: pa.Array, amounts: pa.Array
    ) -> pa.Array:
        counts = dates.value_lengths().to_numpy()
        days = dates.flatten().cast("int32").to_numpy() - np.repeat(
            purchase_dates.cast("int32").to_numpy(), counts
        )
        multiples = amounts.flatten().to_numpy() / np.repeat(prices.to_numpy(), counts)
        return pa.array(solve_factors(days / DAYS_PER_YEAR, multiples, counts))

    return solve(
        price.cast("double"),
        purchase_date,
        cash_flow_dates,
        cash_flows.cast("array<double>"),
    )


@pickle_by_value
def solve_factors(
    years: np.ndarray, multiples: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Solve for the annual growth factors of a batch of purchases.

    Purchase `i` has `counts[i]` consecutive cash flows, expressed as multiples of its price. The log of the present
    value is convex and decreasing in the log of the factor, so Newton's method converges from any initial guess.
    Working in log space avoids overflow.
    """
    starts = np.cumsum(counts) - counts
    log_multiples = np.log(multiples)
    rate = np.zeros(len(counts))
    for _ in range(_MAX_STEPS):
        log_pv = log_multiples - np.repeat(rate, counts) * years
        max_log_pv = np.maximum.reduceat(log_pv, starts)
        weights = np.exp(log_pv - np.repeat(max_log_pv, counts))
        total = np.add.reduceat(weights, starts)
        step = (
            (max_log_pv + np.log(total))
            * total
            / np.add.reduceat(weights * years, starts)
        )
        rate += step
        if np.all(np.abs(step) <= _TOLERANCE * np.maximum(1, np.abs(rate))):
            break
    else:
        raise ArithmeticError(
            f"a rate of return did not converge in {_MAX_STEPS} steps"
        )
    with np.errstate(over="ignore"):
        return np.exp(rate)
