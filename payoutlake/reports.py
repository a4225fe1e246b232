"""Registry of built-in reports by name. Each takes a SparkSession and a data directory, and returns a DataFrame."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from payoutlake.analytics import queries as analytics
from payoutlake.audits import queries as audits
from payoutlake.models import queries as models
from payoutlake.plans import queries as plans
from payoutlake.portfolio import queries as portfolio
from payoutlake.streaming import queries as streaming

REPORTS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (plans, audits, analytics, portfolio, models, streaming)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and inspect.getmodule(function) is module
    and not name.startswith("_")
}


def parameters(report_name: str) -> dict[str, object]:
    """Return a report's parameters and their defaults, excluding the session and data directory."""
    _, _, *optional_params = inspect.signature(REPORTS[report_name]).parameters.values()
    return {parameter.name: parameter.default for parameter in optional_params}
