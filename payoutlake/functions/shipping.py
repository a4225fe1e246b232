"""Serialisation of Python helpers for use on executors."""

import sys
from collections.abc import Callable

from pyspark import cloudpickle


def pickle_by_value(helper: Callable) -> Callable:
    """Register the module of `helper` for pickling by value, so executors don't need this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[helper.__module__])
    return helper
