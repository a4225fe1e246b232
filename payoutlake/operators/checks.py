"""Data quality checks."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def count_failures(
    df: DataFrame, conditions: Mapping[str, Column], label_col: str
) -> DataFrame:
    """Evaluate named failure conditions in one pass, returning `label_col`, `rows_checked`, `failures` and `passed` for each."""
    counts = df.agg(
        F.count("*").alias("rows_checked"),
        *(F.count_if(conditions[name]).alias(name) for name in conditions)
    )
    results = counts.unpivot("rows_checked", list(conditions), label_col, "failures")
    return results.select(
        label_col, "rows_checked", "failures", (F.col("failures") == 0).alias("passed")
    )


def check_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count nulls in each of `columns`, keyed by `column_name`. Empty or unparseable strings don't count as null."""
    return count_failures(
        df, {name: F.col(name).isNull() for name in columns}, "column_name"
    )
