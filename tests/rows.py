"""Helpers for building small test inputs and collecting results. All symbols and amounts are synthetic."""

from collections import Counter
from collections.abc import Iterable
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from payoutlake.layers.silver import clean_and_cast, enrich
from payoutlake.sources.inputs import LANDING_SCHEMA
from payoutlake.sources.table import Table

day = date.fromisoformat


def at(**offset: float) -> datetime:
    """Return the timestamp at the given offset from 2025-06-01 00:00 UTC."""
    return datetime(2025, 6, 1, tzinfo=UTC) + timedelta(**offset)


def record(
    symbol: str | None = "AAA",
    date: object = "2024-03-01",
    amount: object = "0.25",
    **overrides: object
) -> dict:
    """Build a valid landing record with optional field overrides. `ratio` sets the `yield` column."""
    return {
        "symbol": symbol,
        "date": None if date is None else str(date),
        "adjDividend": None if amount is None else str(amount),
        "dividend": None if amount is None else str(amount),
        "yield": overrides.pop("ratio", "0.01"),
        "frequency": "Quarterly",
        "_ingested_at": at(),
        "_source": "primary_api",
        "_batch_id": "b1",
        **overrides,
    }


def make_payment_series(
    amounts: Iterable,
    symbol: str = "AAA",
    start: str = "2015-01-05",
    step: int = 91,
    **overrides
) -> list[dict]:
    """Build one landing record per amount, `step` days apart, each paid ten days after its ex-date."""
    ex_dates = (day(start) + timedelta(days=step * i) for i in range(10**6))
    return [
        record(
            symbol,
            ex_date,
            amount,
            **{"paymentDate": str(ex_date + timedelta(days=10)), **overrides}
        )
        for amount, ex_date in zip(amounts, ex_dates, strict=False)
    ]


def make_arrow_table(schema: str, rows: Iterable[dict | tuple]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    row_dicts = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, arrow_schema)


def make_dataframe(
    spark: SparkSession, schema: str, rows: Iterable[dict | tuple]
) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(schema, rows), StructType.fromDDL(schema)
    )


def landed(spark: SparkSession, *records: dict) -> DataFrame:
    return make_dataframe(spark, LANDING_SCHEMA, records)


def make_silver_df(spark: SparkSession, *records: dict) -> DataFrame:
    """Build a silver DataFrame from records with distinct keys. Does not deduplicate."""
    return enrich(clean_and_cast(landed(spark, *records)))


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def row_multiset(df: DataFrame, *columns: str) -> Counter:
    """Count the occurrences of each row as a tuple of the given columns (all columns by default)."""
    return Counter(
        tuple(row.values()) for row in collect_dicts(df.select(*columns or df.columns))
    )


def column(df: DataFrame, name: str, order_by: str = "ex_date") -> list:
    return df.orderBy(order_by).select(name).toArrow()[0].to_pylist()


def list_data_files(table: Table, subdir: str = ".") -> set[Path]:
    """Return the data files of a table, optionally limited to one subdirectory."""
    return set(Path(table.path, subdir).rglob("part-*"))
