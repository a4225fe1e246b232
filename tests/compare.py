"""Helpers for comparing a DataFrame with the result of a DuckDB query."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run `sql` in DuckDB against the input tables in `data_dir`."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(str(path)).create_view(path.stem)
        return conn.sql(sql).to_arrow_table()


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that `result_df` has the same schema and rows as the result of `sql`, ignoring row order."""
    assert_same_table(result_df.toArrow(), run_sql(sql, data_dir))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables are equal, ignoring row order and comparing doubles with a tolerance."""
    with duckdb.connect() as conn:
        relations = [conn.from_arrow(table) for table in (actual, expected)]
        schemas = [
            list(zip(relation.columns, map(str, relation.types), strict=True))
            for relation in relations
        ]
        assert schemas[0] == schemas[1], f"{schemas[0]} != {schemas[1]}"
        order_by = ", ".join(
            f'"{name}"'
            for name, _ in sorted(schemas[0], key=lambda column: column[1] == "DOUBLE")
        )
        actual, expected = (
            relation.order(order_by).to_arrow_table() for relation in relations
        )
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for name in actual.column_names:
        if not actual[name].equals(expected[name]):
            for i, pair in enumerate(
                zip(actual[name].to_pylist(), expected[name].to_pylist(), strict=True)
            ):
                assert _values_equal(
                    *pair
                ), f"{name}: {actual.slice(i, 1).to_pylist()} != {expected.slice(i, 1).to_pylist()}"


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right
