"""Compare Spark results with DuckDB query results and with each other, ignoring row order."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from chaintally.plans.sql import expected_sql
from chaintally.sources.raw import SCHEMAS


def run_expected_sql(name: str, data_dir: str) -> pa.Table:
    """Run the reference query `name` in DuckDB against the raw tables in `data_dir`."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for table in SCHEMAS:
            path = Path(data_dir) / f"{table}.parquet"
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(table)
        return connection.sql(expected_sql(name)).to_arrow_table()


def as_table(data: DataFrame | pa.Table) -> pa.Table:
    return data.toArrow() if isinstance(data, DataFrame) else data


def as_tuples(data: DataFrame | pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in as_table(data).columns)))


def _sort_key(row: tuple) -> tuple:
    non_float_keys = [
        (value is None, str(value)) for value in row if not isinstance(value, float)
    ]
    return non_float_keys, [value for value in row if isinstance(value, float)]


def _values_match(left: object, right: object, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=tolerance)
    return left == right


def assert_same_tuples(
    actual: list[tuple], expected: list[tuple], tolerance: float = 1e-9
) -> None:
    """Assert that rows match in any order, including duplicates. Floats may differ by the relative `tolerance`."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for left, right in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert len(left) == len(right)
        assert all(
            _values_match(a, b, tolerance) for a, b in zip(left, right)
        ), f"{left} != {right}"


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that column names, column types and rows match, ignoring row order."""
    actual = as_table(actual)
    expected = as_table(expected)
    assert actual.schema.names == expected.schema.names
    assert (
        actual.schema.types == expected.schema.types
    ), f"{actual.schema.types} != {expected.schema.types}"
    assert_same_tuples(as_tuples(actual), as_tuples(expected), tolerance)
