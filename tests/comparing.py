"""Helpers for comparing Spark results with DuckDB results and hand-computed values."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame


def create_duckdb_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with create_duckdb_connection(data_dir) as connection:
        return pa.table(connection.sql(sql))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order.

    Floating-point columns are compared with a tolerance because summation order may differ.
    """
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert actual.num_rows == expected.num_rows
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (name, "ascending")
        for name in sorted(actual.column_names, key=float_columns.__contains__)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        left, right = actual[name], expected[name]
        matches = left.is_null().to_numpy() == right.is_null().to_numpy()
        if name in float_columns:
            matches &= np.isclose(
                left.to_numpy(), right.to_numpy(), rtol=1e-9, atol=1e-13, equal_nan=True
            )
        elif not left.equals(right):
            matches &= [x == y for x, y in zip(left.to_pylist(), right.to_pylist())]
        if not matches.all():
            first_mismatch = int(matches.argmin())
            pytest.fail(
                f"{name} differs in {(~matches).sum()} rows, first {actual.slice(first_mismatch, 1).to_pylist()}"
                f" instead of {expected.slice(first_mismatch, 1).to_pylist()}"
            )


def assert_rows(df: DataFrame, expected: list[tuple]) -> None:
    """Assert that the DataFrame's rows match ``expected``, ignoring order."""
    actual = df.toArrow()
    expected_rows = [
        dict(zip(actual.column_names, row, strict=True)) for row in expected
    ]
    assert_same_table(actual, pa.Table.from_pylist(expected_rows, actual.schema))
