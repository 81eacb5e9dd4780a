"""Helpers for comparing a DataFrame with another DataFrame or with a DuckDB query over the same extract."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def connect(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in the extract."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def fetch_sql_rows(data_dir: str | Path, query: str) -> list[tuple]:
    """Run a query against an extract and return all rows."""
    with connect(data_dir) as connection:
        return connection.sql(query).fetchall()


def assert_matches_sql(actual_df: DataFrame, data_dir: str | Path, query: str) -> None:
    """Assert that a DataFrame has the same columns, types and rows as the query result."""
    with connect(data_dir) as connection:
        assert_same_tables(actual_df.toArrow(), connection.sql(query).to_arrow_table())


def assert_same_rows(actual_df: DataFrame, expected_df: DataFrame) -> None:
    """Assert that two DataFrames have the same columns, types and rows."""
    assert_same_tables(actual_df.toArrow(), expected_df.toArrow())


def assert_same_tables(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two Arrow tables match, ignoring row order and floating-point error from summation order."""
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    fields_floats_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        if actual[name].equals(expected[name]):
            continue
        for index, pair in enumerate(
            zip(actual[name].to_pylist(), expected[name].to_pylist())
        ):
            assert _values_equal(
                *pair
            ), f"{name}: {actual.slice(index, 1).to_pylist()} {expected.slice(index, 1).to_pylist()}"


def _values_equal(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected
