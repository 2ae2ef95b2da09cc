"""Helpers for comparing Spark results with DuckDB results or with other Spark results."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

Rows = DataFrame | duckdb.DuckDBPyRelation | pa.Table


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    connection.execute("SET timezone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        files = f"{path}/*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
    return connection


def as_arrow(rows: Rows) -> pa.Table:
    if isinstance(rows, pa.Table):
        return rows
    table = rows.toArrow() if isinstance(rows, DataFrame) else rows.to_arrow_table()
    utc_types = [
        pa.timestamp("us", "UTC") if getattr(field.type, "tz", None) else field.type
        for field in table.schema
    ]
    return table.cast(pa.schema(zip(table.column_names, utc_types)))


def assert_same_rows(actual_rows: Rows, expected_rows: Rows) -> None:
    """Assert that column names, types and rows match, ignoring row order and float error from summation order."""
    actual = as_arrow(actual_rows)
    expected = as_arrow(expected_rows)
    assert list(zip(actual.column_names, actual.schema.types)) == list(
        zip(expected.column_names, expected.schema.types)
    )
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"

    sort_fields = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in sort_fields]
    actual = actual.sort_by(sort_keys)
    expected = expected.sort_by(sort_keys)
    for field in sort_fields:
        mismatches = _mismatch_indices(actual[field.name], expected[field.name])
        if len(mismatches):
            row_index = int(mismatches[0])
            raise AssertionError(
                f"{len(mismatches)} values of {field.name} differ, first {actual[field.name][row_index]} instead of "
                f"{expected[field.name][row_index]} in {expected.slice(row_index, 1).to_pylist()[0]}"
            )


def _mismatch_indices(actual: pa.ChunkedArray, expected: pa.ChunkedArray) -> np.ndarray:
    if pa.types.is_floating(actual.type):
        is_close = np.isclose(
            actual.to_numpy(), expected.to_numpy(), rtol=1e-11, atol=0, equal_nan=True
        )
        return np.flatnonzero(
            ~is_close | (actual.is_null().to_numpy() != expected.is_null().to_numpy())
        )
    if actual.equals(expected):
        return np.array([])
    return np.flatnonzero(
        [left != right for left, right in zip(actual.to_pylist(), expected.to_pylist())]
    )
