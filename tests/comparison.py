"""Helpers for comparing Spark results with DuckDB query results over the same data directory."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tapemill.sources.datasets import DATASETS


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each dataset in ``data_dir``."""
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    for name in DATASETS:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            connection.read_parquet(
                f"{path}/*.parquet" if path.is_dir() else str(path)
            ).create_view(name)
    return connection


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order. Floats use a 1e-9 relative tolerance."""
    actual = _normalize_and_sort(actual)
    expected = _normalize_and_sort(expected)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for field, actual_col, expected_col in zip(
        actual.schema, actual.columns, expected.columns
    ):
        if pa.types.is_floating(field.type):
            matches = np.isclose(
                actual_col.to_numpy(), expected_col.to_numpy(), rtol=1e-9, atol=1e-12
            )
        else:
            matches = pc.equal(actual_col, expected_col).fill_null(False).to_numpy()
        matches = matches | (
            actual_col.is_null().to_numpy() & expected_col.is_null().to_numpy()
        )
        if not matches.all():
            index = int(np.argmin(matches))
            raise AssertionError(
                f"{field.name} differs:\n{_get_row(actual, index)}\n{_get_row(expected, index)}"
            )


def _get_row(table: pa.Table, index: int) -> dict:
    return table.slice(index, 1).to_pylist()[0]


def _normalize_and_sort(table: pa.Table) -> pa.Table:
    tz_naive_fields = [
        (f.name, pa.timestamp("us") if pa.types.is_timestamp(f.type) else f.type)
        for f in table.schema
    ]
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.cast(pa.schema(tz_naive_fields)).sort_by(
        [(field.name, "ascending") for field in sort_fields]
    )
