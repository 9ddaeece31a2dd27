"""Helpers for comparing Spark results with DuckDB results."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa

# Floating-point sums and means depend on summation order, so they need a tolerance. Other doubles must match exactly.
SUMMED_COLUMNS = {"turnover", "mean_price", "price_ratio"}


def connect(data_dir):
    """Open a DuckDB connection in UTC with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
    return connection


def assert_same_rows(actual: pa.Table, expected: pa.Table, ordered=False):
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    assert len(actual) == len(expected)
    if not ordered:
        sort_keys = [
            (name, "ascending")
            for name in actual.column_names
            if name not in SUMMED_COLUMNS
        ]
        actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        if name in SUMMED_COLUMNS:
            np.testing.assert_allclose(
                actual[name].to_numpy(),
                expected[name].to_numpy(),
                rtol=1e-12,
                err_msg=name,
            )
        elif not actual[name].equals(expected[name]):
            for actual_row, expected_row in zip(
                actual.to_pylist(), expected.to_pylist(), strict=True
            ):
                assert actual_row[name] == expected_row[name], (
                    name,
                    actual_row,
                    expected_row,
                )
