"""Helpers for running DuckDB queries on a data directory and comparing unordered results."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa


def run_sql(statement: str, data_dir: str | Path) -> pa.Table:
    """Run a SQL statement with each Parquet table in ``data_dir`` registered as a same-named view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            pattern = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(pattern)).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def _to_arrow(table) -> pa.Table:
    return table if isinstance(table, pa.Table) else table.toArrow()


def assert_same_rows(actual, expected) -> None:
    """Assert that Spark or Arrow tables have equal schemas and rows (any order, float rtol 1e-9)."""
    actual, expected = _to_arrow(actual), _to_arrow(expected)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows

    fields = sorted(actual.schema, key=lambda field: pa.types.is_floating(field.type))
    sort_keys = [(field.name, "ascending") for field in fields]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in fields:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(expected_col.is_null()), field.name
            np.testing.assert_allclose(
                actual_col.drop_null(),
                expected_col.drop_null(),
                rtol=1e-9,
                atol=1e-11,
                equal_nan=False,
                err_msg=field.name,
            )
        else:
            assert actual_col.to_pylist() == expected_col.to_pylist(), field.name


def collect_sorted_rows(df, *columns: str) -> list[tuple]:
    """Collect a DataFrame's rows as tuples in ascending order, nulls first."""
    selected_df = df.select(*columns) if columns else df
    rows = [tuple(row) for row in selected_df.collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
