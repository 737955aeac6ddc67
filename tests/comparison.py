"""Helpers for comparing a job's output with a DuckDB reference query over the same tables."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa


def run_sql(data_dir: str, sql: str) -> pa.Table:
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        # Parquet statistics exclude NaN, so by default DuckDB would let NaN values pass range filters.
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}', can_have_nan = true)"
        )
    return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: pa.Table, expected: pa.Table, tolerance: float = 1e-9
) -> None:
    """Assert that columns, types and rows match, ignoring row order. Floats may differ by ``tolerance``."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    exact_columns = [
        field.name
        for field in actual.schema
        if not (pa.types.is_floating(field.type) or _is_list_type(field.type))
    ]
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [(name, "ascending") for name in exact_columns + float_columns]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        _assert_same_values(
            name,
            actual[name].combine_chunks(),
            expected[name].combine_chunks(),
            tolerance,
        )


def _is_list_type(data_type: pa.DataType) -> bool:
    return pa.types.is_list(data_type) or pa.types.is_large_list(data_type)


def _assert_same_values(
    name: str, actual: pa.Array, expected: pa.Array, tolerance: float
) -> None:
    assert actual.is_null().equals(expected.is_null()), f"{name}: nulls differ"
    if _is_list_type(actual.type):
        assert (
            actual.value_lengths().to_pylist() == expected.value_lengths().to_pylist()
        ), f"{name}: lengths differ"
        _assert_same_values(name, actual.flatten(), expected.flatten(), tolerance)
        return
    assert actual.type == expected.type, f"{name}: {actual.type} is not {expected.type}"
    left, right = (
        values.drop_null().to_numpy(zero_copy_only=False)
        for values in (actual, expected)
    )
    if pa.types.is_floating(actual.type):
        np.testing.assert_allclose(
            left, right, rtol=1e-12, atol=tolerance, err_msg=name
        )
    else:
        np.testing.assert_array_equal(left, right, err_msg=name)
