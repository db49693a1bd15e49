"""Helpers for comparing Spark results with DuckDB reference queries over the same tables."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from termloom.sources.tables import SCHEMAS


def run_sql(statement: str, folder: str | Path) -> pa.Table:
    """Run a DuckDB statement against the Parquet tables in ``folder``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
        return pa.table(connection.sql(statement))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point rounding."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, expected {expected.num_rows}"
    for name in actual.column_names:
        _assert_same_values(
            name, actual[name].combine_chunks(), expected[name].combine_chunks()
        )


def _sort_rows(result: DataFrame | pa.Table) -> pa.Table:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    sortable_fields = [
        field for field in table.schema if not pa.types.is_list(field.type)
    ]
    sort_keys = sorted(
        sortable_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_keys])


def _assert_same_values(name: str, actual: pa.Array, expected: pa.Array) -> None:
    if pa.types.is_list(actual.type):
        _assert_same_values(name, actual.value_lengths(), expected.value_lengths())
        actual, expected = actual.flatten(), expected.flatten()
    assert (
        actual.type == expected.type
    ), f"{name} is {actual.type}, expected {expected.type}"
    assert actual.is_null() == expected.is_null(), f"{name} differs in its nulls"
    actual_values, expected_values = (
        values.to_numpy(zero_copy_only=False) for values in (actual, expected)
    )
    if pa.types.is_floating(actual.type):
        np.testing.assert_allclose(
            actual_values, expected_values, rtol=1e-9, atol=1e-9, err_msg=name
        )
    else:
        np.testing.assert_array_equal(actual_values, expected_values, err_msg=name)
