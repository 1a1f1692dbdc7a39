"""Helpers for comparing Spark results with each other and with DuckDB query results."""

import duckdb
import numpy as np
import pyarrow as pa

from lendlake.sources.schemas import SCHEMAS

# These columns are rounded to three decimals, and engines may round near-ties differently.
_ROUNDED_USD_COLUMNS = {"supply_balance_usd", "borrow_balance_usd"}


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the raw Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual, expected) -> None:
    """Assert that columns, types and rows match, ignoring row order.

    Floats are compared with a tolerance of 1e-9, which is relaxed for rounded USD columns.
    """
    actual, expected = (
        data if isinstance(data, pa.Table) else data.toArrow()
        for data in (actual, expected)
    )
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_table(actual), _sort_table(expected)
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls differ in {name}"
            _assert_close(actual_col.to_numpy(), expected_col.to_numpy(), name)
        else:
            assert actual_col.to_pylist() == expected_col.to_pylist(), name


def _assert_close(actual, expected, column_name):
    if column_name in _ROUNDED_USD_COLUMNS:
        mismatches = ~np.isclose(actual, expected, rtol=1e-9, atol=1e-9, equal_nan=True)
        assert mismatches.sum() <= len(actual) // 10_000, column_name
    tolerance = 0.00101 if column_name in _ROUNDED_USD_COLUMNS else 1e-9
    np.testing.assert_allclose(
        actual, expected, rtol=1e-9, atol=tolerance, err_msg=column_name
    )


def _get_column_types(table):
    return [(field.name, str(field.type)) for field in table.schema]


def _sort_table(table):
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])
