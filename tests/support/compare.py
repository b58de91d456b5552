"""Helpers for comparing DataFrames with DuckDB results and plain Python values."""

import math

import duckdb
import pyarrow as pa

from wattledger.schemas import TABLE_SCHEMAS


def connect(data_dir):
    """Open a DuckDB connection with a view for every table in ``data_dir``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in TABLE_SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection


def fetch_arrow_table(connection, sql):
    return pa.table(connection.sql(sql))


def values(data, *columns):
    """Collect a DataFrame or Arrow table as sorted tuples, nulls first.

    Timezone-aware timestamps are converted to UTC.
    """
    table = data if isinstance(data, pa.Table) else data.toArrow()
    column_values = []
    for column in table.select(list(columns) or table.column_names).columns:
        if pa.types.is_timestamp(column.type) and column.type.tz:
            column = column.cast(pa.timestamp("us", "UTC"))
        column_values.append(column.to_pylist())
    return sorted(zip(*column_values), key=_row_sort_key)


def assert_tables_equal(actual, expected):
    """Assert that columns and rows match, ignoring row order and small floating-point errors."""
    actual = actual if isinstance(actual, pa.Table) else actual.toArrow()
    expected = expected if isinstance(expected, pa.Table) else expected.toArrow()
    assert actual.column_names == expected.column_names
    for actual_row, expected_row in zip(values(actual), values(expected)):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def _row_sort_key(row):
    exact_key = [
        (0,) if cell is None or isinstance(cell, float) else (1, cell) for cell in row
    ]
    return exact_key, [cell for cell in row if isinstance(cell, float)]


def _is_close(found, wanted):
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted and type(found) is type(wanted)
