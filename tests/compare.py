"""Helpers for comparing a query result with its reference SQL, run in DuckDB."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa

from flowguard.plans.definitions import definition_sql


def run_reference_sql(query, data_dir):
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for table_path in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(str(table_path)).create_view(table_path.stem)
        return conn.sql(definition_sql(query)).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table):
    """Assert that columns and rows match, ignoring row order and with a tolerance for doubles."""
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows}, not {expected.num_rows} rows"
    for row, wanted in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(map(_values_match, row, wanted)), f"{row} is not {wanted}"


def _sorted_rows(table):
    columns = (
        c.cast(pa.int64()) if pa.types.is_timestamp(c.type) else c
        for c in table.columns
    )
    return sorted(zip(*(column.to_pylist() for column in columns)), key=_row_sort_key)


def _row_sort_key(row):
    doubles = [f"{value:.6g}" for value in row if isinstance(value, float)]
    return [repr(value) for value in row if not isinstance(value, float)], doubles


def _values_match(value, wanted):
    if isinstance(value, float) and isinstance(wanted, float):
        both_nan = math.isnan(value) and math.isnan(wanted)
        return both_nan or math.isclose(value, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return value == wanted
