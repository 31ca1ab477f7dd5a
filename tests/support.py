"""Helpers for comparing job output with DuckDB results computed from the same files."""

import math

import duckdb

from tillworks.sources.schemas import SCHEMAS

SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def connect_duckdb(warehouse_dir):
    connection = duckdb.connect()
    for table in SCHEMAS:
        connection.sql(f"CREATE VIEW {table} AS FROM '{warehouse_dir}/{table}.parquet'")
    return connection


def sort_rows(rows):
    """Return rows as sorted tuples, nulls last. Floats only break ties, so rounding cannot reorder keyed rows."""

    def sort_key(row):
        non_float_key = [
            (value is None, value)
            for value in (0 if isinstance(cell, float) else cell for cell in row)
        ]
        return non_float_key, [cell for cell in row if isinstance(cell, float)]

    return sorted((tuple(row) for row in rows), key=sort_key)


def collect_sorted_rows(df, *columns):
    return sort_rows((df.select(*columns) if columns else df).collect())


def _values_equal(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-8, abs_tol=1e-10)
    return left == right


def assert_same_rows(actual, expected):
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(df, sql, warehouse_dir):
    """Assert that column names, types and rows match the DuckDB query. Return the rows in job output order."""
    with connect_duckdb(warehouse_dir) as connection:
        expected = connection.sql(sql)
        spark_types = [
            SPARK_TYPES.get(str(duckdb_type), str(duckdb_type).lower())
            for duckdb_type in expected.types
        ]
        expected_dtypes = list(zip(expected.columns, spark_types))
        assert (
            df.dtypes == expected_dtypes
        ), f"got {df.dtypes}, expected {expected_dtypes}"
        rows = df.collect()
        assert_same_rows(rows, expected.fetchall())
    return rows
