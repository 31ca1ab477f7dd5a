"""Helpers for checking a corpus job's physical plan and comparing its output with DuckDB."""

import re

import duckdb

from tests.support import assert_same_rows


def assert_matches_corpus_sql(df, sql, corpus_dir):
    """Assert that `df` matches the DuckDB result of `sql`, comparing only the columns the query returns."""
    with duckdb.connect() as connection:
        for table in ("documents", "conversations"):
            connection.sql(
                f"CREATE VIEW {table} AS FROM '{corpus_dir}/{table}.parquet'"
            )
        expected = connection.sql(sql)
        assert_same_rows(df.select(*expected.columns).collect(), expected.fetchall())


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def assert_native_plan(df):
    assert not re.search(
        "Python|Pandas|Arrow|ExistingRDD|Cartesian|NestedLoop", get_physical_plan(df)
    )
