"""Every report that has a plain-SQL statement must return the same rows as
that statement run on DuckDB over the same Parquet tables."""

from __future__ import annotations

import os

import pytest

from ledgerlens import jobs
from ledgerlens.plans import sql as report_sql
from ledgerlens.testing.compare import diff, duckdb_connection

NAMES = report_sql.available()


@pytest.fixture(scope="module")
def con(small_root):
    return duckdb_connection(small_root)


@pytest.mark.parametrize("name", NAMES)
def test_report_matches_statement(spark, small_root, con, name):
    df = getattr(jobs, name)(spark, small_root)
    assert diff(df, con, report_sql.statement(name)) == []


@pytest.mark.parametrize("name", NAMES)
def test_report_on_odd_rows(spark, data_dir, name):
    """The small copy with nulls, repeated rows and repeated keys runs through
    every report and matches the statement too."""
    odd = os.path.join(data_dir, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd-row tables")
    df = getattr(jobs, name)(spark, odd)
    assert diff(df, duckdb_connection(odd), report_sql.statement(name)) == []
