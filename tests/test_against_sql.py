"""Every query with a SQL statement of what it returns matches DuckDB over the same tables."""

from __future__ import annotations

import os

import pytest

from tests import sqlcheck
from vellum.plans import jobs, streams
from vellum.plans.sql import statements

SQL = statements()


def job(name: str):
    return getattr(jobs, name, None) or getattr(streams, name)


@pytest.mark.parametrize("catalog", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_sql(spark, data_dir, name, catalog):
    folder = os.path.join(data_dir, catalog)
    if not os.path.isdir(folder):
        pytest.skip(f"no {catalog} catalog")
    df = job(name)(spark, folder)
    con = sqlcheck.connect(folder)
    cols, expected = sqlcheck.rows_of_duck(con, SQL[name])
    assert df.columns == cols
    problems = sqlcheck.diff(sqlcheck.rows_of_spark(df), expected)
    assert not problems, problems


def test_every_sql_statement_names_a_job():
    for name in SQL:
        assert callable(job(name)), name
