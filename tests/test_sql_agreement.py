"""Every job against its DuckDB statement on the small and odd tables."""

from __future__ import annotations

import os

import pytest
from compare import compare, duckdb_connection

from kirana.plans import run
from kirana.sqlcheck import duckdb_queries

QUERIES = duckdb_queries()


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def con(folder):
    return duckdb_connection(folder)


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_job_matches_sql(spark, folder, con, name):
    job = getattr(run, f"run_{name}")
    problems = compare(job(spark, folder), con, QUERIES[name])
    assert not problems, "\n".join(problems)
