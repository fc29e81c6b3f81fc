"""Every result that plain SQL states exactly, compared with DuckDB over the same tables."""

import os

import pytest

from examlens.plans import jobs, sql_statements
from frames import diff, duck

NAMES = [n for n in sql_statements.names() if hasattr(jobs, n)]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def dataset(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_root.rstrip("/")), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{request.param} not available")
    return path, duck(path)


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql(spark, dataset, name):
    path, con = dataset
    expected = con.execute(sql_statements.statement(name)).df()
    got = getattr(jobs, name)(spark, path).toPandas()
    assert diff(got, expected) is None, diff(got, expected)
