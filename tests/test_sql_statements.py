"""Each query with a DuckDB statement returns the same rows as that statement over the test tables."""

import os

import pytest

from compare import diff, duck, duck_rows, spark_rows
from floorline import tasks
from floorline.sql_statements import sql_statements

STATEMENTS = sql_statements()


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_dir):
    root = os.path.join(data_dir, request.param)
    if not os.path.isdir(root):
        pytest.skip(f"no {request.param} tables")
    return root, duck(root)


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_query_matches_statement(spark, tables, name):
    root, con = tables
    df = getattr(tasks, name)(spark, root)
    got = spark_rows(df)
    want = duck_rows(con, STATEMENTS[name], df.columns)
    assert got == want, diff(got, want)
