"""Every named query with reference SQL must return the same rows as DuckDB.

Runs on the sf0.01 tables and on the small table copy with NULLs, repeated
rows and repeated keys.
"""

import os

import pytest

from gradeflow.plans import named_queries, oracle
from tests.compare import diff, duck, duck_rows, spark_rows
from tests.conftest import data_root

SQL = oracle.all_sql()
FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_reference_sql(spark, name, folder):
    root = os.path.join(data_root(), folder)
    df = getattr(named_queries, name)(spark, root)
    got = spark_rows(df)
    want = duck_rows(duck(root), SQL[name], df.columns)
    assert got == want, diff(got, want)
