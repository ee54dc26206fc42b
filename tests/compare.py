"""Helpers comparing Spark results with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import glob
import os
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = (
    "subjects",
    "roster",
    "marks",
    "cards",
    "uploads",
    "sgpa_history",
    "ledger",
    "mark_edits",
    "syllabi",
    "terms",
    "difficulty_runs",
)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if glob.glob(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def spark_rows(df):
    return Counter(tuple(norm(x) for x in row) for row in df.collect())


def duck_rows(con, sql: str, columns):
    rel = con.sql(sql)
    cols = rel.columns
    idx = [cols.index(c) for c in columns]
    return Counter(tuple(norm(r[i]) for i in idx) for r in rel.fetchall())


def diff(spark_counter: Counter, duck_counter: Counter, limit: int = 5) -> str:
    only_spark = list((spark_counter - duck_counter).elements())[:limit]
    only_duck = list((duck_counter - spark_counter).elements())[:limit]
    return f"only in spark: {only_spark}\nonly in duckdb: {only_duck}"
