"""Comparing a Spark result with SQL run by DuckDB over the same Parquet tables."""

import datetime
import math
import os

import duckdb

def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in os.listdir(folder):
        table, ending = os.path.splitext(name)
        if ending == ".parquet":
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{os.path.join(folder, name)}')")
    return con


def _norm(v, digits):
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item(), digits)
    return v


def rows_of(df, digits=6):
    return [tuple(_norm(v, digits) for v in r) for r in df.collect()]


def sql_rows(folder, sql, digits=6):
    con = duck(folder)
    return [tuple(_norm(v, digits) for v in r) for r in con.execute(sql).fetchall()]


def assert_same_rows(df, folder, sql, ordered=False, digits=6):
    got = rows_of(df, digits)
    want = sql_rows(folder, sql, digits)
    if not ordered:
        got, want = sorted(got, key=repr), sorted(want, key=repr)
    assert len(got) == len(want), (len(got), len(want))
    assert got == want
