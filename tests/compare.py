"""Comparing a Spark result with a DuckDB result, ignoring row order."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ["wire_messages", "feed_pages", "type_minutes", "repo_minutes", "actor_minutes", "repo_registry"]


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, (bytes, bytearray, memoryview)):
        return ("b", bytes(v))
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, float):
        return ("f", round(v, 6))
    if isinstance(v, int):
        return ("f", float(v)) if abs(v) < 2**53 else ("i", v)
    if v is None:
        return ("null",)
    return ("s", str(v))


def _key(row):
    return tuple((str(x),) for x in row)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same(spark_result, duck_result, rel: float = 1e-9):
    s_cols, s_rows = spark_result
    d_cols, d_rows = duck_result
    assert s_cols == d_cols, f"columns differ: {s_cols} vs {d_cols}"
    s = sorted((tuple(_norm(v) for v in r) for r in s_rows), key=_key)
    d = sorted((tuple(_norm(v) for v in r) for r in d_rows), key=_key)
    assert len(s) == len(d), f"row counts differ: spark {len(s)} vs duckdb {len(d)}"
    for a, b in zip(s, d):
        for x, y in zip(a, b):
            if x[0] == "f" and y[0] == "f":
                assert math.isclose(x[1], y[1], rel_tol=rel, abs_tol=1e-6), f"{a} != {b}"
            else:
                assert x == y, f"{a} != {b}"
