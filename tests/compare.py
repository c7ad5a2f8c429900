"""Compare a Spark result with a DuckDB reference result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ("request_versions", "request_feed", "weather_fetches", "extract_cursor")


def duckdb_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return ("f", round(v, 9))
    if isinstance(v, decimal.Decimal):
        return ("f", round(float(v), 9))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("f", float(v))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    return ("s", str(v))


def _key(row):
    return tuple((0, "") if x is None else (1, repr(x)) for x in row)


def canonical(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def assert_same_rows(spark_df, data_dir: str, sql: str, *, check_names: bool = True):
    names, expected = duckdb_rows(data_dir, sql)
    actual = [tuple(r) for r in spark_df.collect()]
    if check_names:
        assert spark_df.columns == names, (spark_df.columns, names)
    a, e = canonical(actual), canonical(expected)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    diffs = [(x, y) for x, y in zip(a, e) if not _close(x, y)]
    assert not diffs, f"{len(diffs)} differing rows, first: {diffs[:3]}"


def _close(x, y):
    for u, v in zip(x, y):
        if u == v:
            continue
        if u and v and u[0] == v[0] == "f" and math.isclose(u[1], v[1], rel_tol=1e-9, abs_tol=1e-9):
            continue
        return False
    return True
