"""Compare a Spark DataFrame with DuckDB reference SQL over the same landing tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb


def duckdb_views(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(base, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def rows_of_spark(df) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=repr)


def rows_of_sql(con, sql: str) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()), key=repr)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def _key(row):
    return repr(tuple(x for x in row if not isinstance(x, float)))


def same_rows(spark_rows, sql_rows) -> bool:
    """Equal multisets of rows, floats compared with a relative tolerance."""
    if len(spark_rows) != len(sql_rows):
        return False
    a = sorted(spark_rows, key=lambda r: (_key(r), repr(r)))
    b = sorted(sql_rows, key=lambda r: (_key(r), repr(r)))
    return all(_close(x, y) for x, y in zip(a, b))


def diff(spark_rows, sql_rows, limit: int = 5) -> str:
    a, b = set(spark_rows), set(sql_rows)
    only_a, only_b = sorted(a - b, key=repr)[:limit], sorted(b - a, key=repr)[:limit]
    return f"spark {len(spark_rows)} rows, sql {len(sql_rows)} rows; only spark {only_a}; only sql {only_b}"
