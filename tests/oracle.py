"""Helpers that compare a Spark result with the same query written in DuckDB SQL."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from decimal import Decimal

import duckdb


def duck_connection(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every ``<name>.parquet`` of ``folder`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, Decimal):
        return v.normalize() if v == v else None
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalized_rows(rows) -> list[tuple]:
    out = [tuple(_norm(x) for x in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(df) -> list[tuple]:
    return normalized_rows([tuple(r) for r in df.collect()])


def duck_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duck_connection(folder)
    try:
        rel = con.execute(sql)
        cols = [d[0] for d in rel.description]
        return cols, normalized_rows(rel.fetchall())
    finally:
        con.close()


def assert_same(df, folder: str, sql: str) -> None:
    """Assert the Spark DataFrame and the DuckDB query return the same rows and columns."""
    cols, expected = duck_rows(folder, sql)
    assert list(df.columns) == cols, (df.columns, cols)
    got = spark_rows(df)
    if got != expected:
        missing = [r for r in expected if r not in got][:5]
        extra = [r for r in got if r not in expected][:5]
        raise AssertionError(
            f"rows differ: spark {len(got)} vs sql {len(expected)}; "
            f"missing {missing}; extra {extra}"
        )
