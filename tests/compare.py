"""Comparing a Spark result with a DuckDB result as multisets of rows, with float tolerance."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["profiles", "products", "order_lines", "activities", "profile_changes", "playbooks", "persona_names"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _sort_key(row):
    out = []
    for v in row:
        if isinstance(v, float):
            out.append((1, round(v, 4)))
        elif v is None:
            out.append((0, ""))
        else:
            out.append((2, str(v)))
    return out


def _close(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(_norm(v) for v in r) for r in df.collect()]


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, [tuple(_norm(v) for v in r) for r in res.fetchall()]


def assert_same(spark_df, con, sql: str, rel: float = 1e-9) -> None:
    scols, srows = spark_rows(spark_df)
    dcols, drows = duck_rows(con, sql)
    assert [c.lower() for c in scols] == [c.lower() for c in dcols], (scols, dcols)
    assert len(srows) == len(drows), f"row count {len(srows)} != {len(drows)}"
    srows = sorted(srows, key=_sort_key)
    drows = sorted(drows, key=_sort_key)
    bad = [(s, d) for s, d in zip(srows, drows) if not all(_close(a, b, rel) for a, b in zip(s, d))]
    assert not bad, f"{len(bad)} differing rows, first: spark={bad[0][0]} duckdb={bad[0][1]}"
