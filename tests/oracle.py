"""Compare a query's rows with a SQL statement run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os
from collections import Counter

import duckdb


def duck(data: str):
    con = duckdb.connect()
    for f in sorted(glob.glob(os.path.join(data, "*.parquet"))):
        name = os.path.basename(f)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{f}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (int, bool)) and not isinstance(v, bool):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_sql(data: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duck(data)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(x) for x in r) for r in cur.fetchall()]


def assert_same_rows(df, data: str, sql: str, ordered: bool = False) -> int:
    """Rows of ``df`` equal the rows of ``sql`` as multisets (or in order); returns the row count."""
    got = rows_of_spark(df)
    cols, want = rows_of_sql(data, sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    if ordered:
        assert got == want
    else:
        g, w = Counter(got), Counter(want)
        if g != w:
            extra = list((g - w).items())[:5]
            missing = list((w - g).items())[:5]
            raise AssertionError(f"{len(got)} vs {len(want)} rows; extra {extra}; missing {missing}")
    return len(got)
