"""Row comparison helpers: multisets of normalized rows, and DuckDB SQL over the test tables."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter

import duckdb

TABLES = ("posts", "post_types", "route_rules", "requests", "post_changes", "authors", "terms", "post_terms", "filtered_requests")


def norm(v):
    if v is None or isinstance(v, bool):
        return v
    if isinstance(v, (int, decimal.Decimal)):
        return int(v)
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def bag(rows) -> Counter:
    return Counter(tuple(norm(v) for v in r) for r in rows)


def duck_rows(folder: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.execute(sql)
    return [d[0] for d in rel.description], rel.fetchall()


def assert_same(df, folder: str, sql: str) -> None:
    cols, want = duck_rows(folder, sql)
    assert df.columns == cols
    got = [tuple(r) for r in df.collect()]
    g, w = bag(got), bag(want)
    assert g == w, f"extra {list((g - w).elements())[:3]} missing {list((w - g).elements())[:3]}"
