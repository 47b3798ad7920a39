"""Order-insensitive comparison of a Spark result with reference SQL run on DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

from churnlens.plans.reference_sql import reference_sql

TABLES = ["phone_usage", "usage_csv_lines", "usage_updates", "usage_changes", "usage_versions", "checkout_events"]


def duck_rows(name: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(reference_sql(name))
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalized(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=repr)


def assert_same(df, name: str, data_dir: str) -> None:
    cols, expected = duck_rows(name, data_dir)
    assert df.columns == cols, f"{name}: columns {df.columns} != {cols}"
    got = normalized(df.collect())
    want = normalized(expected)
    assert len(got) == len(want), f"{name}: {len(got)} rows, expected {len(want)}"
    diffs = [(g, w) for g, w in zip(got, want) if g != w]
    assert not diffs, f"{name}: first differences {diffs[:3]}"
