"""Row-multiset comparison of a Spark result with a DuckDB statement over the same feeds."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb

FEEDS = ("match_feed", "player_feed", "standings_feed", "stadium_list")


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in FEEDS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(folder, name + '.parquet')}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    if isinstance(value, datetime.datetime):
        return value.isoformat()
    if isinstance(value, datetime.date):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    return value


def normalized(rows, cols, order):
    index = [cols.index(c) for c in order]
    return sorted((tuple(norm(r[i]) for i in index) for r in rows), key=repr)


def assert_same_rows(df, folder: str, sql: str, ignore: tuple[str, ...] = ()):
    """The Spark DataFrame and the SQL hold the same rows (column names must match)."""
    spark_cols = df.columns
    duck_cols, duck = duckdb_rows(folder, sql)
    assert sorted(spark_cols) == sorted(duck_cols), (spark_cols, duck_cols)
    use = [c for c in spark_cols if c not in ignore]
    got = normalized([tuple(r) for r in df.collect()], spark_cols, use)
    want = normalized(duck, duck_cols, use)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    diff = [(g, w) for g, w in zip(got, want) if g != w]
    assert not diff, f"{len(diff)} differing rows, first: {diff[:3]}"
