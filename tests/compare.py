"""Order-insensitive comparison of a Spark DataFrame with a DuckDB query over the same tables."""

from __future__ import annotations

import datetime
import decimal
import math

import duckdb


def duck(folder: str, sql: str, tables=("feed_lines", "store_master", "feed_csv_lines")):
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(values):
    return sorted((tuple(_norm(x) for x in r) for r in values), key=repr)


def assert_same(df, folder, sql):
    cols, expected = duck(folder, sql)
    assert df.columns == cols, (df.columns, cols)
    got = rows_of([tuple(r) for r in df.collect()])
    exp = rows_of(expected)
    assert len(got) == len(exp), (len(got), len(exp))
    diffs = [(g, e) for g, e in zip(got, exp) if g != e]
    assert not diffs, diffs[:5]
