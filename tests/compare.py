"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import duckdb

INPUT_TABLES = ("listing_scrapes", "lga_codes", "lga_suburbs", "census_g01", "census_g02")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in INPUT_TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{os.path.join(tables_dir, t + '.parquet')}'")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if v != v:
            return "nan"
        if v == int(v) and abs(v) < 1e15:
            return str(int(v))
        return format(v, ".9g")
    if isinstance(v, int):
        return str(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalise(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(df, drop=()):
    cols = [c for c in df.columns if c not in drop]
    return normalise(df.select(*cols).collect()), cols


def duck_rows(con, sql: str, columns):
    rel = con.sql(sql)
    names = [d[0] for d in rel.description]
    idx = [names.index(c) for c in columns]
    return normalise([tuple(r[i] for i in idx) for r in rel.fetchall()]), names


def assert_same(df, con, sql: str, drop=()):
    got, cols = spark_rows(df, drop)
    want, names = duck_rows(con, sql, cols)
    assert [c for c in names if c not in drop] == cols, f"columns differ: {cols} vs {names}"
    assert len(got) == len(want), f"row counts differ: {len(got)} vs {len(want)}"
    diffs = [(g, w) for g, w in zip(got, want) if g != w]
    assert not diffs, f"{len(diffs)} rows differ, first: {diffs[:3]}"
