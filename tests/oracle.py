"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ["pitches", "player_register", "batting_stints", "betting_lines", "pitch_deliveries"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9) + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__), str(x)) for x in row)


def normalized_rows(rows):
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=_key)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def duck_rows(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return [tuple(r[i] for i in idx) for r in rel.fetchall()]


def diff(df, con, sql, tol=1e-9, limit=5):
    """Return a description of the differences, or '' when equal."""
    cols = df.columns
    a = normalized_rows(spark_rows(df))
    b = normalized_rows(duck_rows(con, sql, cols))
    if len(a) != len(b):
        sa, sb = set(a), set(b)
        return (f"row count {len(a)} (spark) vs {len(b)} (duckdb); "
                f"only spark: {sorted(sa - sb, key=_key)[:limit]}; only duckdb: {sorted(sb - sa, key=_key)[:limit]}")
    bad = []
    for ra, rb in zip(a, b):
        for ca, cb in zip(ra, rb):
            if isinstance(ca, float) and isinstance(cb, float):
                if abs(ca - cb) > tol:
                    bad.append((ra, rb))
                    break
            elif ca != cb:
                bad.append((ra, rb))
                break
    if bad:
        return f"{len(bad)} rows differ, e.g. {bad[:limit]}"
    return ""
