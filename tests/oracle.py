"""Runs DuckDB SQL over the same Parquet tables and compares results as multisets."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

from embudo.sources.tables import SCHEMAS, table_path


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(root, name)}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 9) + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((v is None, type(v).__name__, v if v is not None else 0) for v in row)


def normalise(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def diff(expected: list[tuple], actual: list[tuple], limit: int = 5) -> str:
    """Empty string when equal as multisets, else a short description."""
    e, a = normalise(expected), normalise(actual)
    if e == a:
        return ""
    from collections import Counter
    ce, ca = Counter(e), Counter(a)
    missing, extra = list((ce - ca).elements()), list((ca - ce).elements())
    return (f"{len(e)} expected vs {len(a)} actual rows; missing {len(missing)}: {missing[:limit]}; "
            f"extra {len(extra)}: {extra[:limit]}")
