"""Run a reference DuckDB statement and compare its rows with a DataFrame."""

from __future__ import annotations

import os
from decimal import Decimal

import duckdb

from meterline.sources.schemas import BRONZE_DDL


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for table in BRONZE_DDL:
        path = os.path.join(root, f"{table}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, Decimal):
        return v.normalize()
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def rows_of(df, cols=None):
    cols = cols or df.columns
    return sorted((tuple(_norm(r[c]) for c in cols) for r in df.collect()), key=_key)


def sql_rows(con, sql: str, cols):
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    idx = [names.index(c) for c in cols]
    return sorted((tuple(_norm(r[i]) for i in idx) for r in rel.fetchall()), key=_key)
