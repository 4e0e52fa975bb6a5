"""Comparison helpers for tests: rows as hashable, order-free multisets."""

from __future__ import annotations

import datetime as dt
import json
import math
from collections import Counter

import duckdb

TABLES = ("inv_group", "inv_host", "inv_hostgroups", "inv_childgroups", "inv_host_intake", "inv_lookups")


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if hasattr(v, "tolist"):
        return norm(v.tolist())
    return v


def spark_rows(df, cols=None):
    cols = cols or df.columns
    return Counter(tuple(norm(r[c]) for c in cols) for r in df.select(*cols).collect())


def duck_rows(folder: str, sql: str, cols=None):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    rows = rel.fetchall()
    cols = cols or names
    idx = [names.index(c) for c in cols]
    return Counter(tuple(norm(r[i]) for i in idx) for r in rows)


def parsed(text):
    """JSON text parsed for comparison (None stays None)."""
    return None if text is None else json.loads(text)


def canon_json(text):
    return None if text is None else json.dumps(json.loads(text), sort_keys=True)
