"""Row-set comparison between Spark results and DuckDB statements of the same query."""

from __future__ import annotations

import datetime as dt
import json
import math
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ["floor_jobs", "artifact_listing", "percentile_files", "ad_units", "unit_experiments", "unit_patches"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def norm(v, json_cols=False):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.12g}")
    if isinstance(v, Decimal):
        return int(v) if v == v.to_integral_value() else float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return norm(v.asDict(recursive=True))
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def json_norm(v):
    return None if v is None else json.dumps(json.loads(v), sort_keys=True)


def rows_of(records, columns, json_columns=()):
    out = []
    for r in records:
        vals = []
        for c, v in zip(columns, r):
            vals.append(json_norm(v) if c in json_columns else norm(v))
        out.append(tuple(vals))
    return Counter(out)


def spark_rows(df, json_columns=()):
    return rows_of([tuple(r) for r in df.collect()], df.columns, json_columns)


def duck_rows(con, sql, columns, json_columns=()):
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    got = rel.fetchall()
    idx = [names.index(c) for c in columns]
    return rows_of([tuple(r[i] for i in idx) for r in got], columns, json_columns)


def diff(a: Counter, b: Counter, limit: int = 5) -> str:
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return f"spark-only {sum((a - b).values())}: {only_a}\nsql-only {sum((b - a).values())}: {only_b}"
