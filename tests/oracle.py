"""Helpers to compare Spark results with reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = (
    "metastores", "workspaces", "catalog_info", "schema_info", "table_info", "volume_info",
    "warehouses", "clusters", "user_directory", "pipeline_changes", "query_history", "table_lineage",
)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return round(v, 9) if not math.isnan(v) else "nan"
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def spark_rows(df) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in df.collect())


def duck_rows(con, sql: str) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall())


def diff(a: Counter, b: Counter, n: int = 5) -> str:
    only_a = list((a - b).items())[:n]
    only_b = list((b - a).items())[:n]
    return f"spark-only {sum((a - b).values())}: {only_a}\nsql-only {sum((b - a).values())}: {only_b}"
