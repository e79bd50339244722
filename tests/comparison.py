"""Compare a Spark result with a DuckDB result as multisets of rows, with float tolerance."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = [
    "order_feed", "order_json_lines", "invoice_lines", "order_corrections", "file_manifest",
    "orders", "customer", "nation", "region", "lineitem", "events",
]


def duckdb_views(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "is_integer") and not isinstance(v, (int, bool)):
        return round(float(v), 6)
    return v


def normalize(rows) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in rows)


def compare(spark_rows, duck_rows) -> tuple[bool, str]:
    a, b = normalize(spark_rows), normalize(duck_rows)
    if a == b:
        return True, ""
    only_a = list((a - b).elements())[:5]
    only_b = list((b - a).elements())[:5]
    return False, f"spark-only {sum((a - b).values())}: {only_a}\n  duckdb-only {sum((b - a).values())}: {only_b}"
