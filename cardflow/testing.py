"""Helpers to compare a Spark result with reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

from cardflow.reference_sql import reference_sql

INPUT_TABLES = ("card_txns", "landing_files", "recon_results", "table_files")


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB with each input table registered as a view."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in INPUT_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "is_integer") and not isinstance(v, (int, float)):
        return float(v)
    return v


def normalized(rows) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in rows]


def compare(spark_df, data_dir: str, name: str, ordered: bool = False) -> list[str]:
    """Differences between the Spark result and the reference SQL of ``name``."""
    cols, ref = duckdb_rows(data_dir, reference_sql(name))
    got = spark_df.collect()
    problems = []
    if list(spark_df.columns) != cols:
        problems.append(f"columns differ: {spark_df.columns} vs {cols}")
    a, b = normalized(got), normalized(ref)
    if ordered:
        if a != b:
            first = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
            problems.append(f"order/values differ at row {first}: "
                            f"{a[first] if first < len(a) else None} vs {b[first] if first < len(b) else None}")
    else:
        ca, cb = Counter(a), Counter(b)
        if ca != cb:
            extra, missing = list((ca - cb).elements())[:3], list((cb - ca).elements())[:3]
            problems.append(f"rows differ ({len(a)} vs {len(b)}): spark-only {extra}; reference-only {missing}")
    return problems
