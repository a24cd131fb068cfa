"""Comparing a job's DataFrame with its reference SQL run by DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

TABLES = (
    "statement_profiles", "category_rules", "accounts", "statement_files", "statement_lines",
    "postings", "schedules", "report_periods",
)


def duckdb_rows(base_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(base_dir, t + '.parquet')}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, Decimal):
        return v.quantize(Decimal("0.01"))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def compare(df, base_dir: str, sql: str) -> tuple[int, int, list, list]:
    """Rows only in Spark, rows only in DuckDB (as multisets), with samples."""
    cols, rows = duckdb_rows(base_dir, sql)
    spark_rows = [tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect()]
    duck_rows = [tuple(_norm(v) for v in r) for r in rows]
    from collections import Counter

    a, b = Counter(spark_rows), Counter(duck_rows)
    only_spark = list((a - b).elements())
    only_duck = list((b - a).elements())
    return len(spark_rows), len(duck_rows), only_spark[:5], only_duck[:5]
