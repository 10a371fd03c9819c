"""Run a query's SQL with DuckDB over a catalog folder and compare it with a Spark result.

Rows are compared as multisets after normalising values: timestamps to UTC text, floats to
nine significant digits, arrays to tuples, NaN to None.
"""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb
import numpy as np

TABLES = ("resources", "property_values", "terms", "template_properties", "users", "memberships", "media",
          "assets", "history", "code_tables", "place_documents", "runs", "stored_files", "archives")


def connect(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.9g}")
    if isinstance(v, (np.floating,)):
        return _norm(float(v))
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, (dt.datetime,)):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat(sep=" ")
    if hasattr(v, "to_pydatetime"):
        return _norm(v.to_pydatetime())
    if isinstance(v, np.datetime64):
        return _norm(v.astype("datetime64[us]").astype(dt.datetime))
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, [tuple(_norm(x) for x in r) for r in rel.fetchall()]


def diff(spark_rows: list[tuple], duck_rows: list[tuple], limit: int = 5) -> str:
    a, b = Counter(spark_rows), Counter(duck_rows)
    only_spark = list((a - b).elements())
    only_duck = list((b - a).elements())
    if not only_spark and not only_duck:
        return ""
    def key(r):
        return tuple("" if x is None else str(x) for x in r)
    lines = [f"spark rows {len(spark_rows)}, sql rows {len(duck_rows)}; "
             f"{len(only_spark)} only in spark, {len(only_duck)} only in sql"]
    for r in sorted(only_spark, key=key)[:limit]:
        lines.append(f"  spark: {r}")
    for r in sorted(only_duck, key=key)[:limit]:
        lines.append(f"  sql:   {r}")
    return "\n".join(lines)
