"""Comparison of Spark results with DuckDB results over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb
import numpy as np

TABLES = ["monitor_flow_action", "monitor_camera_info", "area_info", "task", "pass_messages",
          "message_producers"]


def duckdb_rows(sf_dir: str, sql: str) -> list[tuple]:
    """Rows of ``sql`` run by DuckDB over the tables of ``sf_dir`` as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{sf_dir}/{name}.parquet')")
    return sort_rows([tuple(_norm(v) for v in row) for row in con.execute(sql).fetchall()])


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else round(float(v), 6)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def sort_rows(rows: list[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(df) -> list[tuple]:
    """Rows of a Spark DataFrame as plain Python values, sorted."""
    return sort_rows([tuple(_norm(v) for v in row) for row in df.collect()])


def diff(spark_rows_: list[tuple], duck_rows: list[tuple], limit: int = 5) -> str:
    a, b = set(spark_rows_), set(duck_rows)
    only_a = sorted(a - b, key=str)[:limit]
    only_b = sorted(b - a, key=str)[:limit]
    return (f"spark {len(spark_rows_)} rows, duckdb {len(duck_rows)} rows; "
            f"only in spark: {only_a}; only in duckdb: {only_b}")
