"""Comparing a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

from orderflow.sources.tables import table_path

TABLES = ("order_headers", "link_responses", "order_entries", "payment_transactions",
          "payment_entries", "consignments", "products", "stock_levels", "price_rows",
          "promotion_rules", "load_runs", "order_line_store", "feed_responses")


def data_dir(scale: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(sql: str, base_dir: str):
    con = duckdb.connect()
    for name in TABLES:
        path = table_path(base_dir, name)
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return decimal.Decimal(v).quantize(decimal.Decimal("0.01")) if v == v else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def spark_rows(df):
    return df.columns, [tuple(_norm(v) for v in r) for r in df.collect()]


def compare(df, sql: str, base_dir: str, float_tol: float = 1e-6) -> tuple[bool, str]:
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(sql, base_dir)
    d_rows = [tuple(_norm(v) for v in r) for r in d_rows]
    if list(s_cols) != list(d_cols):
        return False, f"columns differ: {s_cols} vs {d_cols}"
    s_sorted = sorted(s_rows, key=_key)
    d_sorted = sorted(d_rows, key=_key)
    if len(s_sorted) != len(d_sorted):
        return False, f"row counts differ: spark {len(s_sorted)} vs duckdb {len(d_sorted)}"
    for a, b in zip(s_sorted, d_sorted):
        if not _same(a, b, float_tol):
            return False, f"first difference:\n spark  {a}\n duckdb {b}"
    return True, f"{len(s_sorted)} rows equal"


def _same(a, b, tol):
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, (float, int)) or isinstance(y, float) and isinstance(x, (float, int)):
            if abs(float(x) - float(y)) > tol * max(1.0, abs(float(y))):
                return False
        elif isinstance(x, tuple) and isinstance(y, tuple):
            if not _same(x, y, tol):
                return False
        elif x != y:
            return False
    return True
