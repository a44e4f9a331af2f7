"""Compare a Spark result with DuckDB SQL over the same Parquet tables.

Rows are compared as multisets. Timestamps are compared as UTC instants,
decimals exactly, doubles to a relative 1e-9; columns whose values are not
fixed (detection times) are left out.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = ["txn_topic", "txn_csv", "fraud_alerts", "alert_topic"]


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(value, approx: bool):
    if value is None:
        return None
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, bool):
        return value
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.9g}") if approx else value
    if isinstance(value, decimal.Decimal):
        return decimal.Decimal(value).normalize()
    if isinstance(value, list):
        return tuple(value)
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    return value


def bag(rows, columns, keep, approx=True) -> Counter:
    idx = [columns.index(c) for c in keep]
    return Counter(tuple(_norm(r[i], approx) for i in idx) for r in rows)


def _sort_key(row):
    return tuple((0, "") if v is None else (1, round(v, 2) if isinstance(v, float) else v) for v in row)


def _close(x, y) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9)
    return x == y


def _close_rows(rows_a, cols_a, rows_b, cols_b, keep) -> bool:
    """Pairwise comparison after sorting, with a relative tolerance on doubles."""
    if len(rows_a) != len(rows_b):
        return False
    a = sorted((tuple(_norm(r[cols_a.index(c)], False) for c in keep) for r in rows_a), key=_sort_key)
    b = sorted((tuple(_norm(r[cols_b.index(c)], False) for c in keep) for r in rows_b), key=_sort_key)
    return all(all(_close(x, y) for x, y in zip(ra, rb)) for ra, rb in zip(a, b))


def compare(spark_df, folder: str, sql: str, ignore: tuple[str, ...] = ("detected_at",),
            ordered: bool = False) -> tuple[bool, str]:
    spark_cols = spark_df.columns
    spark_rows = [tuple(r) for r in spark_df.collect()]
    duck_cols, duck_rows = duckdb_rows(folder, sql)
    if [c for c in spark_cols] != [c for c in duck_cols]:
        return False, f"columns differ: {spark_cols} vs {duck_cols}"
    keep = [c for c in spark_cols if c not in ignore]
    if ordered:
        a = [tuple(_norm(r[spark_cols.index(c)], True) for c in keep) for r in spark_rows]
        b = [tuple(_norm(r[duck_cols.index(c)], True) for c in keep) for r in duck_rows]
        return a == b, "" if a == b else f"order/values differ: {a[:3]} vs {b[:3]}"
    a = bag(spark_rows, spark_cols, keep)
    b = bag(duck_rows, duck_cols, keep)
    if a == b:
        return True, ""
    if _close_rows(spark_rows, spark_cols, duck_rows, duck_cols, keep):
        return True, ""
    only_a = list((a - b).items())[:3]
    only_b = list((b - a).items())[:3]
    return False, f"spark {sum(a.values())} rows, duckdb {sum(b.values())}; only spark {only_a}; only duckdb {only_b}"
