"""Helpers to compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

from pyspark.sql import DataFrame


def duckdb_rows(sql: str, tables_dir: str) -> list[tuple]:
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in sorted(os.listdir(tables_dir)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet("
                        f"'{os.path.join(tables_dir, f)}')")
    return con.execute(sql).fetchall()


def normalise(value, digits: int = 9):
    """A comparable form: floats rounded, decimals exact, instants as naive UTC."""
    if value is None:
        return None
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, digits)
    if isinstance(value, decimal.Decimal):
        return value.normalize()
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v, digits) for v in value)
    return value


def row_multiset(rows) -> Counter:
    return Counter(tuple(normalise(v) for v in r) for r in rows)


def compare(df: DataFrame, sql: str, tables_dir: str) -> tuple[Counter, Counter]:
    """(rows only in Spark, rows only in DuckDB); both empty when the results agree."""
    left = row_multiset(df.collect())
    right = row_multiset(duckdb_rows(sql, tables_dir))
    return left - right, right - left
