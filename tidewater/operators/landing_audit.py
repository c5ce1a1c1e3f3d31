"""Audits of landing files: how input is split, re-deliveries, load history and retention.

A load is one landing file (``source_file``) of a table; its landing time is the UTC time written
in the file name.  Load order within a table is (landed_at, source_file).  Ordered scans over loads
use ``ordered_scan`` bucketed by landing hour, so no task ever holds a whole table's loads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.timetext import (LANDING_FILE_PATTERN, epoch_millis_to_timestamp,
                                          landed_at, utc_hour_start, whole_seconds_between)
from tidewater.operators.sequence import ordered_scan
from tidewater.operators.subscriptions import DEVICE_KEY, SUBSCRIPTION_KEY

DEDUP_KEYS = {"device": DEVICE_KEY, "subscription": SUBSCRIPTION_KEY}


def _tagged(tables: dict[str, DataFrame], columns: list[str]) -> DataFrame:
    parts = [df.select(F.lit(name).alias("table_name"), *columns) for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def scan_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows per (table_name, source_file), repeats included."""
    return (_tagged(tables, ["source_file"]).groupBy("table_name", "source_file")
            .agg(F.count(F.lit(1)).alias("row_count")))


def file_audit(df: DataFrame, table_name: str) -> DataFrame:
    """Per landing file of one table: rows, exact repeats, uid-only copies, nulls and times."""
    key = DEDUP_KEYS[table_name]
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
    return per_row.groupBy("source_file").agg(
        F.sum("copies").cast("bigint").alias("row_count"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.countDistinct("uid").alias("distinct_uids"),
        F.sum(F.when(F.col("user_id").isNull(), F.col("copies")).otherwise(0))
        .cast("bigint").alias("null_user_rows"),
        F.countDistinct("dt_current_timestamp").alias("distinct_times"),
        F.countDistinct(F.struct(*key)).alias("distinct_keys"),
    ).select(F.lit(table_name).alias("table_name"), "source_file", "row_count",
             "distinct_rows", "distinct_uids",
             (F.col("row_count") - F.col("distinct_rows")).alias("repeated_rows"),
             "null_user_rows", "distinct_times", "distinct_keys")


def landing_file_audit(tables: dict[str, DataFrame]) -> DataFrame:
    parts = [file_audit(df, name) for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def loads(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per load: table_name, source_file, landed_at, rows_added."""
    per_file = scan_profile(tables)
    return per_file.select("table_name", "source_file",
                           landed_at("source_file").alias("landed_at"),
                           F.col("row_count").alias("rows_added"))


def sequenced_loads(tables: dict[str, DataFrame]) -> DataFrame:
    """Loads with their position, previous file, next landing time and running row total."""
    return ordered_scan(loads(tables), ["table_name"], ["landed_at", "source_file"],
                        utc_hour_start("landed_at"),
                        row_number="load_number",
                        lag={"source_file": "previous_file"},
                        lead={"landed_at": "next_landed_at"},
                        running_sum={"rows_added": "total_rows"})


def load_history(tables: dict[str, DataFrame]) -> DataFrame:
    """A table-version history: one row per load with running totals."""
    return sequenced_loads(tables).select(
        "table_name", "source_file", "landed_at", "previous_file",
        F.col("rows_added").cast("bigint").alias("rows_added"),
        F.col("total_rows").cast("bigint").alias("total_rows"), "load_number")


def retained_loads(table: DataFrame, table_name: str, as_of=None,
                   keep_hours: int = 168) -> DataFrame:
    """Loads kept when each load is a full refresh: the last one, and any superseded recently.

    A load is superseded when the next load lands; it is kept when that happened at or after
    ``as_of - keep_hours`` (``as_of`` defaults to the latest landing time).
    """
    seq = sequenced_loads({table_name: table})
    if as_of is None:
        # A single aggregated value: the latest landing time, as epoch microseconds so that no
        # time zone is involved on its way through the driver.
        latest = seq.agg(F.max(F.unix_micros("landed_at")).alias("m")).first()["m"]
        as_of_col = F.timestamp_micros(F.lit(latest))
    else:
        as_of_col = F.lit(as_of).cast("timestamp")
    cutoff = as_of_col - F.expr(f"INTERVAL {int(keep_hours)} HOURS")
    kept = seq.where(F.col("next_landed_at").isNull() | (F.col("next_landed_at") >= cutoff))
    return kept.select("source_file")


def load_retention(table: DataFrame, table_name: str = "device", as_of=None,
                   keep_hours: int = 168) -> DataFrame:
    """All rows of the retained loads, unchanged, repeats included."""
    return table.join(retained_loads(table, table_name, as_of, keep_hours), "source_file",
                      "left_semi")


def landing_late_files(tables: dict[str, DataFrame], max_delay_hours: int = 1) -> DataFrame:
    """Files whose landing time is more than ``max_delay_hours`` after their earliest object."""
    per_file = (_tagged(tables, ["source_file", "dt_current_timestamp"])
                .groupBy("table_name", "source_file")
                .agg(F.min("dt_current_timestamp").alias("first_ms")))
    out = per_file.select("table_name", "source_file",
                          epoch_millis_to_timestamp("first_ms").alias("produced_at"),
                          landed_at("source_file").alias("landed_at"))
    late = F.col("landed_at") > F.col("produced_at") + F.expr(
        f"INTERVAL {int(max_delay_hours)} HOURS")
    return out.where(late).select(
        "table_name", "source_file", "produced_at", "landed_at",
        whole_seconds_between("produced_at", "landed_at").alias("delay_seconds"))


# ------------------------------------------------------------- reference SQL (DuckDB dialect)

LANDING_FILE_SQL_PATTERN = LANDING_FILE_PATTERN
_LANDED_AT = ("make_timestamp(" + ", ".join(
    f"CAST(regexp_extract(source_file, '{LANDING_FILE_SQL_PATTERN}', {i}) AS BIGINT)"
    for i in range(1, 7)) + ") AT TIME ZONE 'UTC'")
_TAGGED = """(SELECT 'device' AS table_name, * EXCLUDE (build_number, manufacturer, model, platform,
                serial_number, version) FROM device
         UNION ALL BY NAME
         SELECT 'subscription' AS table_name, * EXCLUDE (payment_method, payment_term, plan, status,
                subscription_term) FROM subscription)"""

SCAN_PROFILE_SQL = """
SELECT 'device' AS table_name, source_file, CAST(count(*) AS BIGINT) AS row_count
FROM device GROUP BY source_file
UNION ALL
SELECT 'subscription', source_file, CAST(count(*) AS BIGINT) FROM subscription
GROUP BY source_file"""


def _file_audit_sql(table: str, key: str) -> str:
    return f"""
SELECT '{table}' AS table_name, source_file, CAST(sum(copies) AS BIGINT) AS row_count,
       CAST(count(*) AS BIGINT) AS distinct_rows,
       CAST(count(DISTINCT uid) AS BIGINT) AS distinct_uids,
       CAST(sum(copies) - count(*) AS BIGINT) AS repeated_rows,
       CAST(coalesce(sum(CASE WHEN user_id IS NULL THEN copies END), 0) AS BIGINT)
           AS null_user_rows,
       CAST(count(DISTINCT dt_current_timestamp) AS BIGINT) AS distinct_times,
       CAST((SELECT count(*) FROM (SELECT DISTINCT {key} FROM {table} t2
                                    WHERE t2.source_file = g.source_file)) AS BIGINT)
           AS distinct_keys
FROM (SELECT *, count(*) AS copies FROM {table} GROUP BY ALL) g
GROUP BY source_file"""


LANDING_FILE_AUDIT_SQL = (_file_audit_sql("device", "user_id, model, dt_current_timestamp")
                          + "\nUNION ALL" +
                          _file_audit_sql("subscription",
                                          "user_id, plan, status, dt_current_timestamp"))

_LOADS = f"""loads AS (
    SELECT table_name, source_file, {_LANDED_AT} AS landed_at, count(*) AS rows_added
    FROM {_TAGGED} GROUP BY table_name, source_file)"""

LOAD_HISTORY_SQL = f"""WITH {_LOADS}
SELECT table_name, source_file, landed_at,
       lag(source_file) OVER w AS previous_file, CAST(rows_added AS BIGINT) AS rows_added,
       CAST(sum(rows_added) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT)
           AS total_rows,
       CAST(row_number() OVER w AS BIGINT) AS load_number
FROM loads
WINDOW w AS (PARTITION BY table_name ORDER BY landed_at, source_file)"""

LANDING_LATE_FILES_SQL = f"""
SELECT table_name, source_file, produced_at, landed_at,
       CAST(floor(epoch_us(landed_at) / 1e6 - epoch_us(produced_at) / 1e6) AS BIGINT)
           AS delay_seconds
FROM (SELECT table_name, source_file, make_timestamp(min(dt_current_timestamp) * 1000)
                 AT TIME ZONE 'UTC' AS produced_at,
             {_LANDED_AT} AS landed_at
      FROM {_TAGGED} GROUP BY table_name, source_file) t
WHERE landed_at > produced_at + INTERVAL 1 HOUR"""

_DEVICE_LOADS = _LOADS.replace(_TAGGED, "(SELECT 'device' AS table_name, * FROM device)")
LOAD_RETENTION_SQL = f"""WITH {_DEVICE_LOADS},
seq AS (SELECT source_file, landed_at,
               lead(landed_at) OVER (ORDER BY landed_at, source_file) AS next_landed_at
        FROM loads),
kept AS (SELECT source_file FROM seq
         WHERE next_landed_at IS NULL
            OR next_landed_at >= (SELECT max(landed_at) FROM seq) - INTERVAL 168 HOUR)
SELECT * FROM device WHERE source_file IN (SELECT source_file FROM kept)"""
