"""Catalog loads: append landing batches to typed catalog tables, then enrich the batch.

``catalog_ingest`` creates the namespace and the typed ``device`` and ``subscription`` tables when
absent, checks each batch against the declared columns, appends by column name and counts the
tables from the catalog.  Appends are not idempotent: loading a batch twice doubles the rows.

``catalog_enrich_append`` adds, after each ingest, the batch's priced subscriber-device rows to a
``plans`` table.  Enrichment reads the batch itself, never the accumulated tables, so rows of
earlier batches are not joined again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.operators import subscriptions as subs
from tidewater.sources.sinks import (append_sink, catalog_table_scan, conform_schema,
                                     create_namespace, create_table)

_L, _S = T.LongType(), T.StringType()

# Declared columns of the catalog tables (integer columns are long: ids use 64 bits).
DEVICE_TABLE_SCHEMA = T.StructType([T.StructField(n, t) for n, t in (
    ("build_number", _L), ("dt_current_timestamp", _L), ("id", _L), ("manufacturer", _S),
    ("model", _S), ("platform", _S), ("serial_number", _S), ("uid", _S), ("user_id", _L),
    ("version", _L))])
SUBSCRIPTION_TABLE_SCHEMA = T.StructType([T.StructField(n, t) for n, t in (
    ("dt_current_timestamp", _L), ("id", _L), ("payment_method", _S), ("payment_term", _S),
    ("plan", _S), ("status", _S), ("subscription_term", _S), ("uid", _S), ("user_id", _L))])
PLANS_TABLE_SCHEMA = T.StructType([
    T.StructField("plan", _S), T.StructField("price", T.DecimalType(4, 2)),
    T.StructField("importance", _S), T.StructField("model", _S),
    T.StructField("event_time", T.TimestampType())])


def prepare_catalog(spark: SparkSession, database: str, location: str | None = None,
                    fmt: str = "parquet", with_plans: bool = False) -> None:
    """Create the namespace and typed tables if absent; existing rows survive."""
    create_namespace(spark, database, location)
    create_table(spark, f"`{database}`.device", DEVICE_TABLE_SCHEMA, fmt)
    create_table(spark, f"`{database}`.subscription", SUBSCRIPTION_TABLE_SCHEMA, fmt)
    if with_plans:
        create_table(spark, f"`{database}`.plans", PLANS_TABLE_SCHEMA, fmt)


def ingest_batch(spark: SparkSession, device: DataFrame, subscription: DataFrame,
                 database: str) -> None:
    """Append one landing batch to both tables; a batch missing a column appends nothing."""
    conform_schema(device, DEVICE_TABLE_SCHEMA)
    conform_schema(subscription, SUBSCRIPTION_TABLE_SCHEMA)
    append_sink(device, f"`{database}`.device", DEVICE_TABLE_SCHEMA)
    append_sink(subscription, f"`{database}`.subscription", SUBSCRIPTION_TABLE_SCHEMA)


def table_counts(spark: SparkSession, database: str) -> DataFrame:
    """Row count of each loaded table, read from the catalog."""
    parts = [catalog_table_scan(spark, f"`{database}`.{t}")
             .agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(t).alias("table_name"), "row_count")
             for t in ("device", "subscription")]
    return parts[0].unionByName(parts[1])


def catalog_ingest(spark: SparkSession, device: DataFrame, subscription: DataFrame,
                   database: str, runs: int = 1, location: str | None = None,
                   fmt: str = "parquet") -> DataFrame:
    """Load the batch ``runs`` times and return each table's row count after the last run."""
    prepare_catalog(spark, database, location, fmt)
    for _ in range(runs):
        ingest_batch(spark, device, subscription, database)
    return table_counts(spark, database)


def catalog_enrich_append(spark: SparkSession, device: DataFrame, subscription: DataFrame,
                          database: str, runs: int = 1, as_of: Sequence | object = None,
                          location: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Ingest, then append the batch's enriched rows to ``plans``; return ``plans``.

    ``as_of`` is one processing time for every run or one per run; None stamps the clock.
    """
    prepare_catalog(spark, database, location, fmt, with_plans=True)
    stamps = list(as_of) if isinstance(as_of, (list, tuple)) else [as_of] * runs
    if len(stamps) != runs:
        raise ValueError("give one as_of per run")
    for stamp in stamps:
        ingest_batch(spark, device, subscription, database)
        enriched = subs.gold_from_silver(subs.enrich(subscription, device), stamp,
                                         with_date=False)
        append_sink(enriched, f"`{database}`.plans", PLANS_TABLE_SCHEMA)
    return catalog_table_scan(spark, f"`{database}`.plans")


# ------------------------------------------------------------- reference SQL (DuckDB dialect)
# One run against absent tables: each table holds exactly its landing rows.

CATALOG_INGEST_SQL = """
SELECT 'device' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM device
UNION ALL
SELECT 'subscription', CAST(count(*) AS BIGINT) FROM subscription"""
