"""Subscription enrichment as bronze, silver and gold zones.

``medallion_refresh`` is the full refresh: landing rows replace bronze, the de-duplicated,
priced and joined rows replace silver, and gold (plan, price, importance, model, processing time,
date) replaces the gold table laid out by date.  Enrichment reads bronze right after it is
written, so the join works on columnar Parquet instead of re-parsing landing JSON; bronze holds
exactly the landing rows, so the result is the same.

``hourly_refresh_replay`` replays the hourly schedule of that refresh over files grouped by the
UTC hour they landed in.  All runs are computed in one pass keyed by run hour: each zone is
written partitioned by ``run_hour``, so a run's bronze, silver and gold are its partition, and
re-running one run rewrites only its own partition, identically.  Each run publishes its gold as the
gold table, replaced as a whole; the runs' own gold stays beside it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.plans import plan_importance, plan_price
from tidewater.functions.timetext import landed_at, utc_date
from tidewater.operators import subscriptions as subs
from tidewater.sources.sinks import overwrite_sink, partitioned_sink, path_table_scan

GOLD_SCHEMA = T.StructType([
    T.StructField("plan", T.StringType()),
    T.StructField("price", T.DecimalType(4, 2)),
    T.StructField("importance", T.StringType()),
    T.StructField("model", T.StringType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("date", T.DateType()),
])

_HOUR_MICROS = 3_600_000_000


def zone_paths(zone_root: str) -> dict[str, str]:
    root = zone_root.rstrip("/")
    return {"bronze_device": f"{root}/bronze/device",
            "bronze_subscription": f"{root}/bronze/subscription",
            "silver": f"{root}/silver/subscriber_devices",
            "gold": f"{root}/gold/plans",
            "gold_runs": f"{root}/gold/plans_by_run"}


def read_gold(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return spark.read.format(fmt).schema(GOLD_SCHEMA).load(path).select(*GOLD_SCHEMA.names)


def medallion_refresh(spark: SparkSession, device: DataFrame, subscription: DataFrame,
                      zone_root: str, as_of=None, fmt: str = "parquet") -> DataFrame:
    """Full refresh of bronze, silver and gold; returns gold as read back from storage.

    Rerunning with the same input and ``as_of`` leaves every zone unchanged.
    """
    paths = zone_paths(zone_root)
    overwrite_sink(device, paths["bronze_device"], fmt)
    overwrite_sink(subscription, paths["bronze_subscription"], fmt)
    silver = subs.enrich(path_table_scan(spark, paths["bronze_subscription"], fmt),
                         path_table_scan(spark, paths["bronze_device"], fmt))
    overwrite_sink(silver, paths["silver"], fmt)
    gold = subs.gold_from_silver(path_table_scan(spark, paths["silver"], fmt), as_of)
    partitioned_sink(gold, paths["gold"], "date", fmt)
    return read_gold(spark, paths["gold"], fmt)


def _with_run_hour(df: DataFrame) -> DataFrame:
    hour = F.floor(F.unix_micros(landed_at("source_file")) / _HOUR_MICROS).cast("bigint")
    return df.withColumn("run_hour", hour)


def _read(spark: SparkSession, path: str, schema: T.StructType, fmt: str) -> DataFrame:
    """Read a run-partitioned zone with its known schema (a zone may hold no files yet)."""
    return spark.read.format(fmt).schema(schema).load(path)


def _write_runs(df: DataFrame, path: str, fmt: str, replace_all: bool = False,
                spread_by: tuple[str, ...] = (), only_run: int | None = None) -> None:
    """Write run partitions: only those present (dynamic), or the whole zone (static).

    With ``only_run`` that run's partition is replaced, also when there are no rows for it.  With ``spread_by`` (landing file name for bronze) a run's rows go to writers by run and
    file, so a run is split along its landing files; otherwise the rebalance hint lets adaptive
    execution split large runs and merge small ones into files of the advisory size.
    """
    mode = "static" if replace_all else "dynamic"
    if spread_by:
        writers = max(df.sparkSession.sparkContext.defaultParallelism,
                      int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
        laid_out = df.repartition(writers, "run_hour", *spread_by)
    else:
        laid_out = df.hint("rebalance", "run_hour")
    if only_run is not None:
        overwrite_sink(laid_out.drop("run_hour"), f"{path}/run_hour={only_run}", fmt)
        return
    (laid_out.write.format(fmt).mode("overwrite")
     .option("partitionOverwriteMode", mode).partitionBy("run_hour").save(path))


def refresh_runs(spark: SparkSession, device: DataFrame, subscription: DataFrame,
                 zone_root: str, fmt: str = "parquet", replace_all: bool = False,
                 only_run: int | None = None) -> None:
    """Run the hourly refresh for every run hour present in the landing rows.

    Each run sees only the files landed in its hour and stamps gold with the end of that hour.
    Only the partitions of the run hours present are rewritten, unless ``replace_all`` (a full
    replay) replaces each zone as a whole, which skips the per-partition commit.  When all rows
    are of one run, ``only_run`` names it, and its partitions are replaced even by nothing.
    """
    paths = zone_paths(zone_root)
    _write_runs(_with_run_hour(device), paths["bronze_device"], fmt, replace_all,
                ("source_file",), only_run)
    _write_runs(_with_run_hour(subscription), paths["bronze_subscription"], fmt, replace_all,
                ("source_file",), only_run)
    # Bronze of a run holds exactly the run's landing rows, so the runs are enriched straight
    # from the landing frames (no listing of one folder per run hour).
    bronze_dev, bronze_sub = _with_run_hour(device), _with_run_hour(subscription)
    devices = bronze_dev.select("run_hour", *subs.DEVICE_KEY).distinct()
    subscriptions = bronze_sub.select("run_hour", *subs.SUBSCRIPTION_KEY).distinct()
    silver = subscriptions.alias("s").join(
        devices.alias("d"),
        (F.col("s.run_hour") == F.col("d.run_hour")) & (F.col("s.user_id") == F.col("d.user_id")),
        "inner").select(
        F.col("s.user_id").alias("subscription_user_id"),
        F.col("s.plan").alias("subscription_plan"),
        plan_price(F.col("s.plan")).alias("subscription_price"),
        F.col("s.status").alias("subscription_status"),
        plan_importance(F.col("s.plan")).alias("subscription_importance"),
        F.col("s.dt_current_timestamp").alias("subscription_event_time"),
        F.col("d.user_id").alias("device_user_id"),
        F.col("d.model").alias("device_model"),
        F.col("d.dt_current_timestamp").alias("device_event_time"),
        F.col("s.run_hour").alias("run_hour"))
    _write_runs(silver, paths["silver"], fmt, replace_all, only_run=only_run)
    silver_back = _read(spark, paths["silver"], silver.schema, fmt)
    if only_run is not None:
        silver_back = silver_back.where(F.col("run_hour") == only_run)
    elif not replace_all:
        hours_present = (bronze_dev.select("run_hour").unionByName(bronze_sub.select("run_hour"))
                         .distinct())
        silver_back = silver_back.join(hours_present, "run_hour", "left_semi")
    run_end = F.timestamp_micros((F.col("run_hour") + 1) * _HOUR_MICROS)
    gold = silver_back.select(
        F.col("subscription_plan").alias("plan"),
        F.col("subscription_price").alias("price"),
        F.col("subscription_importance").alias("importance"),
        F.col("device_model").alias("model"),
        run_end.alias("event_time"),
        utc_date(run_end).alias("date"),
        "run_hour")
    _write_runs(gold, paths["gold_runs"], fmt, replace_all, only_run=only_run)


def run_hour_of(instant) -> int:
    """The run number (hours since the epoch, UTC) of an aware or UTC-naive datetime."""
    import datetime as dt
    if instant.tzinfo is None:
        instant = instant.replace(tzinfo=dt.timezone.utc)
    return int(instant.timestamp()) // 3600


def refresh_hour(spark: SparkSession, device: DataFrame, subscription: DataFrame,
                 zone_root: str, hour, fmt: str = "parquet") -> DataFrame:
    """One scheduled run: refresh the files landed in the UTC hour starting at ``hour``.

    Only that run's partitions are rewritten, also when its files hold no matches any more;
    returns the gold table, which the run replaces.
    """
    run = run_hour_of(hour)
    pick = F.col("run_hour") == F.lit(run)
    dev = _with_run_hour(device).where(pick).drop("run_hour")
    sub = _with_run_hour(subscription).where(pick).drop("run_hour")
    refresh_runs(spark, dev, sub, zone_root, fmt, only_run=run)
    return _publish(spark, zone_root, run, fmt)


def _publish(spark: SparkSession, zone_root: str, run_hour: int, fmt: str) -> DataFrame:
    """Replace the gold table by the gold of one run; read back."""
    path = zone_paths(zone_root)["gold"]
    partitioned_sink(gold_of_run(spark, zone_root, run_hour, fmt), path, "date", fmt)
    return read_gold(spark, path, fmt)


def gold_of_run(spark: SparkSession, zone_root: str, run_hour: int,
                fmt: str = "parquet") -> DataFrame:
    """Gold as run ``run_hour`` left it (empty when that run had no gold rows)."""
    schema = T.StructType(GOLD_SCHEMA.fields + [T.StructField("run_hour", T.LongType())])
    gold = spark.read.format(fmt).schema(schema).load(zone_paths(zone_root)["gold_runs"])
    return gold.where(F.col("run_hour") == F.lit(run_hour)).select(*GOLD_SCHEMA.names)


def last_run_hour(device: DataFrame, subscription: DataFrame) -> int | None:
    """The last UTC hour (as hours since the epoch) holding a device or subscription file."""
    hours = (_with_run_hour(device).select("run_hour")
             .unionByName(_with_run_hour(subscription).select("run_hour")))
    row = hours.agg(F.max("run_hour").alias("h")).first()
    return None if row is None or row["h"] is None else int(row["h"])


def hourly_refresh_replay(spark: SparkSession, device: DataFrame, subscription: DataFrame,
                          zone_root: str, fmt: str = "parquet") -> DataFrame:
    """Replay every hourly run; return gold as the last run leaves it."""
    refresh_runs(spark, device, subscription, zone_root, fmt, replace_all=True)
    last = last_run_hour(device, subscription)
    if last is None:
        return spark.createDataFrame([], GOLD_SCHEMA)
    return _publish(spark, zone_root, last, fmt)


# ------------------------------------------------------------- reference SQL (DuckDB dialect)

def _hourly_sql() -> str:
    from tidewater.functions.plans import plan_importance_sql, plan_price_sql
    from tidewater.operators.landing_audit import LANDING_FILE_SQL_PATTERN
    hour = ("floor(epoch(make_timestamp(" + ", ".join(
        f"CAST(regexp_extract(source_file, '{LANDING_FILE_SQL_PATTERN}', {i}) AS BIGINT)"
        for i in range(1, 7)) + ")) / 3600)")
    return f"""
WITH dh AS (SELECT *, {hour} AS h FROM device_hourly),
     sh AS (SELECT *, {hour} AS h FROM subscription_hourly),
     last AS (SELECT max(h) AS h FROM (SELECT h FROM dh UNION ALL SELECT h FROM sh) t),
     d AS (SELECT DISTINCT user_id, model, dt_current_timestamp FROM dh
           WHERE h = (SELECT h FROM last)),
     s AS (SELECT DISTINCT user_id, plan, status, dt_current_timestamp FROM sh
           WHERE h = (SELECT h FROM last))
SELECT s.plan, {plan_price_sql("s.plan")} AS price, {plan_importance_sql("s.plan")} AS importance,
       d.model, make_timestamp(CAST(((SELECT h FROM last) + 1) * 3600000000 AS BIGINT))
           AT TIME ZONE 'UTC' AS event_time,
       CAST(make_timestamp(CAST(((SELECT h FROM last) + 1) * 3600000000 AS BIGINT)) AS DATE)
           AS date
FROM s JOIN d ON s.user_id = d.user_id"""


HOURLY_REFRESH_REPLAY_SQL = _hourly_sql()


def medallion_gold_sql(as_of_micros: int) -> str:
    """Gold of a full refresh stamped at ``as_of_micros`` (epoch microseconds, UTC), in DuckDB SQL.

    A function rather than a constant because gold carries the processing time.
    """
    from tidewater.functions.plans import plan_importance_sql, plan_price_sql
    stamp = f"make_timestamp(CAST({int(as_of_micros)} AS BIGINT))"
    return f"""
WITH d AS (SELECT DISTINCT user_id, model, dt_current_timestamp FROM device),
     s AS (SELECT DISTINCT user_id, plan, status, dt_current_timestamp FROM subscription)
SELECT s.plan, {plan_price_sql("s.plan")} AS price, {plan_importance_sql("s.plan")} AS importance,
       d.model, {stamp} AT TIME ZONE 'UTC' AS event_time, CAST({stamp} AS DATE) AS date
FROM s JOIN d ON s.user_id = d.user_id"""
