"""Streaming enrichment of landing rows and of reviews.

* ``review_enrich``: a stream of review rows joined on arrival to the static business and
  reviewer tables (a stream-static inner join); unmatched reviews are dropped, not held back.
  The file sink and checkpoint make the output exactly once across restarts.
* ``landing_enrich``: device and subscription landing rows arrive as two streams.  The distinct
  rows seen so far are kept in buckets of users.  Each batch pairs its new rows with those of its own
  users' buckets, so files may land in any order and however late.  All a batch writes lies in folders
  of its own number, which a batch that runs again replaces.  Both sides of its joins are shuffled: sent
  to every task, they would pass through the driver in each batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewater.functions.plans import plan_importance, plan_price
from tidewater.operators import reviews as _reviews
from tidewater.operators.reviews import review_denormalise
from tidewater.operators.subscriptions import DEVICE_KEY, SUBSCRIPTION_KEY
from tidewater.streaming.runner import run
from tidewater.streaming.schemas import LANDING_PAIRS_SCHEMA
from tidewater.streaming.tables import batch_name, read_spans, spans_of, write_batch

KEYS = {"device": DEVICE_KEY, "subscription": SUBSCRIPTION_KEY}
USER_BUCKETS = 64


def review_enrich(reviews: DataFrame, business: DataFrame, reviewer: DataFrame, out_path: str,
                  checkpoint: str, available_now: bool = True,
                  deadline_seconds: float | None = None) -> StreamingQuery:
    """Append the wide review row of every arriving review that has a business and reviewer."""
    wide = review_denormalise(reviews, business, reviewer)
    writer = wide.writeStream.format("parquet").option("path", out_path).outputMode("append")
    return run(writer, checkpoint, deadline_seconds, available_now)


def _pair(subscriptions: DataFrame, devices: DataFrame) -> DataFrame:
    owned = devices.select("user_id", "model",
                           F.timestamp_millis("dt_current_timestamp").alias("device_time"))
    return subscriptions.join(owned.hint("merge"), "user_id").select(
        "user_id", "plan", plan_price("plan").alias("price"),
        plan_importance("plan").alias("importance"), "status", "model",
        F.timestamp_millis("dt_current_timestamp").alias("subscription_time"), "device_time",
        F.current_timestamp().alias("event_time"))


def _unseen(rows: DataFrame, seen: DataFrame) -> DataFrame:
    """The distinct rows that were not seen before; null values are equal."""
    same = [F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}")) for c in rows.columns]
    return rows.distinct().alias("new").join(seen.alias("old").hint("merge"), same, "left_anti")


def _landing_batch(out_path: str, seen_path: str, checkpoint: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        spark, name = batch.sparkSession, batch_name(checkpoint, batch_id)
        bucket = F.pmod(F.xxhash64("user_id"), F.lit(USER_BUCKETS)).alias("span")
        owned = batch.where(F.col("user_id").isNotNull())
        spans = spans_of(owned.select(bucket))
        before, new = {}, {}
        for side, key in KEYS.items():
            rows = owned.where(F.col("side") == side).select(*key)
            folder = f"{seen_path}/{side}"
            seen = read_spans(spark, folder, rows.schema, spans)
            before[side] = seen.where(F.col("batch") != name).select(*key)
            write_batch(_unseen(rows, before[side]).select("*", bucket).repartition("span"), folder,
                        name)
            new[side] = read_spans(spark, folder, rows.schema, spans, name).select(*key)
        pairs = _pair(new["subscription"], before["device"].unionByName(new["device"])).unionByName(
            _pair(before["subscription"], new["device"]))
        pairs.write.mode("overwrite").parquet(f"{out_path}/batch={name}")
    return write


def landing_enrich(devices: DataFrame, subscriptions: DataFrame, out_path: str, seen_path: str,
                   checkpoint: str, available_now: bool = True,
                   deadline_seconds: float | None = None) -> StreamingQuery:
    """Append priced subscriber-device pairs as landing rows of both tables arrive."""
    spark = devices.sparkSession
    spark.createDataFrame([], LANDING_PAIRS_SCHEMA).write.mode("append").parquet(
        f"{out_path}/batch=none")
    rows = devices.select(F.lit("device").alias("side"), *DEVICE_KEY).unionByName(
        subscriptions.select(F.lit("subscription").alias("side"), *SUBSCRIPTION_KEY),
        allowMissingColumns=True)
    return run(rows.writeStream.foreachBatch(_landing_batch(
        out_path, seen_path, checkpoint)), checkpoint, deadline_seconds, available_now)


def read_landing_pairs(spark: SparkSession, out_path: str) -> DataFrame:
    return spark.read.schema(LANDING_PAIRS_SCHEMA).parquet(out_path).select(
        *LANDING_PAIRS_SCHEMA.names)


# ------------------------------------------------------------- reference SQL (DuckDB dialect)
# After the whole review table has streamed through, the output equals the batch wide table.

STREAM_REVIEW_ENRICH_SQL = _reviews.REVIEW_DENORMALISE_SQL
