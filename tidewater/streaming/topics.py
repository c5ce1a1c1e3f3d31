"""Streaming consumers of a topic copy.

* ``ingest_events``: decode every message into typed events and append them (quarantining bad
  values); exactly once per message across restarts with the same checkpoint.
* ``consume_text``: emit each message's text from given start positions; ``from_latest`` takes
  the log end at start and keeps no position, ``group_consumer`` saves start and position for a
  named group.
* ``compacted_view``: the latest message per key; a batch rewrites the buckets it changes.
* ``dedup_events``: each (topic, uuid) once, however late it arrives.
* ``topic_throughput``: messages per partition and minute, emitted once a minute is final.
* ``publish_stream``: publish a stream of events to a topic copy, offsets contiguous per
  partition across micro-batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tidewater.functions.events import EVENT_SCHEMA, MESSAGE_KEY, value_text
from tidewater.operators import topics as _batch_sql
from tidewater.operators.consumers import log_ends
from tidewater.operators.topics import (COMPACTED_TOPIC, classify_messages, decode_events,
                                        publish_messages)
from tidewater.sources.tables import ENVELOPE_SCHEMA
from tidewater.streaming.runner import run
from tidewater.streaming.schemas import DEDUP_SCHEMA
from tidewater.streaming.sources import topic_stream
from tidewater.streaming.tables import (append_new, batch_name, ensure_table, is_complete,
                                        list_subdirs, read_appended)
from tidewater.streaming.views import BucketedView

FILES_PER_BATCH = 64

EVENTS_TABLE_SCHEMA = T.StructType(
    [T.StructField("topic", T.StringType()), T.StructField("part_id", T.IntegerType()),
     T.StructField("log_offset", T.LongType()), T.StructField("ts", T.TimestampType())]
    + list(EVENT_SCHEMA.fields))
QUARANTINE_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()), T.StructField("part_id", T.IntegerType()),
    T.StructField("log_offset", T.LongType()), T.StructField("ts", T.TimestampType()),
    T.StructField("msg_value", T.BinaryType())])
TEXT_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()), T.StructField("part_id", T.IntegerType()),
    T.StructField("log_offset", T.LongType()), T.StructField("msg_text", T.StringType())])
START_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()), T.StructField("part_id", T.IntegerType()),
    T.StructField("start_offset", T.LongType())])


def messages_of(spark: SparkSession, source: str | DataFrame,
              max_files_per_trigger: int | None = None) -> DataFrame:
    """The stream of a topic copy's path, or a streaming DataFrame of envelope rows as it is."""
    if isinstance(source, DataFrame):
        return source
    return topic_stream(spark, source, max_files_per_trigger)


# ------------------------------------------------------------------------------ event ingest

def _ingest_batch(events_path: str, quarantine_path: str, checkpoint: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        name = batch_name(checkpoint, batch_id)
        classified = classify_messages(batch.dropDuplicates(list(MESSAGE_KEY))).persist()
        try:
            append_new(decode_events(classified), events_path, name)
            bad = classified.where(F.col("msg_value").isNotNull() & ~F.col("valid"))
            append_new(bad.select("topic", "part_id", "log_offset", "ts", "msg_value"),
                       quarantine_path, name)
        finally:
            classified.unpersist()
    return write


def ingest_events(spark: SparkSession, source: str | DataFrame, events_path: str, quarantine_path: str,
                  checkpoint: str, deadline_seconds: float | None = None,
                  available_now: bool = True,
                  max_files_per_trigger: int | None = FILES_PER_BATCH) -> StreamingQuery:
    """Subscribe to ``source``; append typed events and quarantined values.

    ``source`` is the path of a topic copy or any stream of envelope rows, such as
    ``envelope_from_kafka`` gives.  A batch takes a limited number of a copy's files, so a backlog is
    committed piece by piece.
    """
    ensure_table(spark, events_path, EVENTS_TABLE_SCHEMA)
    ensure_table(spark, quarantine_path, QUARANTINE_SCHEMA)
    stream = messages_of(spark, source, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(_ingest_batch(events_path, quarantine_path, checkpoint))
    return run(writer, checkpoint, deadline_seconds, available_now)


def read_events(spark: SparkSession, events_path: str) -> DataFrame:
    return read_appended(spark, events_path, EVENTS_TABLE_SCHEMA)


# ------------------------------------------------------------------------- text consumers

def log_end_positions(spark: SparkSession, source: str) -> DataFrame:
    """Start positions at the current log end of every partition present in ``source``."""
    messages = spark.read.schema(ENVELOPE_SCHEMA).parquet(source)
    return log_ends(messages).select("topic", "part_id", F.col("log_end").alias("start_offset"))


def _text_batch(starts: DataFrame, out_path: str, quarantine_path: str, checkpoint: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        name = batch_name(checkpoint, batch_id)
        # Partitions without a start position are read from their first message.
        rows = (batch.join(F.broadcast(starts), ["topic", "part_id"], "left")
                .where(F.col("start_offset").isNull()
                       | (F.col("log_offset") >= F.col("start_offset")))
                .dropDuplicates(list(MESSAGE_KEY))
                .withColumn("msg_text", value_text("msg_value"))
                .withColumn("ok", F.col("msg_value").isNull() | F.is_valid_utf8("msg_text"))
                .persist())
        try:
            append_new(rows.where(F.col("ok")).select("topic", "part_id", "log_offset",
                                                      "msg_text"), out_path, name)
            append_new(rows.where(~F.col("ok")).select("topic", "part_id", "log_offset", "ts",
                                                       "msg_value"), quarantine_path, name)
        finally:
            rows.unpersist()
    return write


def consume_text(spark: SparkSession, source: str | DataFrame, starts: DataFrame, out_path: str,
                 quarantine_path: str, checkpoint: str, available_now: bool = False,
                 deadline_seconds: float | None = None) -> StreamingQuery:
    """Emit (topic, part_id, log_offset, msg_text) for messages at or after ``starts``.

    ``starts`` has one row per partition (bounded by the partition count, so it is broadcast).
    With ``available_now`` False the query keeps polling and is returned running.
    """
    ensure_table(spark, out_path, TEXT_SCHEMA)
    ensure_table(spark, quarantine_path, QUARANTINE_SCHEMA)
    # Freeze the start positions: one row per partition, so fetching them is bounded, and a
    # lazily re-read frame would move with the log as new files land.
    starts = spark.createDataFrame(starts.select("topic", "part_id", "start_offset").collect(),
                                   START_SCHEMA)
    writer = messages_of(spark, source).writeStream.foreachBatch(
        _text_batch(starts, out_path, quarantine_path, checkpoint))
    if available_now or deadline_seconds is not None:
        return run(writer, checkpoint, deadline_seconds, available_now)
    return writer.option("checkpointLocation", checkpoint).trigger(
        processingTime="1 second").start()


def from_latest(spark: SparkSession, source: str, out_path: str, quarantine_path: str,
                scratch_dir: str) -> StreamingQuery:
    """A consumer that keeps no position: starts at the log end each time it is started.

    The checkpoint lives in ``scratch_dir`` (new for every run), so nothing carries over.
    """
    starts = log_end_positions(spark, source)
    return consume_text(spark, source, starts, out_path, quarantine_path,
                        f"{scratch_dir}/checkpoint")


def group_consumer(spark: SparkSession, source: str, group_dir: str, out_path: str,
                   quarantine_path: str, available_now: bool = False) -> StreamingQuery:
    """A named group: the first start begins at the log end; later starts resume.

    ``group_dir`` holds the group's start positions (saved at its first start) and its
    checkpoint, so every later run continues from the saved position.
    """
    start_path = f"{group_dir}/start_positions"
    if not is_complete(spark, start_path):
        log_end_positions(spark, source).write.mode("overwrite").parquet(start_path)
    starts = spark.read.schema(START_SCHEMA).parquet(start_path)
    return consume_text(spark, source, starts, out_path, quarantine_path,
                        f"{group_dir}/checkpoint", available_now)


def read_text(spark: SparkSession, out_path: str) -> DataFrame:
    return read_appended(spark, out_path, TEXT_SCHEMA)


# ------------------------------------------------------------------------- compacted view

VIEW_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()), T.StructField("part_id", T.IntegerType()),
    T.StructField("msg_key", T.StringType()), T.StructField("log_offset", T.LongType()),
    T.StructField("ts", T.TimestampType()), T.StructField("msg_value", T.BinaryType())])
# As kept in the buckets: keys as they came, and delete markers without a value.
VIEW_STATE_SCHEMA = T.StructType([T.StructField(f.name, T.BinaryType()) if f.name == "msg_key" else f
                                  for f in VIEW_SCHEMA])


def _newest(messages: DataFrame) -> DataFrame:
    """The last message of each key, delete markers included, and the key's bucket."""
    latest = messages.groupBy("bucket", "topic", "part_id", "msg_key").agg(
        F.max_by(F.struct("log_offset", "ts", "msg_value"), "log_offset").alias("m"))
    return latest.select("bucket", "topic", "part_id", "msg_key", "m.*")


def compacted_view(spark: SparkSession, source: str | DataFrame, view_root: str, checkpoint: str,
                   topic: str = COMPACTED_TOPIC, available_now: bool = True,
                   deadline_seconds: float | None = None,
                   max_files_per_trigger: int | None = None, buckets: int = 64) -> StreamingQuery:
    """Keep the latest message per (topic, part_id, key), in buckets of keys.

    A batch merges its messages into the buckets they fall in and rewrites those.  Delete markers are
    kept, so an older message that arrives late cannot bring a deleted key back.
    """
    keyed = messages_of(spark, source, max_files_per_trigger).where(
        (F.col("topic") == topic) & F.col("msg_key").isNotNull())
    view = BucketedView(view_root, VIEW_STATE_SCHEMA, buckets)
    at = view.bucket("topic", "part_id", "msg_key").alias("bucket")

    def write(batch: DataFrame, batch_id: int) -> None:
        changed = _newest(batch.select(at, "*")).persist()
        try:
            touched = {r.bucket for r in changed.select("bucket").distinct().collect()}
            if touched:
                before = view.read(batch.sparkSession, touched, before=batch_id).select(at, "*")
                view.write(_newest(changed.unionByName(before).repartition("bucket")), batch_id, touched)
        finally:
            changed.unpersist()

    return run(keyed.writeStream.foreachBatch(write), checkpoint, deadline_seconds, available_now)


def read_compacted_view(spark: SparkSession, view_root: str) -> DataFrame:
    """The live keys of the newest finished version of every bucket."""
    return BucketedView(view_root, VIEW_STATE_SCHEMA).read(spark).where("msg_value is not null") \
        .withColumn("msg_key", value_text("msg_key")).select(*VIEW_SCHEMA.names)


# --------------------------------------------------------------------- de-duplicated events

def _dedup_batch(out_path: str, checkpoint: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        events = decode_events(classify_messages(batch)).where(F.col("uuid").isNotNull())
        others = [c for c in DEDUP_SCHEMA.names if c not in ("topic", "uuid")]
        first = events.groupBy("topic", "uuid").agg(F.min_by(
            F.struct(*others), F.struct("ts", "part_id", "log_offset")).alias("e"))
        append_new(first.select("topic", "uuid", "e.*"), out_path, batch_name(checkpoint, batch_id),
                   F.floor(F.unix_seconds("ts") / 86400), ["topic", "uuid"], reach=1)
    return write


def dedup_events(spark: SparkSession, source: str | DataFrame, out_path: str, checkpoint: str,
                 available_now: bool = True, deadline_seconds: float | None = None,
                 max_files_per_trigger: int | None = FILES_PER_BATCH) -> StreamingQuery:
    """Emit each (topic, uuid) once, however late a partition arrives.

    The output is laid out by day of ``ts``.  A batch looks for copies in the days of its events and
    the days beside them, so copies within a day of each other are always found; those further apart
    may both be kept.  No event is dropped for its time.
    """
    ensure_table(spark, out_path, DEDUP_SCHEMA)
    writer = messages_of(spark, source, max_files_per_trigger).writeStream.foreachBatch(
        _dedup_batch(out_path, checkpoint))
    return run(writer, checkpoint, deadline_seconds, available_now)


def read_dedup(spark: SparkSession, out_path: str) -> DataFrame:
    return read_appended(spark, out_path, DEDUP_SCHEMA)


# -------------------------------------------------------------------------------- throughput

THROUGHPUT_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()), T.StructField("part_id", T.IntegerType()),
    T.StructField("ts_minute", T.TimestampType()), T.StructField("messages", T.LongType())])


def topic_throughput(spark: SparkSession, source: str | DataFrame, out_path: str, checkpoint: str,
                     lateness: str = "15 minutes", available_now: bool = True,
                     deadline_seconds: float | None = None,
                     max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Messages per (topic, partition, minute of ts), each minute emitted once it is final.

    The watermark trails the greatest ts seen by ``lateness``; copies of a message are dropped
    by address within that horizon, and messages later than it are left out.
    """
    messages = (messages_of(spark, source, max_files_per_trigger).withWatermark("ts", lateness)
                .dropDuplicates(["topic", "part_id", "log_offset", "ts"]))
    counts = messages.groupBy("topic", "part_id", F.window("ts", "1 minute").alias("w")).agg(
        F.count(F.lit(1)).alias("messages"))
    writer = (counts.select("topic", "part_id", F.col("w.start").alias("ts_minute"), "messages")
              .writeStream.format("parquet").option("path", out_path).outputMode("append"))
    return run(writer, checkpoint, deadline_seconds, available_now)


def open_minutes(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Minutes still open in the query's state (not final yet), read from the state store."""
    counting = spark.read.format("state-metadata").load(checkpoint).where(
        "operatorName = 'stateStoreSave'").select("operatorId").first()
    if counting is None:  # no batch has run yet
        return spark.createDataFrame([], THROUGHPUT_SCHEMA)
    state = spark.read.format("statestore").option("operatorId", counting[0]).load(checkpoint)
    window = next(f for f in state.schema["key"].dataType.names if f in ("w", "window"))
    return state.select("key.topic", "key.part_id", F.col(f"key.{window}.start").alias("ts_minute"),
                        F.col("value.count").alias("messages"))


# ------------------------------------------------------------- reference SQL (DuckDB dialect)
# Once the whole topic copy has been processed, the streams equal these batch statements.

EVENT_STREAM_INGEST_SQL = _batch_sql.EVENT_DECODE_SQL
STREAM_BOUNDED_INGEST_SQL = _batch_sql.EVENT_DECODE_SQL
STREAM_LATEST_PER_KEY_SQL = _batch_sql.LATEST_PER_KEY_SQL
STREAM_TOPIC_THROUGHPUT_SQL = """
SELECT topic, part_id, time_bucket(INTERVAL 1 MINUTE, ts) AS ts_minute,
       CAST(count(*) AS BIGINT) AS messages
FROM (SELECT DISTINCT topic, part_id, log_offset, ts FROM topic_log) m
GROUP BY 1, 2, 3"""


# -------------------------------------------------------------------------------- publishing

def publish_stream(events: DataFrame, topic_path: str, topic: str, partitions: int,
                   checkpoint: str, keyed: bool = False, available_now: bool = True,
                   deadline_seconds: float | None = None) -> StreamingQuery:
    """Publish a stream of decoded events to the topic copy at ``topic_path``.

    Each micro-batch continues every partition's offsets from the copy's current log end (one
    row per partition, so reading it is bounded), and records a marker once its messages are
    written; a batch replayed after a failure finds its marker and writes nothing.  A failure
    between the append and the marker can repeat that batch's messages, as with a broker's
    at-least-once sink.
    """
    spark = events.sparkSession
    spark.createDataFrame([], ENVELOPE_SCHEMA).write.mode("append").parquet(topic_path)
    markers = f"{checkpoint}/published"

    def write(batch: DataFrame, batch_id: int) -> None:
        if f"batch={batch_id}" in list_subdirs(spark, markers):
            return
        current = spark.read.schema(ENVELOPE_SCHEMA).parquet(topic_path).where(
            F.col("topic") == topic)
        ends = {(r["part_id"]): r["end"] for r in current.groupBy("part_id")
                .agg((F.max("log_offset") + 1).alias("end")).collect()}
        base = F.create_map(*[x for p, e in ends.items() for x in (F.lit(p), F.lit(e))]) \
            if ends else None
        messages = publish_messages(batch, topic, partitions, keyed)
        if base is not None:
            start = F.coalesce(F.element_at(base, F.col("part_id")), F.lit(0))
            messages = messages.withColumn("log_offset", F.col("log_offset") + start)
        messages.write.mode("append").partitionBy("topic", "part_id").parquet(topic_path)
        spark.createDataFrame([(batch_id,)], "batch long").write.mode("overwrite").parquet(
            f"{markers}/batch={batch_id}")

    writer = events.writeStream.foreachBatch(write)
    return run(writer, checkpoint, deadline_seconds, available_now)
