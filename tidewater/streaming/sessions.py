"""User sessions kept current while events stream in, in any order and however late.

A session is a user's events that follow each other within less than a gap.  Two tables are kept:
the events seen, laid out by day, and the sessions, in buckets of users.  A batch merges its events
with the sessions of their users, so a late event can join two sessions into one, and counts the
events of changed sessions anew, from the days that these cover.  Only changed buckets are rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tidewater.operators.topics import MAIN_TOPIC, classify_messages, decode_events
from tidewater.streaming.runner import run
from tidewater.streaming.tables import batch_name, read_spans, write_batch
from tidewater.streaming.topics import FILES_PER_BATCH, messages_of
from tidewater.streaming.views import BucketedView

SESSION_SCHEMA = T.StructType([
    T.StructField("user_id", T.IntegerType()), T.StructField("session_start", T.TimestampType()),
    T.StructField("session_end", T.TimestampType()), T.StructField("events", T.LongType())])
SEEN_SCHEMA = T.StructType([
    T.StructField("user_id", T.IntegerType()), T.StructField("ts", T.TimestampType()),
    T.StructField("uuid", T.StringType())])
_DAY_SECONDS = 86400


def _day(ts: str) -> F.Column:
    return F.floor(F.unix_seconds(ts) / _DAY_SECONDS)


def _merged(parts: DataFrame, gap_seconds: float) -> DataFrame:
    """Stretches (user_id, start, end, events; events null if new) joined where they are near."""
    by_start = Window.partitionBy("user_id").orderBy("session_start")
    until = F.max("session_end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.unix_micros("session_start") - F.unix_micros(until) >= int(gap_seconds * 1_000_000)
    numbered = parts.withColumn("first", F.coalesce(apart, F.lit(True)).cast("int")).withColumn(
        "n", F.sum("first").over(by_start.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("user_id", "n").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
        # A session that no new event touched keeps its count.
        F.when(F.count("*") == F.count("events"), F.max("events")).alias("events")).drop("n")


def _counted(changed: DataFrame, seen: DataFrame) -> DataFrame:
    """Sessions with the number of different uuids among their events."""
    days = changed.withColumn("day", F.explode(F.sequence(_day("session_start"), _day("session_end"))))
    events = seen.withColumn("day", _day("ts"))
    inside = F.col("ts").between(F.col("session_start"), F.col("session_end"))
    return days.join(events, ["user_id", "day"]).where(inside).groupBy(
        "user_id", "session_start", "session_end").agg(F.countDistinct("uuid").alias("events"))


def _batch(view: BucketedView, seen_path: str, checkpoint: str, gap_seconds: float):
    def write(batch: DataFrame, batch_id: int) -> None:
        spark, name = batch.sparkSession, batch_name(checkpoint, batch_id)
        events = decode_events(classify_messages(batch.where(F.col("topic") == MAIN_TOPIC))).where(
            "user_id is not null").select(*SEEN_SCHEMA.names).distinct().persist()
        try:
            touched = {r[0] for r in events.select(view.bucket("user_id")).distinct().collect()}
            if not touched:
                return
            write_batch(events.withColumn("span", _day("ts")).repartition("span"), seen_path, name)
            new = events.select("user_id", F.col("ts").alias("session_start"),
                                F.col("ts").alias("session_end"), F.lit(None).cast("long")
                                .alias("events")).distinct()
            merged = _merged(view.read(spark, touched, before=batch_id).unionByName(new),
                             gap_seconds).persist()
            changed = merged.where("events is null").drop("events")
            days = changed.select(F.explode(F.sequence(_day("session_start"), _day("session_end"))))
            seen = read_spans(spark, seen_path, SEEN_SCHEMA, {r[0] for r in days.distinct().collect()})
            view.write(merged.where("events is not null").unionByName(_counted(changed, seen))
                       .withColumn("bucket", view.bucket("user_id")), batch_id, touched)
            merged.unpersist()
        finally:
            events.unpersist()
    return write


def user_sessions(spark: SparkSession, source: str | DataFrame, root: str, checkpoint: str,
                  gap_seconds: float = 1800, available_now: bool = True,
                  deadline_seconds: float | None = None,
                  max_files_per_trigger: int | None = FILES_PER_BATCH) -> StreamingQuery:
    """Keep the sessions of the main topic's users current below ``root``.

    An event that comes ``gap_seconds`` or more after the user's previous one begins a new session.
    """
    write = _batch(BucketedView(f"{root}/sessions", SESSION_SCHEMA), f"{root}/seen", checkpoint,
                   gap_seconds)
    stream = messages_of(spark, source, max_files_per_trigger)
    return run(stream.writeStream.foreachBatch(write), checkpoint, deadline_seconds, available_now)


def read_sessions(spark: SparkSession, root: str) -> DataFrame:
    """(user_id, session_start, session_end, events): all sessions as the last batch left them."""
    return BucketedView(f"{root}/sessions", SESSION_SCHEMA).read(spark)


# ------------------------------------------------------------- reference SQL (DuckDB dialect)

def _sessions_sql() -> str:
    from tidewater.operators.topics import EVENTS_CTE
    return f"""{EVENTS_CTE},
main AS (SELECT user_id, ts, uuid FROM events
         WHERE topic = '{MAIN_TOPIC}' AND user_id IS NOT NULL),
marked AS (SELECT *, CASE WHEN ts - lag(ts) OVER w < INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS first
           FROM main WINDOW w AS (PARTITION BY user_id ORDER BY ts)),
numbered AS (SELECT *, sum(first) OVER (PARTITION BY user_id ORDER BY ts
                                        ROWS UNBOUNDED PRECEDING) AS n FROM marked)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end,
       CAST(count(DISTINCT uuid) AS BIGINT) AS events
FROM numbered GROUP BY user_id, n"""


STREAM_USER_SESSIONS_SQL = _sessions_sql()
