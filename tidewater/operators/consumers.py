"""Consumer groups: committed positions, lag, rewinds, and producer delivery reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.timetext import utc_date, utc_hour_start
from tidewater.operators.sequence import ordered_scan


def log_ends(topic_log: DataFrame) -> DataFrame:
    """Per (topic, part_id): the next offset to be written (greatest offset + 1)."""
    return topic_log.groupBy("topic", "part_id").agg(
        (F.max("log_offset") + 1).alias("log_end"))


def committed_positions(consumer_offsets: DataFrame) -> DataFrame:
    """Per (group, topic, part_id): the offset of the latest commit (ties: greater offset)."""
    latest = F.max_by("committed_offset", F.struct("committed_at", "committed_offset"))
    return consumer_offsets.groupBy("group_id", "topic", "part_id").agg(
        latest.alias("committed_position"))


def consumer_lag(consumer_offsets: DataFrame, topic_log: DataFrame) -> DataFrame:
    """Per group and partition of every topic it committed on: position, log end and lag.

    Partitions the group never committed on are listed with a NULL position and lag.
    """
    ends = log_ends(topic_log)
    group_topics = consumer_offsets.select("group_id", "topic").distinct()
    grid = group_topics.join(ends, "topic", "inner")
    joined = grid.join(committed_positions(consumer_offsets),
                       ["group_id", "topic", "part_id"], "left")
    return joined.select("group_id", "topic", "part_id", "committed_position", "log_end",
                         (F.col("log_end") - F.col("committed_position")).alias("lag"))


def consumer_group_lag_totals(lag: DataFrame) -> DataFrame:
    """Per (group, topic): partitions, never committed, total, max and negative lag."""
    return lag.groupBy("group_id", "topic").agg(
        F.count(F.lit(1)).alias("partition_count"),
        F.count(F.when(F.col("committed_position").isNull(), F.lit(1))).alias("uncommitted"),
        F.coalesce(F.sum("lag"), F.lit(0)).cast("bigint").alias("total_lag"),
        F.max("lag").alias("max_lag"),
        F.count(F.when(F.col("lag") < 0, F.lit(1))).alias("negative_lag"))


def consumer_commit_rewinds(consumer_offsets: DataFrame) -> DataFrame:
    """Commits that moved a group's position backwards, with the previous offset."""
    commits = consumer_offsets.distinct()
    scanned = ordered_scan(commits, ["group_id", "topic", "part_id"],
                           ["committed_at", "committed_offset"], utc_hour_start("committed_at"),
                           lag={"committed_offset": "previous_offset"})
    rewound = scanned.where(F.col("committed_offset") < F.col("previous_offset"))
    return rewound.select("group_id", "topic", "part_id", "committed_at", "previous_offset",
                          "committed_offset",
                          (F.col("previous_offset") - F.col("committed_offset"))
                          .alias("rewound_by"))


def consumer_commit_cadence(consumer_offsets: DataFrame) -> DataFrame:
    """Per group and partition: distinct commits, first and last, and gaps between commits.

    Gaps are seconds between consecutive distinct commits in (committed_at, committed_offset)
    order; a partition with one commit has no gap (NULL).
    """
    commits = consumer_offsets.distinct().withColumn("at_us", F.unix_micros("committed_at"))
    scanned = ordered_scan(commits, ["group_id", "topic", "part_id"],
                           ["committed_at", "committed_offset"], utc_hour_start("committed_at"),
                           lag={"at_us": "previous_us"})
    gap = (F.col("at_us") - F.col("previous_us")) / 1_000_000.0
    return scanned.groupBy("group_id", "topic", "part_id").agg(
        F.count(F.lit(1)).alias("commits"), F.min("committed_at").alias("first_commit"),
        F.max("committed_at").alias("last_commit"), F.avg(gap).alias("avg_gap_seconds"),
        F.max(gap).alias("max_gap_seconds"))


def delivered_events(events: DataFrame) -> DataFrame:
    """Per (topic, uuid) found in the topic: the least (part_id, log_offset) holding it."""
    first = F.min(F.struct("part_id", "log_offset"))
    return (events.where(F.col("uuid").isNotNull()).groupBy("topic", "uuid")
            .agg(first.alias("at")))


def delivery_report(send_attempts: DataFrame, events: DataFrame) -> DataFrame:
    """Each send as delivered (with where it landed) or failed."""
    found = delivered_events(events).withColumnRenamed("uuid", "event_uuid")
    joined = send_attempts.join(found, ["topic", "event_uuid"], "left")
    return joined.select(
        "send_id", "event_uuid", "queued_at",
        F.when(F.col("at").isNotNull(), F.lit("delivered")).otherwise(F.lit("failed"))
        .alias("status"),
        F.col("at.part_id").alias("part_id"), F.col("at.log_offset").alias("log_offset"))


def send_failure_report(send_attempts: DataFrame, events: DataFrame) -> DataFrame:
    """Per UTC day of sending: attempts, events, delivered, failed and re-sent events."""
    found = (delivered_events(events).select("topic", F.col("uuid").alias("event_uuid"),
                                             F.lit(True).alias("delivered")))
    attempts_per_event = send_attempts.groupBy("topic", "event_uuid").agg(
        F.count(F.lit(1)).alias("attempts_total"))
    per_day_event = (send_attempts.groupBy(utc_date("queued_at").alias("send_day"), "topic",
                                           "event_uuid")
                     .agg(F.count(F.lit(1)).alias("attempts")))
    joined = (per_day_event.join(attempts_per_event, ["topic", "event_uuid"], "inner")
              .join(found, ["topic", "event_uuid"], "left"))
    # an event sent to several topics counts once a day
    per_event = joined.groupBy("send_day", "event_uuid").agg(
        F.sum("attempts").alias("attempts"), F.bool_or(F.lit(True)).alias("events"),
        F.bool_or(F.col("delivered").isNotNull()).alias("delivered"),
        F.bool_or(F.col("delivered").isNull()).alias("failed"),
        F.bool_or(F.col("attempts_total") > 1).alias("resent"))
    return per_event.groupBy("send_day").agg(
        F.sum("attempts").cast("bigint").alias("attempts"),
        *[F.count_if(F.col(c) & F.col("event_uuid").isNotNull()).alias(c)
          for c in ("events", "delivered", "failed", "resent")])


# ------------------------------------------------------------- reference SQL (DuckDB dialect)

CONSUMER_LAG_SQL = """
WITH ends AS (SELECT topic, part_id, max(log_offset) + 1 AS log_end FROM topic_log
              GROUP BY topic, part_id),
pos AS (SELECT group_id, topic, part_id,
               arg_max(committed_offset, (committed_at, committed_offset)) AS committed_position
        FROM consumer_offsets GROUP BY ALL),
gt AS (SELECT DISTINCT group_id, topic FROM consumer_offsets)
SELECT gt.group_id, gt.topic, ends.part_id, pos.committed_position, ends.log_end,
       ends.log_end - pos.committed_position AS lag
FROM gt JOIN ends ON gt.topic = ends.topic
LEFT JOIN pos ON pos.group_id = gt.group_id AND pos.topic = gt.topic
             AND pos.part_id = ends.part_id"""

CONSUMER_GROUP_LAG_TOTALS_SQL = f"""
SELECT group_id, topic, CAST(count(*) AS BIGINT) AS partition_count,
       CAST(count(*) - count(committed_position) AS BIGINT) AS uncommitted,
       CAST(coalesce(sum(lag), 0) AS BIGINT) AS total_lag, max(lag) AS max_lag,
       CAST(count(*) FILTER (WHERE lag < 0) AS BIGINT) AS negative_lag
FROM ({CONSUMER_LAG_SQL}) l GROUP BY group_id, topic"""

CONSUMER_COMMIT_CADENCE_SQL = """
SELECT group_id, topic, part_id, CAST(count(*) AS BIGINT) AS commits,
       min(committed_at) AS first_commit, max(committed_at) AS last_commit,
       avg(gap) AS avg_gap_seconds, max(gap) AS max_gap_seconds
FROM (SELECT *, (epoch_us(committed_at) - epoch_us(lag(committed_at) OVER (
                     PARTITION BY group_id, topic, part_id
                     ORDER BY committed_at, committed_offset))) / 1e6 AS gap
      FROM (SELECT DISTINCT * FROM consumer_offsets) d) t
GROUP BY group_id, topic, part_id"""

CONSUMER_COMMIT_REWINDS_SQL = """
SELECT group_id, topic, part_id, committed_at, previous_offset, committed_offset,
       previous_offset - committed_offset AS rewound_by
FROM (SELECT *, lag(committed_offset) OVER (PARTITION BY group_id, topic, part_id
                                            ORDER BY committed_at, committed_offset)
                   AS previous_offset
      FROM (SELECT DISTINCT * FROM consumer_offsets) d) t
WHERE committed_offset < previous_offset"""


def _with_events(select: str) -> str:
    from tidewater.operators.topics import EVENTS_CTE
    return f"{EVENTS_CTE},\n{select}"


DELIVERY_REPORT_SQL = _with_events("""
found AS (SELECT topic, uuid, min((part_id, log_offset)) AS at FROM events
          WHERE uuid IS NOT NULL GROUP BY topic, uuid)
SELECT s.send_id, s.event_uuid, s.queued_at,
       CASE WHEN f.at IS NULL THEN 'failed' ELSE 'delivered' END AS status,
       f.at[1] AS part_id, f.at[2] AS log_offset
FROM send_attempts s LEFT JOIN found f ON f.topic = s.topic AND f.uuid = s.event_uuid""")

SEND_FAILURE_REPORT_SQL = _with_events("""
found AS (SELECT DISTINCT topic, uuid FROM events WHERE uuid IS NOT NULL),
tot AS (SELECT topic, event_uuid, count(*) AS n FROM send_attempts GROUP BY ALL),
s AS (SELECT a.*, CAST(a.queued_at AT TIME ZONE 'UTC' AS DATE) AS send_day,
             f.uuid IS NOT NULL AS delivered, tot.n AS total
      FROM send_attempts a
      JOIN tot ON tot.topic = a.topic AND tot.event_uuid = a.event_uuid
      LEFT JOIN found f ON f.topic = a.topic AND f.uuid = a.event_uuid)
SELECT send_day, CAST(count(*) AS BIGINT) AS attempts,
       CAST(count(DISTINCT event_uuid) AS BIGINT) AS events,
       CAST(count(DISTINCT event_uuid) FILTER (WHERE delivered) AS BIGINT) AS delivered,
       CAST(count(DISTINCT event_uuid) FILTER (WHERE NOT delivered) AS BIGINT) AS failed,
       CAST(count(DISTINCT event_uuid) FILTER (WHERE total > 1) AS BIGINT) AS resent
FROM s GROUP BY send_day""")
