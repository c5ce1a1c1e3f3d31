"""How long consumer groups took to process messages, from their commit history.

A group has processed a message at the first commit that is not before the message and lies beyond
its offset.  Neither commits nor broker times need rise, so that is a search in two dimensions.  It is
split into slices of ``SLICE`` offsets of a partition.  For the messages of a slice only these commits
matter: those within the slice; those beyond it, in the hours in which the slice was written; and of
all later ones beyond it the first.  The last is searched once per slice, among one commit per hour and
slice.  So no task sees more than a slice of messages, and each commit goes to few slices.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.timetext import utc_date
from tidewater.operators.topics import distinct_messages

SLICE = 1 << 17
_HOUR = 3_600_000_000  # microseconds
_GROUP = ["group_id", "topic", "part_id"]


def _searcher() -> Callable:
    """The search inside a task; a closure, so that workers don't need this package."""
    def first_commits(commits: pd.DataFrame, queries: pd.DataFrame) -> list[int | None]:
        """For each query (t, place) the least ``at`` from t on of commits that reach beyond place."""
        waiting = sorted(zip(commits["reach"].tolist(), commits["at"].tolist(), strict=True))
        times: list[int] = []
        found: list[int | None] = [None] * len(queries)
        asked = sorted(zip(queries["place"].tolist(), queries["t"].tolist(), range(len(queries)),
                           strict=True), reverse=True)
        for place, t, row in asked:
            while waiting and waiting[-1][0] > place:
                insort(times, waiting.pop()[1])
            k = bisect_left(times, t)
            if k < len(times):
                found[row] = times[k]
        return found
    return first_commits


def _renewed(rows: DataFrame) -> DataFrame:
    """The rows with columns of their own, so that they can be grouped with others of their origin."""
    return rows.toDF(*rows.columns)


def _later(slices: DataFrame, commits: DataFrame) -> DataFrame:
    """Per group and slice, the first commit beyond the slice after the hours it was written in."""
    search = _searcher()

    def run(queries: pd.DataFrame, history: pd.DataFrame) -> pd.DataFrame:
        return queries[[*_GROUP, "slice"]].assign(at=pd.array(search(history, queries), "Int64"))

    history = commits.groupBy(*_GROUP, F.col("slice").alias("reach"), "hour").agg(F.min("at").alias("at"))
    asked = slices.join(commits.select(*_GROUP).distinct(), ["topic", "part_id"]).select(
        *_GROUP, "slice", F.col("slice").alias("place"), (F.col("last_hour") + 1).alias("h"),
        ((F.col("last_hour") + 1) * _HOUR).alias("t"))
    return _renewed(asked).groupBy(*_GROUP).cogroup(history.groupBy(*_GROUP)).applyInPandas(
        run, "group_id string, topic string, part_id int, slice long, at long").where("at is not null")


def _processed(messages: DataFrame, candidates: DataFrame) -> DataFrame:
    """Per group, partition and day: processed messages, and sum and greatest delay."""
    search = _searcher()

    def run(key: tuple, rows: pd.DataFrame, commits: pd.DataFrame) -> pd.DataFrame:
        out = []
        for group, own in commits.groupby("group_id"):
            delay = pd.Series(search(own, rows), rows.index, "Int64") - rows["t"]
            stats = delay.groupby(rows["day"]).agg(["count", "sum", "max"]).reset_index()
            out.append(stats[stats["count"] > 0].assign(group_id=group))
        columns = ["group_id", "topic", "part_id", "day", "processed", "total", "longest"]
        if not out:
            return pd.DataFrame(columns=columns)
        found = pd.concat(out).rename(columns={"count": "processed", "sum": "total", "max": "longest"})
        return found.assign(topic=key[0], part_id=key[1])[columns]

    slice_key = ["topic", "part_id", "slice"]
    return _renewed(messages).groupBy(*slice_key).cogroup(candidates.groupBy(*slice_key)).applyInPandas(
        run, "group_id string, topic string, part_id int, day date, processed long, total long, "
             "longest long")


def consumer_processing_delay(consumer_offsets: DataFrame, topic_log: DataFrame,
                              per_slice: int = SLICE) -> DataFrame:
    """Per group, partition and UTC day of the messages: messages, processed ones and their delay.

    Every partition of a topic on which the group committed at all is listed.
    """
    at = F.unix_micros("committed_at")
    commits = consumer_offsets.distinct().select(
        *_GROUP, at.alias("at"), F.floor(at / _HOUR).alias("hour"),
        F.col("committed_offset").alias("reach"),
        F.floor((F.col("committed_offset") - 1) / per_slice).alias("slice"))
    messages = distinct_messages(topic_log.select("topic", "part_id", "log_offset", "ts")).select(
        "topic", "part_id", F.floor(F.col("log_offset") / per_slice).alias("slice"),
        F.col("log_offset").alias("place"), F.unix_micros("ts").alias("t"), utc_date("ts").alias("day"))
    hour = lambda t: F.floor(t / _HOUR)
    slices = messages.groupBy("topic", "part_id", "slice").agg(
        hour(F.min("t")).alias("first_hour"), hour(F.max("t")).alias("last_hour"))

    # A commit beyond the slice covers all of it, so it may stand for any greater offset.
    beyond = (F.col("slice") + 1) * per_slice
    meanwhile = slices.select("topic", "part_id", "slice", F.explode(F.sequence(
        "first_hour", "last_hour")).alias("hour")).join(
        commits.withColumnRenamed("slice", "own"), ["topic", "part_id", "hour"]).where("own > slice")
    columns = [*_GROUP, "slice", "at", "reach"]
    candidates = commits.select(*columns).unionByName(meanwhile.select(*columns)).unionByName(
        _later(slices, commits).withColumn("reach", beyond).select(*columns))

    done = _processed(messages, candidates).groupBy(*_GROUP, "day").agg(
        F.sum("processed").alias("processed"), F.sum("total").alias("total"),
        F.max("longest").alias("longest"))
    days = messages.groupBy("topic", "part_id", "day").agg(F.count("*").alias("messages"))
    listed = days.join(consumer_offsets.select("group_id", "topic").distinct(), "topic")
    return listed.join(done, [*_GROUP, "day"], "left").select(
        *_GROUP, "day", "messages", F.coalesce("processed", F.lit(0)).cast("long").alias("processed"),
        (F.col("total") / F.col("processed") / 1_000_000).alias("mean_delay_seconds"),
        (F.col("longest") / 1_000_000).alias("max_delay_seconds"))


# ------------------------------------------------------------- reference SQL (DuckDB dialect)

CONSUMER_PROCESSING_DELAY_SQL = """
WITH m AS (SELECT DISTINCT topic, part_id, log_offset, ts FROM topic_log),
g AS (SELECT DISTINCT group_id, topic FROM consumer_offsets),
d AS (SELECT g.group_id, m.topic, m.part_id, CAST(m.ts AT TIME ZONE 'UTC' AS DATE) AS day,
             (SELECT min(epoch_us(c.committed_at)) FROM consumer_offsets c
              WHERE c.group_id = g.group_id AND c.topic = m.topic AND c.part_id = m.part_id
                AND c.committed_offset > m.log_offset AND c.committed_at >= m.ts)
             - epoch_us(m.ts) AS delay
      FROM m JOIN g ON g.topic = m.topic)
SELECT group_id, topic, part_id, day, CAST(count(*) AS BIGINT) AS messages,
       CAST(count(delay) AS BIGINT) AS processed,
       CAST(sum(delay) AS DOUBLE) / count(delay) / 1000000 AS mean_delay_seconds,
       max(delay) / 1000000 AS max_delay_seconds
FROM d GROUP BY ALL"""
