"""Current profiles of event users, put together from all their events.

A profile takes the newest value of each field, so one event that leaves fields out doesn't blank them.
A delete on a keyed topic forgets everything that came before it, on all topics.  Fields are combined
before rows are shuffled, so a very active user costs each task one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.events import value_text
from tidewater.operators.topics import EVENTS_CTE

PROFILE_FIELDS = ("first_name", "last_name", "date_birth", "city", "country", "company_name", "job",
                  "phone_number", "last_access_time", "time_zone")


def user_deletes(topic_log: DataFrame) -> DataFrame:
    """(user_id, deleted_at): the latest delete of each user, named by a key in decimal digits."""
    deletes = topic_log.where("msg_value is null").select(value_text("msg_key").alias("key"), "ts")
    return deletes.where(F.col("key").rlike("^(0|[1-9][0-9]*)$")).groupBy(
        F.expr("try_cast(key AS int)").alias("user_id")).agg(F.max("ts").alias("deleted_at")).where(
        "user_id is not null")


def event_user_profiles(deduped: DataFrame, topic_log: DataFrame) -> DataFrame:
    """One row per user with an event after their latest delete.

    ``deduped`` holds each event once.  Every field has its newest value that isn't null; ``events``
    counts the events that are left, ``last_ts`` is the time of the newest.
    """
    rows = deduped.where("user_id is not null").join(user_deletes(topic_log), "user_id", "left") \
        .where("deleted_at is null or ts > deleted_at")
    age = F.struct("ts", "topic", "part_id", "log_offset")
    newest = [F.max(F.when(F.col(c).isNotNull(), F.struct(age.alias("age"), F.col(c).alias("value"))))
              .alias(c) for c in PROFILE_FIELDS]
    return rows.groupBy("user_id").agg(*newest, F.count("*").alias("events"),
                                       F.max("ts").alias("last_ts")).select(
        "user_id", *[F.col(f"{c}.value").alias(c) for c in PROFILE_FIELDS], "events", "last_ts")


# ------------------------------------------------------------- reference SQL (DuckDB dialect)

_NEWEST = ", ".join(f"(list({c} ORDER BY ts DESC, topic DESC, part_id DESC, log_offset DESC) "
                    f"FILTER ({c} IS NOT NULL))[1] AS {c}" for c in PROFILE_FIELDS)

EVENT_USER_PROFILES_SQL = f"""{EVENTS_CTE},
first_copy AS (SELECT * FROM events WHERE uuid IS NOT NULL
               QUALIFY row_number() OVER (PARTITION BY topic, uuid ORDER BY ts, part_id, log_offset) = 1),
deletes AS (SELECT decode(msg_key) AS key, max(ts) AS deleted_at FROM topic_log
            WHERE msg_value IS NULL AND msg_key IS NOT NULL GROUP BY 1)
SELECT user_id, {_NEWEST}, count(*) AS events, max(ts) AS last_ts
FROM first_copy LEFT JOIN deletes ON key = CAST(user_id AS VARCHAR)
WHERE user_id IS NOT NULL AND (deleted_at IS NULL OR ts > deleted_at) GROUP BY user_id"""
