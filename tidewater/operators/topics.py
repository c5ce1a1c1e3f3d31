"""Topic copies: decoding, quarantine, compaction and partition audits.

A topic copy holds one row per message, addressed by (topic, part_id, log_offset); an
at-least-once copy may repeat a row exactly, so a *message* is a distinct address.  Per-message
work de-duplicates on the address (a shuffle spread over every offset, never one partition per
task); per-key work uses ``max_by``/``min_by`` aggregates, which combine map-side and so stay cheap
when one key holds a large share of the messages.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.events import (EVENT_FIELDS, MESSAGE_KEY, encode_event_value, event_of,
                                        parse_framed, typed_event_columns,
                                        value_text)
from tidewater.functions.timetext import (format_date, format_local_datetime, utc_date)
from tidewater.operators.sequence import ordered_scan

MAIN_TOPIC = "user-events"
COMPACTED_TOPIC = "user-events-compacted"

EVENT_COLUMNS = ("topic", "part_id", "log_offset", "ts") + EVENT_FIELDS


def distinct_messages(topic_log: DataFrame) -> DataFrame:
    """One row per (topic, part_id, log_offset); copies are exact, so any copy will do."""
    return topic_log.dropDuplicates(list(MESSAGE_KEY))


def classify_messages(messages: DataFrame) -> DataFrame:
    """Add ``event`` (the fields as read; null unless the value is a UTF-8 JSON object) and ``valid``.

    ``explode_outer`` keeps filters on the result above the parse, so each value is parsed once.
    """
    text = value_text("msg_value")
    parsed = messages.select("*", F.explode_outer(F.array(parse_framed(text))).alias("event"))
    return parsed.withColumn("event", event_of(F.col("event"), text)).withColumn(
        "valid", F.col("event").isNotNull())


def decode_events(classified: DataFrame) -> DataFrame:
    """Typed events from classified messages (valid ones only)."""
    return classified.where("valid").select("topic", "part_id", "log_offset", "ts",
                                            *typed_event_columns())


def event_decode(topic_log: DataFrame) -> DataFrame:
    """One typed thirteen-field event per valid message."""
    return decode_events(classify_messages(distinct_messages(topic_log)))


def event_quarantine(topic_log: DataFrame) -> DataFrame:
    """Each non-null message that is not a valid UTF-8 JSON object, once, with its raw value."""
    classified = classify_messages(distinct_messages(topic_log))
    return classified.where(F.col("msg_value").isNotNull() & ~F.col("valid")).select(
        "topic", "part_id", "log_offset", "ts", "msg_value")


def event_time_text(events: DataFrame) -> DataFrame:
    """Dates and times of decoded events in their wire form."""
    return events.select(
        "topic", "part_id", "log_offset",
        format_date("date_birth").alias("date_birth_text"),
        format_local_datetime("last_access_time", "T").alias("last_access_time_text"),
        format_local_datetime("dt_current_timestamp", " ").alias("dt_current_timestamp_text"))


def event_dedup_by_uuid(events: DataFrame) -> DataFrame:
    """One event per (topic, uuid): the earliest by (ts, part_id, log_offset), with copies."""
    others = [c for c in EVENT_COLUMNS if c not in ("topic", "uuid")]
    first = F.min_by(F.struct(*others), F.struct("ts", "part_id", "log_offset"))
    out = (events.where(F.col("uuid").isNotNull()).groupBy("topic", "uuid")
           .agg(first.alias("e"), F.count(F.lit(1)).alias("copies")))
    return out.select("topic", "uuid", *[F.col(f"e.{c}").alias(c) for c in others], "copies")


def event_user_activity(deduped: DataFrame, topic: str = MAIN_TOPIC) -> DataFrame:
    """Per user on a topic: events, first and last broker time, distinct countries."""
    rows = deduped.where((F.col("topic") == topic) & F.col("user_id").isNotNull())
    return rows.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("events"), F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"), F.countDistinct("country").alias("countries"))


def latest_per_key(topic_log: DataFrame, topic: str = COMPACTED_TOPIC) -> DataFrame:
    """Compacted view: newest message per (topic, part_id, key); a delete removes the key."""
    keyed = topic_log.where((F.col("topic") == topic) & F.col("msg_key").isNotNull())
    newest = F.max_by(F.struct("log_offset", "ts", "msg_value"), F.col("log_offset"))
    out = keyed.groupBy("topic", "part_id", "msg_key").agg(newest.alias("m"))
    return out.where(F.col("m.msg_value").isNotNull()).select(
        "topic", "part_id", value_text("msg_key").alias("msg_key"),
        F.col("m.log_offset").alias("log_offset"), F.col("m.ts").alias("ts"),
        F.col("m.msg_value").alias("msg_value"))


def topic_profile(topic_log: DataFrame) -> DataFrame:
    """Per partition: messages, keyed, deletes, valid, invalid, value bytes and time range."""
    classified = classify_messages(distinct_messages(topic_log))
    return classified.groupBy("topic", "part_id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count("msg_key").alias("keyed"),
        F.count(F.when(F.col("msg_value").isNull(), F.lit(1))).alias("deletes"),
        F.count(F.when(F.col("valid"), F.lit(1))).alias("valid"),
        F.count(F.when(F.col("msg_value").isNotNull() & ~F.col("valid"), F.lit(1)))
        .alias("invalid"),
        F.coalesce(F.sum(F.octet_length("msg_value")), F.lit(0)).cast("bigint")
        .alias("value_bytes"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))


def partition_offset_audit(topic_log: DataFrame) -> DataFrame:
    """Per partition: offset range, distinct offsets, gaps, rows and copied rows."""
    per_offset = topic_log.groupBy(*MESSAGE_KEY).agg(F.count(F.lit(1)).alias("rows"))
    out = per_offset.groupBy("topic", "part_id").agg(
        F.min("log_offset").alias("first_offset"), F.max("log_offset").alias("last_offset"),
        F.count(F.lit(1)).alias("messages"), F.sum("rows").cast("bigint").alias("row_count"))
    return out.select(
        "topic", "part_id", "first_offset", "last_offset", "messages",
        (F.col("last_offset") - F.col("first_offset") + 1 - F.col("messages"))
        .alias("missing_offsets"),
        "row_count", (F.col("row_count") - F.col("messages")).alias("copied_rows"))


def event_lateness_profile(topic_log: DataFrame, offsets_per_bucket: int = 1 << 16) -> DataFrame:
    """Per partition: how often and how far broker time runs backwards in offset order."""
    messages = distinct_messages(topic_log.select(*MESSAGE_KEY, "ts"))
    bucket = F.floor(F.col("log_offset") / offsets_per_bucket)
    scanned = ordered_scan(messages, ["topic", "part_id"], ["log_offset"], bucket,
                           max_before={"ts": "max_ts_before"})
    back = F.unix_micros("max_ts_before") - F.unix_micros("ts")
    regress = F.col("max_ts_before").isNotNull() & (F.col("max_ts_before") > F.col("ts"))
    return scanned.groupBy("topic", "part_id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(regress, F.lit(1))).alias("regressions"),
        F.coalesce(F.max(F.when(regress, back / 1_000_000.0)), F.lit(0.0))
        .alias("max_regression_seconds"))


def compaction_summary(topic_log: DataFrame, topic: str = COMPACTED_TOPIC) -> DataFrame:
    """Per partition of a keyed topic: messages, keys, live keys, deleted keys, delete markers."""
    keyed = distinct_messages(topic_log.where((F.col("topic") == topic)
                                              & F.col("msg_key").isNotNull()))
    stats = keyed.groupBy("topic", "part_id").agg(
        F.count(F.lit(1)).alias("messages"), F.countDistinct("msg_key").alias("keys"),
        F.count(F.when(F.col("msg_value").isNull(), F.lit(1))).alias("delete_markers"))
    live = (latest_per_key(topic_log, topic).groupBy("topic", "part_id")
            .agg(F.count(F.lit(1)).alias("live_keys")))
    joined = stats.join(live, ["topic", "part_id"], "left")
    live_keys = F.coalesce("live_keys", F.lit(0)).cast("bigint")
    return joined.select("topic", "part_id", "messages", "keys", live_keys.alias("live_keys"),
                         (F.col("keys") - live_keys).alias("deleted_keys"), "delete_markers")


def event_field_nulls(events: DataFrame) -> DataFrame:
    """Per topic and event field: events, null values and their share."""
    sums = [F.count(F.when(F.col(f).isNull(), F.lit(1))).alias(f) for f in EVENT_FIELDS]
    per_topic = events.groupBy("topic").agg(F.count(F.lit(1)).alias("events"), *sums)
    pairs = ", ".join(f"'{f}', `{f}`" for f in EVENT_FIELDS)
    long = per_topic.select("topic", "events",
                            F.expr(f"stack({len(EVENT_FIELDS)}, {pairs}) AS (field, null_values)"))
    return long.select("topic", "field", "events",
                       F.col("null_values").cast("bigint").alias("null_values"),
                       F.try_divide(F.col("null_values"), F.col("events")).alias("null_share"))


def approx_distinct_event_users(events: DataFrame, lg_entries: int = 14) -> DataFrame:
    """Per (topic, UTC day of ts): exact events and a theta-sketch estimate of distinct users.

    The estimate is exact up to ``2 ** lg_entries`` users.
    """
    return events.groupBy("topic", utc_date("ts").alias("event_day")).agg(
        F.count(F.lit(1)).alias("events"),
        F.theta_sketch_estimate(F.theta_sketch_agg("user_id", lg_entries))
        .alias("users_estimate"))


def _keyed_hash(secret: str, text: F.Column) -> F.Column:
    """HMAC-SHA256 of a text as lowercase hex."""
    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > 64 else key).ljust(64, b"\0")
    inner, outer = (F.lit(bytearray(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    digest = F.unhex(F.sha2(F.concat(inner, text.cast("binary")), 256))
    return F.sha2(F.concat(outer, digest), 256)


def event_pseudonymise(events: DataFrame, secret: str) -> DataFrame:
    """Events without names, contact data or full birth date, and a token for the user id.

    Tokens are keyed hashes: the same for one user under one secret, and not to be guessed without
    it.  The secret is a literal of the query plan, so keep plans and event logs private.
    """
    if not secret:
        raise ValueError("the secret must not be empty")
    return events.select(
        "topic", "part_id", "log_offset", "ts",
        _keyed_hash(secret, F.col("user_id").cast("string")).alias("user_token"), "uuid",
        F.year("date_birth").alias("birth_year"), "country", "job", "last_access_time",
        "time_zone", "dt_current_timestamp")


def publish_messages(events: DataFrame, topic: str, partitions: int,
                     keyed: bool = False) -> DataFrame:
    """Events as topic messages: UTF-8 JSON value with nulls kept, optional user key.

    Keyed messages go to ``pmod(hash(key), partitions)`` so one user's messages share a
    partition; unkeyed ones are spread by a hash of their source address.  Offsets are
    contiguous from 0 per partition, numbered by an ordered scan in source order.
    """
    key = F.col("user_id").cast("string") if keyed else F.lit(None).cast("string")
    source = [F.col(c) for c in ("topic", "part_id", "log_offset")]
    spread = F.xxhash64(*source) if not keyed else F.xxhash64(key)
    msgs = events.select(
        F.lit(topic).alias("topic"),
        F.pmod(spread, F.lit(partitions)).cast("int").alias("part_id"),
        key.cast("binary").alias("msg_key"),
        encode_event_value(events).alias("msg_value"),
        F.col("ts"),
        F.col("topic").alias("src_topic"), F.col("part_id").alias("src_part"),
        F.col("log_offset").alias("src_offset"))
    bucket = F.floor(F.col("src_offset") / (1 << 16))
    numbered = ordered_scan(msgs.withColumn("__src_bucket", bucket), ["topic", "part_id"],
                            ["__src_bucket", "src_topic", "src_part", "src_offset"],
                            F.col("__src_bucket"), row_number="seq")
    return numbered.select("topic", "part_id", (F.col("seq") - 1).alias("log_offset"),
                           "msg_key", "msg_value", "ts")


# ------------------------------------------------------------- reference SQL (DuckDB dialect)

_TS_TEXT = ("(CASE WHEN regexp_full_match({x}, '\\d{{4}}-\\d{{2}}-\\d{{2}}[ T]\\d{{2}}:\\d{{2}}:"
            "\\d{{2}}(\\.\\d{{1,6}})?') THEN TRY_CAST(replace({x}, 'T', ' ') AS TIMESTAMP) END)")
_DATE_TEXT = ("(CASE WHEN regexp_full_match({x}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') "
              "THEN TRY_CAST({x} AS DATE) END)")


def _field_sql(field: str) -> str:
    raw = f"json_extract_string(txt, '$.{field}')"
    if field == "user_id":
        return (f"(CASE WHEN json_type(txt, '$.user_id') IN ('UBIGINT', 'BIGINT') "
                f"THEN TRY_CAST(json_extract(txt, '$.user_id') AS INTEGER) END) AS user_id")
    if field == "date_birth":
        return _DATE_TEXT.format(x=raw) + " AS date_birth"
    if field in ("last_access_time", "dt_current_timestamp"):
        return _TS_TEXT.format(x=raw) + f" AS {field}"
    return f"{raw} AS {field}"


_MESSAGES_SQL = """messages AS (
    SELECT topic, part_id, log_offset, any_value(msg_key) AS msg_key,
           any_value(msg_value) AS msg_value, any_value(ts) AS ts
    FROM topic_log GROUP BY topic, part_id, log_offset),
texts AS (
    SELECT *, CASE WHEN json_valid(try(decode(msg_value))) THEN try(decode(msg_value)) END
                  AS json_txt
    FROM messages),
classified AS (
    SELECT * EXCLUDE (json_txt),
           CASE WHEN json_type(json_txt) = 'OBJECT' THEN json_txt END AS txt,
           coalesce(json_type(json_txt) = 'OBJECT', false) AS valid
    FROM texts)"""

EVENTS_CTE = f"""WITH {_MESSAGES_SQL},
events AS (
    SELECT topic, part_id, log_offset, ts, {", ".join(_field_sql(f) for f in EVENT_FIELDS)}
    FROM classified WHERE valid)"""

EVENT_DECODE_SQL = f"""{EVENTS_CTE}
SELECT * FROM events"""

EVENT_QUARANTINE_SQL = f"""WITH {_MESSAGES_SQL}
SELECT topic, part_id, log_offset, ts, msg_value FROM classified
WHERE msg_value IS NOT NULL AND NOT valid"""

EVENT_TIME_TEXT_SQL = f"""{EVENTS_CTE}
SELECT topic, part_id, log_offset, strftime(date_birth, '%Y-%m-%d') AS date_birth_text,
       regexp_replace(strftime(last_access_time, '%Y-%m-%dT%H:%M:%S.%f'), '\\.000000$', '')
           AS last_access_time_text,
       regexp_replace(strftime(dt_current_timestamp, '%Y-%m-%d %H:%M:%S.%f'), '\\.000000$', '')
           AS dt_current_timestamp_text
FROM events"""

_DEDUP_COLUMNS = ", ".join(c for c in EVENT_COLUMNS if c not in ("topic", "uuid"))

EVENT_DEDUP_BY_UUID_SQL = f"""{EVENTS_CTE}
SELECT topic, uuid, {_DEDUP_COLUMNS}, copies
FROM (SELECT *, row_number() OVER (PARTITION BY topic, uuid ORDER BY ts, part_id, log_offset) AS rn,
             CAST(count(*) OVER (PARTITION BY topic, uuid) AS BIGINT) AS copies
      FROM events WHERE uuid IS NOT NULL) t
WHERE rn = 1"""

EVENT_USER_ACTIVITY_SQL = f"""{EVENTS_CTE},
first_copy AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY topic, uuid
                                        ORDER BY ts, part_id, log_offset) AS rn
                              FROM events WHERE uuid IS NOT NULL) t WHERE rn = 1)
SELECT user_id, CAST(count(*) AS BIGINT) AS events, min(ts) AS first_ts, max(ts) AS last_ts,
       CAST(count(DISTINCT country) AS BIGINT) AS countries
FROM first_copy WHERE topic = 'user-events' AND user_id IS NOT NULL GROUP BY user_id"""

EVENT_FIELD_NULLS_SQL = f"""{EVENTS_CTE}
SELECT topic, field, CAST(events AS BIGINT) AS events, CAST(null_values AS BIGINT) AS null_values,
       null_values / events AS null_share
FROM (SELECT topic, count(*) AS events,
             {", ".join(f"count(*) - count({f}) AS {f}" for f in EVENT_FIELDS)}
      FROM events GROUP BY topic) t
UNPIVOT (null_values FOR field IN ({", ".join(EVENT_FIELDS)}))"""

LATEST_PER_KEY_SQL = """
SELECT topic, part_id, decode(msg_key) AS msg_key, log_offset, ts, msg_value
FROM (SELECT *, row_number() OVER (PARTITION BY topic, part_id, msg_key
                                   ORDER BY log_offset DESC) AS rn
      FROM topic_log WHERE topic = 'user-events-compacted' AND msg_key IS NOT NULL) t
WHERE rn = 1 AND msg_value IS NOT NULL"""

TOPIC_PROFILE_SQL = f"""WITH {_MESSAGES_SQL}
SELECT topic, part_id, CAST(count(*) AS BIGINT) AS messages,
       CAST(count(msg_key) AS BIGINT) AS keyed,
       CAST(count(*) - count(msg_value) AS BIGINT) AS deletes,
       CAST(count(*) FILTER (WHERE valid) AS BIGINT) AS valid,
       CAST(count(*) FILTER (WHERE msg_value IS NOT NULL AND NOT valid) AS BIGINT) AS invalid,
       CAST(coalesce(sum(octet_length(msg_value)), 0) AS BIGINT) AS value_bytes,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM classified GROUP BY topic, part_id"""

PARTITION_OFFSET_AUDIT_SQL = """
SELECT topic, part_id, min(log_offset) AS first_offset, max(log_offset) AS last_offset,
       CAST(count(DISTINCT log_offset) AS BIGINT) AS messages,
       CAST(max(log_offset) - min(log_offset) + 1 - count(DISTINCT log_offset) AS BIGINT)
           AS missing_offsets,
       CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) - count(DISTINCT log_offset) AS BIGINT) AS copied_rows
FROM topic_log GROUP BY topic, part_id"""

EVENT_LATENESS_PROFILE_SQL = """
WITH m AS (SELECT DISTINCT topic, part_id, log_offset, ts FROM topic_log),
s AS (SELECT *, max(ts) OVER (PARTITION BY topic, part_id ORDER BY log_offset
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
      FROM m)
SELECT topic, part_id, CAST(count(*) AS BIGINT) AS messages,
       CAST(count(*) FILTER (WHERE before > ts) AS BIGINT) AS regressions,
       coalesce(max(CASE WHEN before > ts THEN (epoch_us(before) - epoch_us(ts)) / 1e6 END), 0.0)
           AS max_regression_seconds
FROM s GROUP BY topic, part_id"""

COMPACTION_SUMMARY_SQL = f"""
WITH k AS (SELECT DISTINCT topic, part_id, log_offset, msg_key, msg_value FROM topic_log
           WHERE topic = 'user-events-compacted' AND msg_key IS NOT NULL),
live AS (SELECT topic, part_id, count(*) AS live_keys FROM ({LATEST_PER_KEY_SQL}) l
         GROUP BY topic, part_id)
SELECT k.topic, k.part_id, CAST(count(*) AS BIGINT) AS messages,
       CAST(count(DISTINCT msg_key) AS BIGINT) AS keys,
       CAST(coalesce(any_value(live.live_keys), 0) AS BIGINT) AS live_keys,
       CAST(count(DISTINCT msg_key) - coalesce(any_value(live.live_keys), 0) AS BIGINT)
           AS deleted_keys,
       CAST(count(*) - count(msg_value) AS BIGINT) AS delete_markers
FROM k LEFT JOIN live ON k.topic = live.topic AND k.part_id = live.part_id
GROUP BY k.topic, k.part_id"""
