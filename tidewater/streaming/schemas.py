"""Schemas of the tables the streaming jobs append to (used to read them back)."""

from __future__ import annotations

from pyspark.sql import types as T

from tidewater.functions.events import EVENT_SCHEMA

_S, _L, _D, _I = T.StringType(), T.LongType(), T.DoubleType(), T.IntegerType()

DEDUP_SCHEMA = T.StructType(
    [T.StructField("topic", _S), T.StructField("uuid", _S), T.StructField("part_id", _I),
     T.StructField("log_offset", _L), T.StructField("ts", T.TimestampType())]
    + [f for f in EVENT_SCHEMA.fields if f.name != "uuid"])

WIDE_REVIEW_SCHEMA = T.StructType([T.StructField(n, t) for n, t in (
    ("user_id", _S), ("user", _S), ("user_avg_stars", _D), ("user_useful", _L),
    ("user_review_count", _L), ("yelping_since", _S), ("business_id", _S), ("business", _S),
    ("city", _S), ("state", _S), ("business_stars", _D), ("business_review_count", _L),
    ("review_useful", _L), ("review_stars", _D), ("date", _S))])

LANDING_PAIRS_SCHEMA = T.StructType([T.StructField(n, t) for n, t in (
    ("user_id", _L), ("plan", _S), ("price", T.DecimalType(4, 2)), ("importance", _S),
    ("status", _S), ("model", _S), ("subscription_time", T.TimestampType()),
    ("device_time", T.TimestampType()), ("event_time", T.TimestampType()))])
