"""Publishing decoded events to a topic copy and reading the copy back.

Messages are written as the envelope of a topic copy (topic, part_id, log_offset, msg_key,
msg_value, ts).  With a message broker connector installed the same frame goes to
``write.format("kafka")``; here the copy is a Parquet table laid out by partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.events import typed_event_columns
from tidewater.operators.topics import classify_messages, publish_messages
from tidewater.sources.tables import ENVELOPE_SCHEMA


def publish(events: DataFrame, path: str, topic: str, partitions: int,
            keyed: bool = False) -> None:
    """Write events as messages of ``topic`` to the topic copy at ``path``."""
    messages = publish_messages(events, topic, partitions, keyed)
    messages.write.mode("append").partitionBy("topic", "part_id").parquet(path)


def read_topic(spark, path: str) -> DataFrame:
    return spark.read.schema(ENVELOPE_SCHEMA).parquet(path)


def publish_and_read_back(events: DataFrame, path: str, topic: str, partitions: int,
                          keyed: bool = False) -> DataFrame:
    """Publish, then return the copy as written: address, key text and decoded fields."""
    publish(events, path, topic, partitions, keyed)
    back = classify_messages(read_topic(events.sparkSession, path)
                             .where(F.col("topic") == topic))
    return back.where(F.col("valid")).select(
        "topic", "part_id", "log_offset", F.col("msg_key").cast("string").alias("msg_key"),
        *typed_event_columns())
