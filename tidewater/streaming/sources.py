"""Stream sources: a table folder, or one Parquet file inside a folder, read as a file stream."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.sources.tables import ENVELOPE_SCHEMA, TABLE_SCHEMAS, table_path


def _is_file(spark: SparkSession, path: str) -> bool:
    """Whether a path is a single file, in any store that the session can read."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    store = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return store.exists(hpath) and store.getFileStatus(hpath).isFile()


def file_stream(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream of ``path``: a folder whose new files arrive over time, or a single file."""
    reader = spark.readStream.format(fmt).schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_file(spark, path):
        folder, name = os.path.split(path)
        return reader.option("pathGlobFilter", name).load(folder)
    return reader.load(path)


def topic_stream(spark: SparkSession, path: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Messages of a topic copy as a stream of envelope rows."""
    return file_stream(spark, path, ENVELOPE_SCHEMA, "parquet", max_files_per_trigger)


def table_stream(spark: SparkSession, tables_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A raw table read as a stream with its declared schema."""
    return file_stream(spark, table_path(tables_dir, name), TABLE_SCHEMAS[name], "parquet",
                       max_files_per_trigger)


# Spark's Kafka source columns and the envelope columns they map to.
KAFKA_TO_ENVELOPE = {"topic": "topic", "partition": "part_id", "offset": "log_offset",
                     "key": "msg_key", "value": "msg_value", "timestamp": "ts"}


def envelope_from_kafka(df: DataFrame) -> DataFrame:
    """Rename the columns of ``spark.readStream.format("kafka")`` to the message envelope."""
    return df.select(*[F.col(k).alias(v) for k, v in KAFKA_TO_ENVELOPE.items()])


def kafka_from_envelope(df: DataFrame) -> DataFrame:
    """Columns a Kafka sink takes (topic, partition, key, value) from envelope rows."""
    return df.select(F.col("topic"), F.col("part_id").alias("partition"),
                     F.col("msg_key").alias("key"), F.col("msg_value").alias("value"))
