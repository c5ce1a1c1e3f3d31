"""Parquet tables written from ``foreachBatch``, laid out so that a batch finds earlier copies cheaply.

``foreachBatch`` is at-least-once: after a failure a batch may run again, and a topic copy may
hold the same message twice in different files.  Tables therefore have two levels of folders:

* ``span``: a number that the writer derives from each row (a range of offsets, a day, a bucket of
  users), such that rows which concern each other lie in the same span or in neighbouring ones.
  A batch lists and opens only the spans of its own rows;
* ``batch``: the batch that wrote the rows.  A batch that runs again replaces its own folders and
  doesn't take its first attempt for earlier copies.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ADDRESS = ["topic", "part_id", "log_offset"]
OFFSETS_PER_SPAN = 1 << 20


def batch_name(checkpoint: str, batch_id: int) -> str:
    """A name for the batch of the query that keeps its position in ``checkpoint``."""
    return f"q{zlib.crc32(checkpoint.encode()):08x}-{batch_id}"


def path_exists(spark: SparkSession, path: str) -> bool:
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def ensure_table(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Create an empty table at ``path`` if nothing is there yet."""
    if not path_exists(spark, path):
        spark.createDataFrame([], schema).write.mode("append").parquet(f"{path}/span=-1/batch=none")


def read_appended(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def read_spans(spark: SparkSession, path: str, schema: T.StructType,
               spans: Iterable[int], batch: str | None = None) -> DataFrame:
    """The rows of these spans (of one batch, if named), and their ``batch``; no other folder is listed."""
    folders = [f"{path}/span={s}" + (f"/batch={batch}" if batch else "") for s in sorted(spans)]
    there = [f for f in folders if path_exists(spark, f)]
    full = T.StructType([*schema.fields, T.StructField("batch", T.StringType())])
    if not there:
        return spark.createDataFrame([], full)
    return spark.read.schema(full).option("basePath", path).parquet(*there).select(*full.names)


def write_batch(rows: DataFrame, path: str, batch: str) -> None:
    """Write rows with a ``span`` column as one batch, replacing what it wrote before."""
    (rows.withColumn("batch", F.lit(batch)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("span", "batch").parquet(path))


def spans_of(rows: DataFrame) -> set[int]:
    """The spans a batch touches: as many numbers as it has folders to write."""
    return {r.span for r in rows.select("span").distinct().collect()}


def append_new(rows: DataFrame, path: str, batch: str, span: Column | None = None,
               key: list[str] | None = None, reach: int = 0) -> None:
    """Append the rows whose key no other batch has written (rows already distinct by key).

    Copies are searched in the rows' own spans and in those up to ``reach`` away.  Without further
    arguments the key is the message address and a span holds ``OFFSETS_PER_SPAN`` offsets.
    """
    key = key or ADDRESS
    if span is None:
        span = F.floor(F.col("log_offset") / OFFSETS_PER_SPAN)
    placed = rows.withColumn("span", span.cast("long"))
    spans = spans_of(placed)
    if not spans:
        return
    near = {s + d for s in spans for d in range(-reach, reach + 1)}
    known = read_spans(rows.sparkSession, path, rows.schema, near).where(F.col("batch") != batch)
    write_batch(placed.join(known.select(*key), key, "left_anti"), path, batch)


def list_subdirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (through the Hadoop file system of the session)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(conf)
    if not fs.exists(hpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory())


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet folder was written to its end."""
    return path_exists(spark, f"{path}/_SUCCESS")


def remove_path(spark: SparkSession, path: str) -> None:
    """Delete a folder this process wrote itself."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(conf).delete(hpath, True)
