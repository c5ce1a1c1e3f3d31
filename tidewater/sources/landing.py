"""Landing files: raw JSON objects as delivered by the producers.

A landing file holds JSON objects, either as JSON lines or as one array (one row per element).
Integer columns are read as long because ids use 64 bits.  ``source_file`` is taken from the
file's own name, so loads can be audited per file.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.sources.tables import TABLE_SCHEMAS

log = logging.getLogger(__name__)


def _without(schema: T.StructType, name: str) -> T.StructType:
    return T.StructType([f for f in schema.fields if f.name != name])


# Declared columns of the landing objects (the raw tables without their file name).
LANDING_SCHEMAS: dict[str, T.StructType] = {
    "device": _without(TABLE_SCHEMAS["device"], "source_file"),
    "subscription": _without(TABLE_SCHEMAS["subscription"], "source_file"),
}


def json_scan(spark: SparkSession, path: str, schema: T.StructType | None = None,
              mode: str = "FAILFAST", multi_line: bool = False) -> DataFrame:
    """Read JSON files (a file, folder or glob; any URI scheme) into rows.

    With ``schema`` no inference pass runs.  ``FAILFAST`` stops on a corrupt record rather than
    silently turning a truncated array into nulls.
    """
    reader = spark.read.option("mode", mode).option("multiLine", str(multi_line).lower())
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def json_glob_scan(spark: SparkSession, patterns: Mapping[str, str]) -> dict[str, DataFrame]:
    """Tables read from JSON files, ``{table: file pattern}``; logs the row count of each.

    A file holds an object a line, or an array of objects on one line.
    """
    sets = {name: json_scan(spark, pattern, TABLE_SCHEMAS[name])
            for name, pattern in patterns.items()}
    for name, rows in sets.items():
        log.info("%s: %d rows in %s", name, rows.count(), patterns[name])
    return sets


def landing_scan(spark: SparkSession, path: str, table: str, mode: str = "FAILFAST",
                 multi_line: bool = False) -> DataFrame:
    """Landing rows of ``device`` or ``subscription`` with their declared types and file name.

    ``source_file`` is the landing file's name, or the value of a ``source_file=`` folder when
    landing files are laid out one folder per original file.
    """
    df = json_scan(spark, path, LANDING_SCHEMAS[table], mode, multi_line)
    if "source_file" in df.columns:
        name = F.coalesce(F.col("source_file").cast("string"), F.col("_metadata.file_name"))
    else:
        name = F.col("_metadata.file_name")
    return df.withColumn("source_file", name)
