"""Declared schemas of the raw tables and a reader that applies them.

Reading with a declared schema skips inference and fixes column types, so a job sees the same
types whatever files are present.  Each table lives at ``{tables_dir}/{name}.parquet`` (a file or
a folder of files).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _L, _I, _D = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType()
_TS, _B = T.TimestampType(), T.BinaryType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


TABLE_SCHEMAS: dict[str, T.StructType] = {
    "device": _schema(("id", _L), ("uid", _S), ("build_number", _L), ("dt_current_timestamp", _L),
                      ("manufacturer", _S), ("model", _S), ("platform", _S),
                      ("serial_number", _S), ("user_id", _L), ("version", _L),
                      ("source_file", _S)),
    "subscription": _schema(("id", _L), ("uid", _S), ("dt_current_timestamp", _L),
                            ("payment_method", _S), ("payment_term", _S), ("plan", _S),
                            ("status", _S), ("subscription_term", _S), ("user_id", _L),
                            ("source_file", _S)),
    "business": _schema(("business_id", _S), ("name", _S), ("address", _S), ("city", _S),
                        ("state", _S), ("postal_code", _S), ("latitude", _D),
                        ("longitude", _D), ("stars", _D), ("review_count", _L),
                        ("is_open", _L), ("categories", _S)),
    "reviewer": _schema(("user_id", _S), ("name", _S), ("review_count", _L),
                        ("yelping_since", _S), ("useful", _L), ("funny", _L), ("cool", _L),
                        ("fans", _L), ("average_stars", _D)),
    "review": _schema(("review_id", _S), ("user_id", _S), ("business_id", _S), ("stars", _D),
                      ("useful", _L), ("funny", _L), ("cool", _L), ("text", _S),
                      ("date", _S)),
    "topic_log": _schema(("topic", _S), ("part_id", _I), ("log_offset", _L), ("msg_key", _B),
                         ("msg_value", _B), ("ts", _TS)),
    "consumer_offsets": _schema(("group_id", _S), ("topic", _S), ("part_id", _I),
                                ("committed_offset", _L), ("committed_at", _TS)),
    "send_attempts": _schema(("send_id", _L), ("topic", _S), ("event_uuid", _S),
                             ("queued_at", _TS), ("payload_bytes", _I)),
    "meta_dbs": _schema(("db_id", _L), ("name", _S), ("db_location_uri", _S),
                        ("owner_name", _S)),
    "meta_tbls": _schema(("tbl_id", _L), ("db_id", _L), ("sd_id", _L), ("tbl_name", _S),
                         ("tbl_type", _S), ("create_time", _I)),
    "meta_sds": _schema(("sd_id", _L), ("cd_id", _L), ("location", _S), ("input_format", _S)),
    "meta_columns": _schema(("cd_id", _L), ("column_name", _S), ("type_name", _S),
                            ("integer_idx", _I), ("comment", _S)),
}

# Landing files of an hourly schedule, laid out like the tables they feed.
TABLE_SCHEMAS |= {f"{name}_hourly": TABLE_SCHEMAS[name] for name in ("device", "subscription")}

# The message envelope of a topic copy: one row per message.
ENVELOPE_SCHEMA = TABLE_SCHEMAS["topic_log"]


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(tables_dir, name))
