"""The user-event codec: topic messages <-> typed thirteen-field events.

A message value is valid when it is non-null, valid UTF-8 and a JSON object.  One ``from_json`` both
proves that and reads the fields by name (partial results: one bad field does not null the others):

* ``user_id`` must be a JSON integer that fits an int, else NULL;
* text fields are taken as decoded, escapes resolved, no trimming;
* ``date_birth`` is ``yyyy-MM-dd``; ``last_access_time`` and ``dt_current_timestamp`` are local
  date-times (space or ``T``, optional fraction), parsed to ``timestamp_ntz``.

Everything is a built-in expression, so decoding stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.timetext import (format_date, format_local_datetime, parse_date,
                                          parse_local_datetime)

# The thirteen event fields, in message order.
EVENT_FIELDS = ("user_id", "uuid", "first_name", "last_name", "date_birth", "city", "country",
                "company_name", "job", "phone_number", "last_access_time", "time_zone",
                "dt_current_timestamp")

TEXT_FIELDS = ("uuid", "first_name", "last_name", "city", "country", "company_name", "job",
               "phone_number", "time_zone")

# Wire schema: how fields are read out of the JSON text.
EVENT_WIRE_SCHEMA = T.StructType(
    [T.StructField("user_id", T.IntegerType(), True)]
    + [T.StructField(f, T.StringType(), True) for f in EVENT_FIELDS if f != "user_id"])

# Typed schema of a decoded event.
EVENT_SCHEMA = T.StructType([
    T.StructField("user_id", T.IntegerType(), True),
    *[T.StructField(f, T.StringType(), True) for f in ("uuid", "first_name", "last_name")],
    T.StructField("date_birth", T.DateType(), True),
    *[T.StructField(f, T.StringType(), True)
      for f in ("city", "country", "company_name", "job", "phone_number")],
    T.StructField("last_access_time", T.TimestampNTZType(), True),
    T.StructField("time_zone", T.StringType(), True),
    T.StructField("dt_current_timestamp", T.TimestampNTZType(), True),
])

MESSAGE_KEY = ("topic", "part_id", "log_offset")


def value_text(value: Column | str = "msg_value") -> Column:
    """The message bytes as a string (no validation)."""
    value = F.col(value) if isinstance(value, str) else value
    return value.cast("string")


def parse_framed(text: Column) -> Column:
    """The text read as the first of two array elements, of which the second names its hash.

    ``from_json`` reads one value and ignores what follows; here the hash is only found if the first
    element ended where the text does.
    """
    schema = T.ArrayType(T.StructType([*EVENT_WIRE_SCHEMA, T.StructField("end", T.LongType())]))
    framed = F.concat(F.lit("["), text, F.lit(',{"end":'), F.xxhash64(text).cast("string"),
                      F.lit("}]"))
    return F.from_json(framed, schema, {"allowSingleQuotes": "false",
                                        "allowNonNumericNumbers": "false"})


def event_of(parsed: Column, text: Column) -> Column:
    """The message's fields as read, or null unless the text is valid UTF-8 and one JSON object.

    If an object names a field twice, the last value counts.
    """
    return F.when(F.is_valid_utf8(text) & (F.size(parsed) == 2)
                  & (F.get(parsed, F.lit(1))["end"] == F.xxhash64(text)), parsed[0])


def typed_event_columns(event: str = "event") -> list[Column]:
    """Columns of the thirteen typed fields of a parsed event."""
    out = []
    for field in EVENT_FIELDS:
        raw = F.col(event).getField(field)
        if field == "date_birth":
            raw = parse_date(raw)
        elif field in ("last_access_time", "dt_current_timestamp"):
            raw = parse_local_datetime(raw)
        out.append(raw.alias(field))
    return out


def wire_event_struct(df: DataFrame) -> Column:
    """The thirteen fields in wire form: dates and times as text, in message order."""
    cols = []
    for field in EVENT_FIELDS:
        c = F.col(field)
        if field == "date_birth":
            c = format_date(c)
        elif field == "last_access_time":
            c = format_local_datetime(c, "T")
        elif field == "dt_current_timestamp":
            c = format_local_datetime(c, " ")
        cols.append(c.alias(field))
    return F.struct(*cols)


def encode_event_value(df: DataFrame) -> Column:
    """UTF-8 JSON of the thirteen fields with nulls kept, as binary."""
    return F.to_json(wire_event_struct(df), {"ignoreNullFields": "false"}).cast("binary")
