"""Dates and times as text, and time arithmetic that does not depend on the session time zone.

Event and review times are zone-less local date-times written as ``yyyy-MM-dd HH:mm:ss`` with a
space or ``T`` separator and an optional fraction of up to six digits.  They parse to
``timestamp_ntz``; anything else parses to NULL.  UTC calendar dates and hours of instants are
computed from epoch microseconds, so they are the same whatever ``spark.sql.session.timeZone`` is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LOCAL_DATETIME_PATTERN = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?$"
DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}$"
# Landing file names: NAME_Y_M_D_h_m_s-SUFFIX.json, fields without zero padding, time in UTC.
LANDING_FILE_PATTERN = r"_(\d{1,4})_(\d{1,2})_(\d{1,2})_(\d{1,2})_(\d{1,2})_(\d{1,2})-[^_/]*\.json$"

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_local_datetime(text: Column | str) -> Column:
    """Text ``yyyy-MM-dd[ T]HH:mm:ss[.f{1,6}]`` to timestamp_ntz; NULL when it does not parse."""
    text = _col(text)
    return F.when(text.rlike(LOCAL_DATETIME_PATTERN), text.try_cast("timestamp_ntz"))


def parse_date(text: Column | str) -> Column:
    """Text ``yyyy-MM-dd`` to date; NULL when it does not parse."""
    text = _col(text)
    return F.when(text.rlike(DATE_PATTERN), text.try_cast("date"))


def format_local_datetime(value: Column | str, separator: str = " ") -> Column:
    """timestamp_ntz to text, with six fraction digits only when the microseconds are non-zero."""
    value = _col(value)
    sep = "'T'" if separator == "T" else separator
    full = F.date_format(value, f"yyyy-MM-dd{sep}HH:mm:ss.SSSSSS")
    return F.regexp_replace(full, r"\.000000$", "")


def format_date(value: Column | str) -> Column:
    return F.date_format(_col(value), "yyyy-MM-dd")


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of an instant (TimestampType)."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(micros / _MICROS_PER_DAY).cast("int"))


def utc_hour_start(ts: Column | str) -> Column:
    """The instant truncated to the start of its UTC hour."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(F.floor(micros / _MICROS_PER_HOUR) * _MICROS_PER_HOUR)


def epoch_millis_to_timestamp(ms: Column | str) -> Column:
    return F.timestamp_millis(_col(ms))


def whole_seconds_between(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from ``start`` to ``end``, rounded down."""
    diff = F.unix_micros(_col(end)) - F.unix_micros(_col(start))
    return F.floor(diff / 1_000_000).cast("bigint")


def landed_at(source_file: Column | str) -> Column:
    """UTC landing time written in a landing file name; NULL when the name does not match."""
    name = _col(source_file)
    part = [F.regexp_extract(name, LANDING_FILE_PATTERN, i) for i in range(1, 7)]
    ints = [F.when(p != "", p.cast("int")) for p in part]
    return F.try_make_timestamp(ints[0], ints[1], ints[2], ints[3], ints[4], ints[5],
                                F.lit("UTC"))
