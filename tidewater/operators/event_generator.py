"""Synthetic user events for load tests of the topic jobs.

Rows are built on the executors from ``spark.range``: every field is a pure function of
(seed, row id, field name) through ``xxhash64``, so a run is repeatable and any number of rows
can be made without the driver holding them.  The word lists are invented.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.events import EVENT_FIELDS

# Invented values for the text fields.
FIRST_NAMES = ("Ana", "Bruno", "Chidi", "Dana", "Emil", "Farah", "Goran", "Hana", "Ivo", "Jun",
               "Kaia", "Luis", "Mira", "Nils", "Oona", "Pavel", "Rui", "Sena", "Tomás", "Zoë")
LAST_NAMES = ("Alder", "Brook", "Castell", "Dunmore", "Ellery", "Fenwick", "Garrow", "Holt",
              "Ingram", "Jessop", "Kerr", "Lowell", "Marsh", "Norcott", "Orme", "Pryor")
CITIES = ("Ashford", "Brightwater", "Coldmoor", "Deepdale", "Eastwick", "Fairhaven",
          "Greywell", "Highmoor", "Ironbridge", "Kingsmere")
COUNTRIES = ("Arvenia", "Brelland", "Costa Lumen", "Dravia", "Estmark", "Fjordia")
JOBS = ("Actuary", "Baker", "Cartographer", "Dentist", "Engineer", "Florist", "Geologist",
        "Herbalist", "Locksmith", "Pilot")
TIME_ZONES = ("UTC", "Europe/Lisbon", "America/Denver", "Asia/Tokyo", "Africa/Nairobi",
              "Australia/Perth", "Pacific/Auckland", "America/Sao_Paulo")


def _hash(seed: int, field: str) -> Column:
    return F.xxhash64(F.lit(seed), F.col("id"), F.lit(field))


def _pick(seed: int, field: str, values: tuple[str, ...]) -> Column:
    idx = F.pmod(_hash(seed, field), F.lit(len(values))).cast("int") + 1
    return F.element_at(F.array(*[F.lit(v) for v in values]), idx)


def _uuid4(seed: int) -> Column:
    h = F.md5(F.concat_ws(":", F.lit(seed), F.col("id").cast("string"), F.lit("uuid")))
    variant = F.substring(F.lit("89ab"), 1 + F.pmod(_hash(seed, "variant"), F.lit(4)).cast("int"),
                          1)
    return F.concat(F.substring(h, 1, 8), F.lit("-"), F.substring(h, 9, 4), F.lit("-4"),
                    F.substring(h, 14, 3), F.lit("-"), variant, F.substring(h, 18, 3),
                    F.lit("-"), F.substring(h, 21, 12))


def user_events(spark: SparkSession, n: int, seed: int = 0, max_user_id: int = 1000,
                produced_at: dt.datetime | None = None) -> DataFrame:
    """``n`` typed thirteen-field events with user_id in 0..max_user_id inclusive."""
    produced = (F.lit(produced_at).cast("timestamp_ntz") if produced_at is not None
                else F.localtimestamp())
    birth = F.date_add(F.lit(dt.date(1930, 1, 1)),
                       F.pmod(_hash(seed, "birth"), F.lit(365 * 75)).cast("int"))
    access = F.timestamp_seconds(
        F.lit(1_672_531_200) + F.pmod(_hash(seed, "access"), F.lit(365 * 86_400))
    ).cast("timestamp_ntz")
    phone = F.concat(F.lit("+00 "), F.lpad(F.pmod(_hash(seed, "phone"),
                                                  F.lit(10_000_000_000)).cast("string"), 10, "0"))
    rows = spark.range(n).select(
        F.pmod(_hash(seed, "user"), F.lit(max_user_id + 1)).cast("int").alias("user_id"),
        _uuid4(seed).alias("uuid"),
        _pick(seed, "first", FIRST_NAMES).alias("first_name"),
        _pick(seed, "last", LAST_NAMES).alias("last_name"),
        birth.alias("date_birth"),
        _pick(seed, "city", CITIES).alias("city"),
        _pick(seed, "country", COUNTRIES).alias("country"),
        F.concat(_pick(seed, "company", LAST_NAMES), F.lit(" Ltd")).alias("company_name"),
        _pick(seed, "job", JOBS).alias("job"),
        phone.alias("phone_number"),
        access.alias("last_access_time"),
        _pick(seed, "zone", TIME_ZONES).alias("time_zone"),
        produced.alias("dt_current_timestamp"))
    return rows.select(*EVENT_FIELDS)
