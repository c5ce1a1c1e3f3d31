import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.helpers import device_rows, subscription_rows
from tidewater.functions.events import EVENT_FIELDS, EVENT_SCHEMA, encode_event_value
from tidewater.operators import subscriptions as subs
from tidewater.operators import topics
from tidewater.sources.tables import ENVELOPE_SCHEMA

TEXT = st.one_of(st.none(), st.text(st.characters(blacklist_categories=("Cs",)), max_size=12))
STAMP = st.one_of(st.none(), st.datetimes(min_value=dt.datetime(1900, 1, 1),
                                          max_value=dt.datetime(2100, 1, 1)))
EVENT = st.fixed_dictionaries({
    "user_id": st.one_of(st.none(), st.integers(-2**31, 2**31 - 1)),
    "uuid": TEXT, "first_name": TEXT, "last_name": TEXT,
    "date_birth": st.one_of(st.none(), st.dates(min_value=dt.date(1000, 1, 1))),
    "city": TEXT, "country": TEXT, "company_name": TEXT, "job": TEXT, "phone_number": TEXT,
    "last_access_time": STAMP, "time_zone": TEXT, "dt_current_timestamp": STAMP})


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(EVENT, min_size=1, max_size=15))
def test_decode_inverts_encode(spark, events):
    rows = [tuple(e[f] for f in EVENT_FIELDS) for e in events]
    typed = spark.createDataFrame(rows, EVENT_SCHEMA)
    messages = typed.select(F.lit("t").alias("topic"), F.lit(0).alias("part_id"),
                            F.monotonically_increasing_id().alias("log_offset"),
                            F.lit(None).cast("binary").alias("msg_key"),
                            encode_event_value(typed).alias("msg_value"),
                            F.current_timestamp().alias("ts")).to(ENVELOPE_SCHEMA)
    back = topics.event_decode(messages).select(*EVENT_FIELDS).collect()
    assert sorted(map(tuple, back), key=repr) == sorted(rows, key=repr)


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(st.sampled_from([1, 2, 3, None]), st.sampled_from("ABC"),
                          st.integers(0, 2)), max_size=25),
       st.lists(st.tuples(st.sampled_from([1, 2, 4, None]),
                          st.sampled_from(["Gold", "Basic", "gold", None]),
                          st.integers(0, 2)), max_size=25))
def test_gold_size_is_the_sum_of_per_user_products(spark, devices, subscriptions):
    dev = device_rows(spark, [{"user_id": u, "model": m, "dt_current_timestamp": t}
                              for u, m, t in devices])
    sub = subscription_rows(spark, [{"user_id": u, "plan": p, "dt_current_timestamp": t}
                                    for u, p, t in subscriptions])
    d = {}
    for u, m, t in set(devices):
        if u is not None:
            d[u] = d.get(u, 0) + 1
    s = {}
    for u, p, t in set(subscriptions):
        if u is not None:
            s[u] = s.get(u, 0) + 1
    expected = sum(n * d.get(u, 0) for u, n in s.items())
    assert subs.enrich(sub, dev).count() == expected
    tiers = subs.plan_tier_revenue(sub, dev).collect()
    assert sum(r.gold_rows for r in tiers) == expected


def test_small_distinct_counts_are_exact(spark):
    from tidewater.operators.review_sketches import approx_distinct_reviewers_per_business
    reviews = spark.range(99 * 60_000).selectExpr(
        "cast(id div 99 as string) as business_id", "cast(id as string) as user_id")
    got = approx_distinct_reviewers_per_business(reviews)
    assert got.where("reviewers_estimate <> 99").count() == 0 and got.count() == 60_000
