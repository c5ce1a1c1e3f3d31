import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.helpers import plan_text
from tidewater.functions.events import EVENT_FIELDS
from tidewater.functions.timetext import parse_local_datetime
from tidewater.operators import consumers, topics
from tidewater.plans import event_publish
from tidewater.sources.tables import ENVELOPE_SCHEMA

TS = dt.datetime(2024, 1, 1, 12, 0, 0)


def _topic(spark, rows):
    """rows: (topic, part_id, log_offset, key bytes|None, value bytes|None); made up for tests."""
    return spark.createDataFrame(
        [(t, p, o, k, v, TS + dt.timedelta(seconds=o)) for t, p, o, k, v in rows],
        ENVELOPE_SCHEMA)


def _event(**fields):
    base = {"user_id": 1, "uuid": "u-1", "first_name": "Ana", "last_name": "Lee",
            "date_birth": "1990-02-03", "city": "Town", "country": "Land",
            "company_name": "Co", "job": "Baker", "phone_number": "+00 1",
            "last_access_time": "2023-05-31T07:14:12", "time_zone": "UTC",
            "dt_current_timestamp": "2024-05-02 20:40:10.652698"}
    base.update(fields)
    import json
    return json.dumps(base).encode("utf-8")


def test_decode_types_fields_and_quarantines_bad_values(spark):
    rows = [
        ("user-events", 0, 0, None, _event()),
        ("user-events", 0, 0, None, _event()),                       # exact copy
        ("user-events", 0, 1, None, _event(user_id="5", uuid="u-2")),
        ("user-events", 0, 2, None, _event(user_id=5.5, date_birth="1990-2-3", uuid="u-3")),
        ("user-events", 0, 3, None, b'{"user_id": 4, "uu'),          # truncated
        ("user-events", 0, 4, None, b"[1, 2]"),                      # not an object
        ("user-events", 0, 5, None, b"\xff\xfe{}"),                  # not UTF-8
        ("user-events", 0, 6, None, None),                           # delete marker
        ("user-events", 0, 7, None, _event(dt_current_timestamp="2024-05-02T20:40:10",
                                           uuid="u-4", extra_field=1)),
        ("user-events", 0, 8, None, _event(uuid="u-5") + b" junk"),   # text after the object
        ("user-events", 0, 10, None, b" " + _event(uuid="u-6") + b"\n"),
    ]
    log = _topic(spark, rows)
    events = {r.log_offset: r for r in topics.event_decode(log).collect()}
    assert sorted(events) == [0, 1, 2, 7, 10]
    assert events[0].user_id == 1 and events[0].date_birth == dt.date(1990, 2, 3)
    assert events[0].dt_current_timestamp == dt.datetime(2024, 5, 2, 20, 40, 10, 652698)
    assert events[1].user_id is None and events[1].uuid == "u-2"
    assert events[2].user_id is None and events[2].date_birth is None
    assert events[7].dt_current_timestamp == dt.datetime(2024, 5, 2, 20, 40, 10)
    bad = sorted(r.log_offset for r in topics.event_quarantine(log).collect())
    assert bad == [3, 4, 5, 8]


def test_wire_text_parses_back_to_the_same_values(spark):
    rows = [("user-events", 0, i, None, _event(uuid=f"u{i}", dt_current_timestamp=t,
                                               first_name="Zoë 李"))
            for i, t in enumerate(["2024-05-02 20:40:10", "2024-05-02 20:40:10.000001",
                                   "2024-05-02 20:40:10.5"])]
    rows.append(("user-events", 0, 9, None, _event(uuid="u9", last_access_time=None)))
    events = topics.event_decode(_topic(spark, rows))
    text = topics.event_time_text(events).join(events, ["topic", "part_id", "log_offset"])
    for r in text.select("*", parse_local_datetime("dt_current_timestamp_text").alias("back"),
                         parse_local_datetime("last_access_time_text").alias("back2")).collect():
        assert r.back == r.dt_current_timestamp and r.back2 == r.last_access_time
        assert r.dt_current_timestamp_text.endswith("10") or "." in r.dt_current_timestamp_text
    assert "2024-05-02 20:40:10.500000" in {r.dt_current_timestamp_text for r in text.collect()}


def test_publish_round_trip_keeps_every_event(spark, scratch):
    rows = [("user-events", p, o, None, _event(user_id=o % 3, uuid=f"u{p}-{o}",
                                               first_name=None if o == 2 else "Ünal"))
            for p in range(2) for o in range(5)]
    events = topics.event_decode(_topic(spark, rows))
    back = event_publish.publish_and_read_back(events, scratch, "copy", 3, keyed=True)
    got = back.collect()
    assert len(got) == 10
    fields = list(EVENT_FIELDS)
    assert sorted(tuple(r[f] for f in fields) for r in got) == \
        sorted(tuple(r[f] for f in fields) for r in events.collect())
    parts_per_user = {}
    for r in got:
        parts_per_user.setdefault(r.user_id, set()).add(r.part_id)
        assert r.msg_key == str(r.user_id)
    assert all(len(p) == 1 for p in parts_per_user.values())
    for part in {r.part_id for r in got}:
        offsets = sorted(r.log_offset for r in got if r.part_id == part)
        assert offsets == list(range(len(offsets)))


def test_latest_per_key_drops_deleted_keys(spark):
    rows = [("c", 0, 0, b"1", b"{}"), ("c", 0, 1, b"1", None), ("c", 0, 2, b"2", b"old"),
            ("c", 0, 3, b"2", b"new"), ("c", 1, 0, b"1", b"other"), ("c", 1, 1, None, b"x")]
    view = topics.latest_per_key(_topic(spark, rows), "c").collect()
    assert sorted((r.part_id, r.msg_key, r.msg_value) for r in view) == [
        (0, "2", b"new"), (1, "1", b"other")]


def test_delivery_and_lag_edge_cases(spark):
    log = _topic(spark, [("user-events", 0, 0, None, _event(uuid="sent")),
                         ("user-events", 1, 0, None, _event(uuid="other"))])
    events = topics.event_decode(log)
    sends = spark.createDataFrame([(1, "user-events", "sent", TS, 10),
                                   (2, "user-events", "lost", TS, 10)],
                                  "send_id long, topic string, event_uuid string, "
                                  "queued_at timestamp, payload_bytes int")
    report = {r.send_id: r for r in consumers.delivery_report(sends, events).collect()}
    assert report[1].status == "delivered" and report[1].part_id == 0
    assert report[2].status == "failed" and report[2].log_offset is None
    commits = spark.createDataFrame([("g", "user-events", 0, 1, TS)],
                                    "group_id string, topic string, part_id int, "
                                    "committed_offset long, committed_at timestamp")
    lag = {r.part_id: r for r in consumers.consumer_lag(commits, log).collect()}
    assert lag[0].lag == 0 and lag[1].committed_position is None and lag[1].log_end == 1


def test_generated_events_are_repeatable_and_round_trip(spark, scratch):
    import re

    from tidewater.operators.event_generator import user_events
    at = dt.datetime(2024, 2, 3, 4, 5, 6, 700000)
    a = user_events(spark, 300, seed=5, max_user_id=100, produced_at=at)
    b = user_events(spark, 300, seed=5, max_user_id=100, produced_at=at)
    rows = a.collect()
    assert rows == b.collect() and len(rows) == 300
    assert all(0 <= r.user_id <= 100 for r in rows)
    pattern = re.compile(r"^[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}$")
    assert all(pattern.match(r.uuid) for r in rows) and len({r.uuid for r in rows}) == 300
    staged = a.select(F.lit("user-events").alias("topic"), F.lit(0).alias("part_id"),
                      F.monotonically_increasing_id().alias("log_offset"), F.lit(TS).alias("ts"),
                      *a.columns)
    back = event_publish.publish_and_read_back(staged, scratch, "generated", 2, keyed=True)
    fields = list(EVENT_FIELDS)
    assert sorted(tuple(r[f] for f in fields) for r in back.collect()) == \
        sorted(tuple(r[f] for f in fields) for r in rows)


def test_round_trip_through_a_topic_copy_and_a_stream(spark, data_dir):
    import os

    from tidewater import jobs
    tables = os.path.join(data_dir, "sf0.001")
    back = jobs.event_round_trip(spark, tables, partitions=3).collect()
    sent = jobs.event_decode(spark, tables).where(F.col("topic") == "user-events").collect()
    fields = list(EVENT_FIELDS)
    assert sorted((tuple(r[f] for f in fields) for r in back), key=repr) == \
        sorted((tuple(r[f] for f in fields) for r in sent), key=repr)
    assert {r.part_id for r in back} <= {0, 1, 2}


@pytest.mark.parametrize("text, valid", [
    ('{"uuid": "a"}', True), ('{"uuid": "a\\n\\u00e9\\"}"} \n', True), ("{}", True),
    ('{"uuid": "a"} {"uuid": "b"}', False), ('{"uuid": "a"} junk}', False),
    ("{'uuid': 'a'}", False), ('{"uuid": "a\nb"}', False), ('{"uuid": 1, "uuid": 2}', True),
    ('{"uuid": "a"}, {"uuid": "b"}', False), ("[{}]", False), ("1", False), ("", False),
    ('{"a": 1}] {}', False), ('{"a": 1}, {"end": 1}', False), ('{"a": NaN}', False),
    ('{"user_id": {"a": 1, "a": 2}}', True), ('{"uuid": "a"', False), ("null", False)])
def test_only_one_strict_json_object_is_valid(spark, text, valid):
    log = _topic(spark, [("t", 0, 0, None, text.encode())])
    assert topics.event_decode(log).count() == valid
    assert topics.event_quarantine(log).count() == 1 - valid


def test_last_value_of_a_repeated_field_counts(spark):
    log = _topic(spark, [("t", 0, 0, None, b'{"user_id": "x", "uuid": "a", "uuid": "b", "user_id": 3}')])
    assert [(r.user_id, r.uuid) for r in topics.event_decode(log).collect()] == [(3, "b")]


def test_each_value_is_parsed_once(spark):
    log = _topic(spark, [("t", 0, 0, None, _event())])
    for result in (topics.event_decode(log), topics.event_quarantine(log), topics.topic_profile(log)):
        assert plan_text(result).count("from_json") == 1


def test_pseudonyms_are_keyed_hashes_and_nothing_personal_stays(spark):
    import hashlib
    import hmac
    log = _topic(spark, [("t", 0, 0, None, _event(user_id=7)), ("t", 1, 1, None, _event()),
                         ("t", 0, 2, None, _event(user_id=None, date_birth=None))])
    for secret in ("made up", "long" * 40):
        rows = topics.event_pseudonymise(topics.event_decode(log), secret).collect()
        token = lambda i: hmac.new(secret.encode(), str(i).encode(), hashlib.sha256).hexdigest()
        assert {(r.log_offset, r.user_token, r.birth_year) for r in rows} == {
            (0, token(7), 1990), (1, token(1), 1990), (2, None, None)}
    assert not {"user_id", "first_name", "last_name", "date_birth", "phone_number", "city",
                "company_name"} & set(rows[0].asDict())


def test_processing_delay_with_rewinds_and_small_slices(spark):
    """Made-up history: offsets and times of messages and commits go back now and then."""
    import random

    from tidewater.operators.processing_delay import consumer_processing_delay
    draw = random.Random(4)
    at = lambda minutes: TS + dt.timedelta(minutes=minutes)
    log = [("t", p, o, at(o * 9 + draw.randrange(-40, 40))) for p in (0, 1, 2) for o in range(120)]
    commits = [(g, "t", p, draw.randrange(130), at(draw.randrange(1300)))
               for g in "ab" for p in (0, 1) for _ in range(25)]
    messages = spark.createDataFrame(log + log[:9], "topic string, part_id int, log_offset long, "
                                                    "ts timestamp")
    history = spark.createDataFrame(commits + commits[:5], "group_id string, topic string, "
                                    "part_id int, committed_offset long, committed_at timestamp")
    want = {}
    for g in "ab":
        for _, p, o, ts in log:
            done = [c[4] for c in commits if c[0] == g and c[2] == p and c[3] > o and c[4] >= ts]
            want.setdefault((g, p, ts.date()), []).append(
                (min(done) - ts).total_seconds() if done else None)
    for per_slice in (1 << 17, 7):
        got = consumer_processing_delay(history, messages, per_slice).collect()
        assert len(got) == len(want)
        for r in got:
            every = want[r.group_id, r.part_id, r.day]
            done = [x for x in every if x is not None]
            assert (r.messages, r.processed) == (len(every), len(done))
            assert r.max_delay_seconds == (max(done) if done else None)
            assert r.mean_delay_seconds == (pytest.approx(sum(done) / len(done)) if done else None)
