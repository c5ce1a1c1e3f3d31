import datetime as dt
import json
import os
import time
from collections import defaultdict

from pyspark.sql import functions as F

from tidewater.operators import topics
from tidewater.sources.tables import ENVELOPE_SCHEMA, read_table
from tidewater.streaming import enrichment, sessions, tables
from tidewater.streaming import topics as stream_topics
from tidewater.streaming.sources import file_stream

T0 = dt.datetime(2024, 1, 1, 12, 0, 0)


def _value(uuid, user_id=1):
    # A made-up user event.
    return json.dumps({"user_id": user_id, "uuid": uuid, "first_name": "Ana",
                       "dt_current_timestamp": "2024-01-01 12:00:00"}).encode()


def _land(spark, folder, rows):
    spark.createDataFrame(rows, ENVELOPE_SCHEMA).write.mode("append").parquet(folder)


def _msgs(offsets, part=0, topic="user-events", minutes=0):
    return [(topic, part, o, None, _value(f"e{part}-{o}"), T0 + dt.timedelta(minutes=minutes + o))
            for o in offsets]


def test_restart_with_the_same_checkpoint_writes_only_new_messages(spark, scratch):
    src, ck, out, q = f"{scratch}/src", f"{scratch}/ck", f"{scratch}/e", f"{scratch}/q"
    _land(spark, src, _msgs(range(5)) + _msgs([2]))
    stream_topics.ingest_events(spark, src, out, q, ck)
    first = sorted(r.log_offset for r in stream_topics.read_events(spark, out).collect())
    # the rest arrives, with an at-least-once copy of an already processed message
    _land(spark, src, _msgs(range(5, 9)) + _msgs([4]) + [("user-events", 0, 9, None, b"{bad",
                                                           T0)])
    stream_topics.ingest_events(spark, src, out, q, ck)
    both = sorted(r.log_offset for r in stream_topics.read_events(spark, out).collect())
    assert first == [0, 1, 2, 3, 4]
    assert both == list(range(9))
    quarantined = spark.read.parquet(q).collect()
    assert [r.log_offset for r in quarantined] == [9]


def test_a_rerun_batch_does_not_write_twice(spark, scratch):
    src, ck = f"{scratch}/src", f"{scratch}/ck"
    _land(spark, src, _msgs(range(4)))
    for _ in range(2):   # a second run with a fresh checkpoint replays everything
        stream_topics.ingest_events(spark, src, f"{scratch}/e", f"{scratch}/q", ck + str(_))
    assert stream_topics.read_events(spark, f"{scratch}/e").count() == 4


def test_search_for_copies_opens_only_the_offsets_of_the_batch(spark, scratch, monkeypatch):
    opened = []
    read = tables.read_spans

    def watch(*args):
        opened.append(read(*args))
        return opened[-1]
    monkeypatch.setattr(tables, "read_spans", watch)
    src, out, far = f"{scratch}/src", f"{scratch}/e", tables.OFFSETS_PER_SPAN
    for k, offsets in enumerate((range(3), range(far, far + 3), range(far + 1, far + 5))):
        spark.createDataFrame(_msgs(offsets, minutes=-min(offsets)), ENVELOPE_SCHEMA).coalesce(1) \
            .write.parquet(f"{src}/{k}")
        stream_topics.ingest_events(spark, f"{src}/{k}", out, f"{scratch}/q", f"{scratch}/ck{k}")
    assert stream_topics.read_events(spark, out).count() == 8
    files = [f for f in opened[-1].inputFiles()]
    assert files and all("/span=1/" in f for f in files) and len(opened) == 3


def test_a_batch_replaces_its_own_first_attempt(spark, scratch):
    rows = spark.createDataFrame(_msgs(range(4)), ENVELOPE_SCHEMA)
    tables.ensure_table(spark, scratch, ENVELOPE_SCHEMA)
    tables.append_new(rows.where("log_offset = 1"), scratch, "other")
    for _ in range(2):
        tables.append_new(rows, scratch, "again")
    got = tables.read_appended(spark, scratch, ENVELOPE_SCHEMA).collect()
    assert sorted(r.log_offset for r in got) == [0, 1, 2, 3]


def test_consumers_take_any_stream_of_messages(spark, scratch):
    """Columns as Spark's Kafka source names them, read from files."""
    from tidewater.streaming.sources import KAFKA_TO_ENVELOPE, envelope_from_kafka
    kafka = spark.createDataFrame(_msgs(range(3)), ENVELOPE_SCHEMA).withColumnsRenamed(
        {v: k for k, v in KAFKA_TO_ENVELOPE.items()})
    kafka.write.parquet(f"{scratch}/src")
    stream = envelope_from_kafka(file_stream(spark, f"{scratch}/src", kafka.schema))
    stream_topics.ingest_events(spark, stream, f"{scratch}/e", f"{scratch}/q", f"{scratch}/ck")
    assert stream_topics.read_events(spark, f"{scratch}/e").count() == 3


def test_a_batch_rewrites_only_the_buckets_it_changes(spark, scratch):
    src, view = f"{scratch}/src", f"{scratch}/view"
    _land(spark, src, [("c", 0, k, str(k).encode(), b"old", T0) for k in range(40)])
    stream_topics.compacted_view(spark, src, view, f"{scratch}/ck", "c", buckets=8)
    _land(spark, src, [("c", 0, 40, b"7", b"new", T0)])
    stream_topics.compacted_view(spark, src, view, f"{scratch}/ck", "c", buckets=8)
    first, second = (tables.list_subdirs(spark, f"{view}/v={k:012d}") for k in (0, 1))
    assert len(first) == 8 and len(second) == 1
    got = {r.msg_key: r.msg_value for r in stream_topics.read_compacted_view(spark, view).collect()}
    assert len(got) == 40 and got["7"] == b"new" and got["8"] == b"old"


def test_from_latest_skips_the_backlog(spark, scratch):
    src = f"{scratch}/src"
    _land(spark, src, _msgs(range(3)))
    query = stream_topics.from_latest(spark, src, f"{scratch}/out", f"{scratch}/q",
                                      f"{scratch}/run1")
    try:
        query.processAllAvailable()
        _land(spark, src, _msgs(range(3, 6)) + _msgs(range(2), part=1))
        time.sleep(3)
        query.processAllAvailable()
    finally:
        query.stop()
    got = sorted((r.part_id, r.log_offset) for r in
                 stream_topics.read_text(spark, f"{scratch}/out").collect())
    # partition 1 had nothing at start, so it is read from its first message
    assert got == [(0, 3), (0, 4), (0, 5), (1, 0), (1, 1)]


def test_compacted_view_equals_batch_over_any_batches(spark, scratch):
    src = f"{scratch}/src"
    rows = [("c", 0, 0, b"1", b"a", T0), ("c", 0, 1, b"1", None, T0), ("c", 0, 2, b"2", b"x", T0),
            ("c", 0, 3, b"1", b"back", T0), ("c", 1, 0, b"3", b"z", T0)]
    for r in (rows[3:], rows[:3]):          # later offsets arrive first
        _land(spark, src, r)
    stream_topics.compacted_view(spark, src, f"{scratch}/view", f"{scratch}/ck", topic="c")
    view = stream_topics.read_compacted_view(spark, f"{scratch}/view").collect()
    batch = topics.latest_per_key(spark.read.parquet(src), "c").collect()
    assert sorted(view) == sorted(batch)
    assert sorted((r.part_id, r.msg_key, r.msg_value) for r in view) == [
        (0, "1", b"back"), (0, "2", b"x"), (1, "3", b"z")]


def test_stream_dedup_emits_each_uuid_once(spark, scratch):
    src = f"{scratch}/src"
    same = _value("dup")
    _land(spark, src, [("user-events", 0, 0, None, same, T0),
                       ("user-events", 1, 5, None, same, T0 + dt.timedelta(minutes=20)),
                       ("user-events", 0, 1, None, _value("solo"), T0)])
    stream_topics.dedup_events(spark, src, f"{scratch}/out", f"{scratch}/ck")
    got = spark.read.parquet(f"{scratch}/out").collect()
    assert sorted(r.uuid for r in got) == ["dup", "solo"]


def test_stream_dedup_keeps_events_of_a_lagging_partition(spark, scratch):
    src = f"{scratch}/src"
    for rows in ([("user-events", 0, 0, None, _value("new"), T0 + dt.timedelta(hours=5))],
                 [("user-events", 0, 1, None, _value("newer"), T0 + dt.timedelta(hours=6))],
                 [("user-events", 1, 0, None, _value("old"), T0),
                  ("user-events", 1, 1, None, _value("new"), T0 + dt.timedelta(hours=5))]):
        _land(spark, src, rows)
    stream_topics.dedup_events(spark, src, f"{scratch}/out", f"{scratch}/ck",
                               max_files_per_trigger=1)
    got = spark.read.parquet(f"{scratch}/out").collect()
    assert sorted(r.uuid for r in got) == ["new", "newer", "old"]


def test_an_unfinished_view_is_passed_over(spark, scratch):
    src = f"{scratch}/src"
    _land(spark, src, [("c", 0, 0, b"1", b"x", T0)])
    stream_topics.compacted_view(spark, src, f"{scratch}/view", f"{scratch}/ck", "c")
    os.makedirs(f"{scratch}/view/v=999999999999")
    assert stream_topics.read_compacted_view(spark, f"{scratch}/view").count() == 1


def test_throughput_counts_each_message_once(spark, scratch):
    src = f"{scratch}/src"
    rows = _msgs(range(4)) + _msgs([1])
    _land(spark, src, rows)
    stream_topics.topic_throughput(spark, src, f"{scratch}/out", f"{scratch}/ck")
    final = spark.read.schema(stream_topics.THROUGHPUT_SCHEMA).parquet(f"{scratch}/out")
    got = final.unionByName(stream_topics.open_minutes(spark, f"{scratch}/ck")).collect()
    assert sorted((r.ts_minute, r.messages) for r in got) == [
        (T0 + dt.timedelta(minutes=i), 1) for i in range(4)]


def test_review_stream_equals_the_batch_wide_table(spark, scratch, data_dir):
    import os

    from tidewater.operators.reviews import review_denormalise
    from tidewater.sources.tables import TABLE_SCHEMAS, read_table
    folder = os.path.join(data_dir, "sf0.001")
    review = read_table(spark, folder, "review")
    business, reviewer = read_table(spark, folder, "business"), read_table(spark, folder,
                                                                           "reviewer")
    for part in (review.where("stars >= 3"), review.where("stars < 3 OR stars IS NULL")):
        part.write.mode("append").parquet(f"{scratch}/reviews")
    stream = file_stream(spark, f"{scratch}/reviews", TABLE_SCHEMAS["review"],
                         max_files_per_trigger=1)
    enrichment.review_enrich(stream, business, reviewer, f"{scratch}/out", f"{scratch}/ck")
    got = spark.read.parquet(f"{scratch}/out").collect()
    want = review_denormalise(review, business, reviewer).collect()
    assert sorted(map(tuple, got), key=str) == sorted(map(tuple, want), key=str)


def test_landing_pairs_equal_a_batch_join_in_any_arrival_order(spark, scratch, data_dir):
    from tidewater.operators.subscriptions import distinct_devices, distinct_subscriptions
    from tidewater.sources.tables import TABLE_SCHEMAS, read_table
    folder = os.path.join(data_dir, "sf0.001")
    rows = {name: read_table(spark, folder, name) for name in ("device", "subscription")}
    out, seen, ck = f"{scratch}/out", f"{scratch}/seen", f"{scratch}/ck"
    half = F.pmod(F.xxhash64("user_id", "dt_current_timestamp"), F.lit(2))
    for part in (1, 0):  # the second half lands after a restart, with rows of all times
        for name, df in rows.items():
            df.where(half == part).repartition(2).write.mode("append").parquet(
                f"{scratch}/{name}")
        enrichment.landing_enrich(
            *(file_stream(spark, f"{scratch}/{name}", TABLE_SCHEMAS[name],
                          max_files_per_trigger=1) for name in rows), out, seen, ck)
    columns = ("user_id", "plan", "status", "model", "subscription_time", "device_time")
    got = enrichment.read_landing_pairs(spark, out).select(*columns)
    want = distinct_subscriptions(rows["subscription"]).withColumn(
        "subscription_time", F.timestamp_millis("dt_current_timestamp")).join(
        distinct_devices(rows["device"]).select(
            "user_id", "model", F.timestamp_millis("dt_current_timestamp").alias("device_time")),
        "user_id").select(*columns)
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()),
                                                                 key=repr)


def test_landing_batches_send_no_table_through_the_driver(spark, scratch, monkeypatch):
    plans = []
    for name in ("_pair", "_unseen"):
        def keep(*sides, made=getattr(enrichment, name)):
            joined = made(*sides)
            plans.append(joined._jdf.queryExecution().executedPlan().toString())
            return joined
        monkeypatch.setattr(enrichment, name, keep)
    batch = spark.createDataFrame([("device", 1, 5, "m", None, None), ("subscription", 1, 6, None, "Basic",
                                                                       "Active")],
                                  "side string, user_id long, dt_current_timestamp long, model string, "
                                  "plan string, status string")
    columns = {c: F.lit(None).cast("string") for c in {*enrichment.DEVICE_KEY, *enrichment.SUBSCRIPTION_KEY}
               - {*batch.columns}}
    enrichment._landing_batch(f"{scratch}/out", f"{scratch}/seen", "ck")(batch.withColumns(columns), 0)
    assert len(plans) == 4 and not [p for p in plans if "Broadcast" in p]
    assert enrichment.read_landing_pairs(spark, f"{scratch}/out").count() == 1


def test_one_file_of_any_store_is_a_stream(spark, scratch):
    spark.range(5).coalesce(1).write.parquet(f"{scratch}/table")
    (name,) = [f for f in os.listdir(f"{scratch}/table") if f.endswith(".parquet")]
    rows = file_stream(spark, f"file://{scratch}/table/{name}", spark.range(1).schema)
    rows.writeStream.format("parquet").option("checkpointLocation", f"{scratch}/ck").trigger(
        availableNow=True).start(f"{scratch}/out").awaitTermination()
    assert spark.read.parquet(f"{scratch}/out").count() == 5


def test_kafka_columns_map_to_the_envelope_and_back(spark):
    from tidewater.streaming.sources import envelope_from_kafka, kafka_from_envelope
    # Rows shaped like Spark's Kafka source, made up for the test.
    kafka = spark.createDataFrame(
        [(b"7", b"{}", "user-events", 2, 41, T0, 0)],
        "key binary, value binary, topic string, partition int, offset long, "
        "timestamp timestamp, timestampType int")
    env = envelope_from_kafka(kafka)
    assert env.schema == ENVELOPE_SCHEMA
    assert [tuple(r) for r in kafka_from_envelope(env).collect()] == [
        ("user-events", 2, b"7", b"{}")]


def test_multi_batch_streams_keep_their_laws(spark, scratch):
    src = f"{scratch}/src"
    batches = [
        # copies of "a" 30 minutes apart (one row expected), "b" 3 hours apart (may repeat)
        [("user-events", 0, 0, None, _value("a"), T0),
         ("user-events", 0, 1, None, _value("b"), T0)],
        [("user-events", 1, 0, None, _value("a"), T0 + dt.timedelta(minutes=30)),
         ("user-events", 0, 2, None, _value("c"), T0 + dt.timedelta(minutes=40))],
        [("user-events", 0, 3, None, _value("b"), T0 + dt.timedelta(hours=3)),
         ("user-events", 0, 2, None, _value("c"), T0 + dt.timedelta(minutes=40))],
        # far behind the greatest ts seen: may be left out of the minute counts
        [("user-events", 1, 1, None, _value("late"), T0 + dt.timedelta(minutes=1))],
    ]
    for rows in batches:
        _land(spark, src, rows)
    stream_topics.dedup_events(spark, src, f"{scratch}/dedup", f"{scratch}/ck1",
                               max_files_per_trigger=1)
    uuids = [r.uuid for r in spark.read.parquet(f"{scratch}/dedup").collect()]
    assert uuids.count("a") == 1 and uuids.count("c") == 1 and 1 <= uuids.count("b") <= 2

    stream_topics.topic_throughput(spark, src, f"{scratch}/tp", f"{scratch}/ck2",
                                   max_files_per_trigger=1)
    final = spark.read.schema(stream_topics.THROUGHPUT_SCHEMA).parquet(f"{scratch}/tp")
    rows = final.unionByName(stream_topics.open_minutes(spark, f"{scratch}/ck2")).collect()
    counts = {(r.part_id, r.ts_minute): r.messages for r in rows}
    assert len(rows) == len(counts)          # each minute emitted once
    assert counts[(0, T0)] == 2 and counts[(1, T0 + dt.timedelta(minutes=30))] == 1
    assert counts[(0, T0 + dt.timedelta(minutes=40))] == 1    # the copy counted once
    assert counts[(0, T0 + dt.timedelta(hours=3))] == 1
    assert counts.get((1, T0 + dt.timedelta(minutes=1)), 0) in (0, 1)

    stream_topics.compacted_view(spark, src, f"{scratch}/view", f"{scratch}/ck3",
                                 topic="user-events", max_files_per_trigger=1)
    assert stream_topics.read_compacted_view(spark, f"{scratch}/view").count() == 0


def test_published_stream_has_contiguous_offsets_across_batches(spark, scratch):
    src = f"{scratch}/src"
    for start in (0, 4, 9):
        _land(spark, src, _msgs(range(start, start + 4)))
    events = topics.decode_events(topics.classify_messages(
        file_stream(spark, src, ENVELOPE_SCHEMA, max_files_per_trigger=1)))
    stream_topics.publish_stream(events, f"{scratch}/copy", "copy", 2, f"{scratch}/ck")
    copy = spark.read.schema(ENVELOPE_SCHEMA).parquet(f"{scratch}/copy").collect()
    assert len(copy) == 12
    for part in {r.part_id for r in copy}:
        offsets = sorted(r.log_offset for r in copy if r.part_id == part)
        assert offsets == list(range(len(offsets)))
    sent = sorted(json.loads(r.msg_value)["uuid"] for r in copy)
    assert sent == sorted(f"e0-{o}" for o in list(range(0, 8)) + list(range(9, 13)))


def test_continuous_ingest_stops_cleanly_at_its_deadline(spark, scratch):
    src, out, ck = f"{scratch}/src", f"{scratch}/e", f"{scratch}/ck"
    _land(spark, src, _msgs(range(6)))
    start = time.time()
    query = stream_topics.ingest_events(spark, src, out, f"{scratch}/q", ck,
                                        deadline_seconds=6, available_now=False)
    assert not query.isActive and time.time() - start >= 6
    assert sorted(r.log_offset for r in stream_topics.read_events(spark, out).collect()) == \
        list(range(6))
    # the saved position means a restart has nothing left to do
    _land(spark, src, _msgs(range(6, 8)))
    stream_topics.ingest_events(spark, src, out, f"{scratch}/q", ck)
    assert stream_topics.read_events(spark, out).count() == 8


def test_ingest_equals_batch_decode_however_split_and_restarted(spark, scratch, data_dir):
    import os

    from tidewater.sources.tables import read_table
    log = read_table(spark, os.path.join(data_dir, "sf0.001"), "topic_log")
    src, out, ck = f"{scratch}/src", f"{scratch}/e", f"{scratch}/ck"
    slices = [log.where(F.pmod(F.xxhash64("topic", "part_id", "log_offset"), F.lit(4)) == i)
              for i in (2, 0, 3, 1)]
    copies = log.where(F.col("log_offset") % 7 == 0)       # at-least-once copies, later files
    for part in slices[:2]:
        part.write.mode("append").parquet(src)
    stream_topics.ingest_events(spark, src, out, f"{scratch}/q", ck, max_files_per_trigger=1)
    for part in slices[2:] + [copies]:
        part.write.mode("append").parquet(src)
    stream_topics.ingest_events(spark, src, out, f"{scratch}/q", ck, max_files_per_trigger=1)
    got = sorted(map(tuple, stream_topics.read_events(spark, out).collect()), key=repr)
    want = sorted(map(tuple, topics.event_decode(log).collect()), key=repr)
    assert got == want


def test_compacted_view_equals_batch_whatever_the_arrival_order(spark, scratch, data_dir):
    import os

    from tidewater.sources.tables import read_table
    log = read_table(spark, os.path.join(data_dir, "sf0.01"), "topic_log")
    src = f"{scratch}/src"
    for i in (1, 2, 0):
        log.where(F.pmod(F.xxhash64("log_offset"), F.lit(3)) == i).write.mode("append") \
            .parquet(src)
    stream_topics.compacted_view(spark, src, f"{scratch}/view", f"{scratch}/ck",
                                 max_files_per_trigger=1)
    got = stream_topics.read_compacted_view(spark, f"{scratch}/view").collect()
    want = topics.latest_per_key(log).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(map(tuple, want), key=repr)
    assert len(got) > 0


def test_compacted_view_keeps_key_state_across_restarts(spark, scratch):
    src, view, ck = f"{scratch}/src", f"{scratch}/view", f"{scratch}/ck"
    _land(spark, src, [("c", 0, 0, b"1", b"one", T0), ("c", 0, 1, b"2", b"two", T0)])
    stream_topics.compacted_view(spark, src, view, ck, topic="c")
    first = sorted(r.msg_key for r in stream_topics.read_compacted_view(spark, view).collect())
    # after the restart: a delete for key 1 and an older message for key 2 arriving late
    _land(spark, src, [("c", 0, 2, b"1", None, T0), ("c", 0, 0, b"2", b"stale", T0)])
    stream_topics.compacted_view(spark, src, view, ck, topic="c")
    after = {r.msg_key: r.msg_value for r in
             stream_topics.read_compacted_view(spark, view).collect()}
    assert first == ["1", "2"] and after == {"2": b"two"}


def test_review_stream_restart_neither_loses_nor_repeats(spark, scratch, data_dir):
    import os

    from tidewater.operators.reviews import review_denormalise
    from tidewater.sources.tables import TABLE_SCHEMAS, read_table
    folder = os.path.join(data_dir, "sf0.001")
    review = read_table(spark, folder, "review")
    business, reviewer = read_table(spark, folder, "business"), read_table(spark, folder,
                                                                           "reviewer")
    src, out, ck = f"{scratch}/reviews", f"{scratch}/out", f"{scratch}/ck"
    half = F.pmod(F.xxhash64("review_id"), F.lit(2)) == 0
    review.where(half).write.mode("append").parquet(src)
    enrichment.review_enrich(file_stream(spark, src, TABLE_SCHEMAS["review"]), business,
                             reviewer, out, ck)
    review.where(~half).write.mode("append").parquet(src)
    enrichment.review_enrich(file_stream(spark, src, TABLE_SCHEMAS["review"]), business,
                             reviewer, out, ck)
    got = spark.read.parquet(out).collect()
    want = review_denormalise(review, business, reviewer).collect()
    assert sorted(map(tuple, got), key=str) == sorted(map(tuple, want), key=str)


def test_sessions_in_any_order_with_an_event_that_joins_two(spark, scratch, data_dir):
    log = read_table(spark, os.path.join(data_dir, "sf0.001"), "topic_log")
    # Made-up user: two sessions that an event arriving last joins into one, and a re-sent event.
    minutes = {0: "a", 20: "b", 60: "c", 70: "a"}
    rows = [("user-events", 9, m, None, _value(u, 5000), T0 + dt.timedelta(minutes=m))
            for m, u in minutes.items()]
    late = [("user-events", 9, 40, None, _value("d", 5000), T0 + dt.timedelta(minutes=40))]
    src, root, ck = f"{scratch}/src", f"{scratch}/out", f"{scratch}/ck"
    for k in (2, 0):
        log.where(F.pmod(F.xxhash64("log_offset"), F.lit(3)) == k).coalesce(1).write.mode("append") \
            .parquet(src)
    _land(spark, src, rows)
    sessions.user_sessions(spark, src, root, ck, max_files_per_trigger=1)
    own = lambda: sorted((r.session_start, r.session_end, r.events) for r in sessions.read_sessions(
        spark, root).where("user_id = 5000").collect())
    at = lambda m: T0 + dt.timedelta(minutes=m)
    assert own() == [(at(0), at(20), 2), (at(60), at(70), 2)]
    log.where(F.pmod(F.xxhash64("log_offset"), F.lit(3)) == 1).write.mode("append").parquet(src)
    _land(spark, src, late)
    sessions.user_sessions(spark, src, root, ck, max_files_per_trigger=2)
    assert own() == [(at(0), at(70), 4)]
    times, want = defaultdict(list), []
    for e in topics.event_decode(log).where("topic = 'user-events' and user_id is not null").collect():
        times[e.user_id].append((e.ts, e.uuid))
    for user, events in times.items():
        events.sort(key=lambda e: e[0])
        for k, (ts, uuid) in enumerate(events):
            if not k or ts - events[k - 1][0] >= dt.timedelta(minutes=30):
                want.append([user, ts, ts, set()])
            want[-1][2] = ts
            want[-1][3] |= {uuid} - {None}
    got = sessions.read_sessions(spark, root).where("user_id < 5000").collect()
    assert sorted(map(tuple, got)) == sorted((u, a, b, len(x)) for u, a, b, x in want)
