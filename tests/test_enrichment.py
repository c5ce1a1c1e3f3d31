import datetime as dt
from decimal import Decimal

import pytest

from tests.helpers import device_rows, plan_text, subscription_rows
from tidewater.operators import subscriptions as subs
from tidewater.plans import medallion

AS_OF = dt.datetime(2024, 3, 5, 10, 0, 0)


def test_devices_differing_only_in_uid_collapse_but_not_in_time(spark):
    dev = device_rows(spark, [{"uid": "a"}, {"uid": "b"},
                              {"uid": "c", "dt_current_timestamp": 1_700_000_000_001}])
    assert subs.distinct_devices(dev).count() == 2


def test_join_fans_out_and_drops_null_and_unmatched_users(spark):
    dev = device_rows(spark, [{"model": m, "user_id": 7} for m in ("A", "B", "C")]
                      + [{"user_id": None}, {"user_id": 99}])
    sub = subscription_rows(spark, [{"plan": p, "user_id": 7} for p in ("Gold", "Basic")]
                            + [{"user_id": None}, {"user_id": 55}])
    silver = subs.enrich(sub, dev)
    assert silver.count() == 6
    assert {r.subscription_user_id for r in silver.collect()} == {7}


def test_medallion_refresh_writes_zones_and_rerun_is_unchanged(spark, scratch):
    dev = device_rows(spark, [{"model": "A", "user_id": 1}, {"model": "B", "user_id": 1},
                              {"model": "A", "user_id": 2}])
    sub = subscription_rows(spark, [{"plan": "Platinum", "user_id": 1},
                                    {"plan": "Legacy", "user_id": 2, "status": "Blocked"},
                                    {"plan": None, "user_id": 2}])
    first = medallion.medallion_refresh(spark, dev, sub, scratch, AS_OF).collect()
    second = medallion.medallion_refresh(spark, dev, sub, scratch, AS_OF).collect()
    assert sorted(first, key=str) == sorted(second, key=str)
    assert len(first) == 4
    by_plan = sorted((r.plan or "", r.model, r.price, r.importance) for r in first)
    assert by_plan == [("", "A", Decimal("0.00"), "Low"), ("Legacy", "A", Decimal("0.00"), "Low"),
                       ("Platinum", "A", Decimal("9.00"), "High"),
                       ("Platinum", "B", Decimal("9.00"), "High")]
    assert {r.date for r in first} == {AS_OF.date()}
    assert {r.event_time for r in first} == {AS_OF}


def test_gold_refresh_on_a_later_date_drops_the_earlier_partition(spark, scratch):
    dev = device_rows(spark, [{"user_id": 1}])
    sub = subscription_rows(spark, [{"user_id": 1}])
    medallion.medallion_refresh(spark, dev, sub, scratch, AS_OF)
    later = AS_OF + dt.timedelta(days=3)
    gold = medallion.medallion_refresh(spark, dev, sub, scratch, later)
    assert {r.date for r in gold.collect()} == {later.date()}


def test_reports_without_fanout_equal_the_gold_rows(spark):
    dev = device_rows(spark, [{"model": m, "user_id": u} for u in (1, 2, 3) for m in "ABC"[:u]]
                      + [{"user_id": None}])
    sub = subscription_rows(spark, [{"plan": p, "user_id": u}
                                    for u, p in ((1, "Gold"), (1, "Basic"), (2, "Gold"),
                                                 (3, None), (4, "Silver"))])
    gold = subs.gold_from_silver(subs.enrich(sub, dev), AS_OF).collect()
    tiers = {r.importance: (r.gold_rows, r.revenue)
             for r in subs.plan_tier_revenue(sub, dev).collect()}
    for tier in {g.importance for g in gold}:
        rows = [g for g in gold if g.importance == tier]
        assert tiers[tier] == (len(rows), sum(g.price for g in rows))
    fan = {r.user_id: r for r in subs.subscriber_fanout(sub, dev).collect()}
    assert fan[1].gold_rows == 2 and fan[3].gold_rows == 3 and 4 not in fan
    models = subs.subscriber_device_models(sub, dev).collect()
    assert sum(r.gold_rows for r in models) == len(gold)


def test_enrichment_plans_have_no_python_or_cartesian_steps(spark):
    dev = device_rows(spark, [{"user_id": 1}])
    sub = subscription_rows(spark, [{"user_id": 1}])
    for df in (subs.enrich(sub, dev), subs.plan_tier_revenue(sub, dev),
               subs.subscriber_device_models(sub, dev)):
        text = plan_text(df)
        for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                    "BroadcastNestedLoopJoin"):
            assert bad not in text


def test_hourly_replay_returns_the_last_hour_and_rerun_is_unchanged(spark, scratch):
    early = "device_2024_3_5_9_10_0-s000.json"
    late_dev = "device_2024_3_5_11_59_59-s001.json"
    late_sub = "subscription_2024_3_5_11_0_1-s001.json"
    dev = device_rows(spark, [{"source_file": early, "model": "Old", "user_id": 1},
                              {"source_file": late_dev, "model": "New", "user_id": 1},
                              {"source_file": late_dev, "model": "New2", "user_id": 1}])
    sub = subscription_rows(spark, [
        {"source_file": "subscription_2024_3_5_9_30_0-s000.json", "plan": "Basic", "user_id": 1},
        {"source_file": late_sub, "plan": "Gold", "user_id": 1}])
    gold = medallion.hourly_refresh_replay(spark, dev, sub, scratch).collect()
    assert sorted(r.model for r in gold) == ["New", "New2"]
    assert {r.plan for r in gold} == {"Gold"}
    assert {r.event_time for r in gold} == {dt.datetime(2024, 3, 5, 12, 0, 0)}
    again = medallion.hourly_refresh_replay(spark, dev, sub, scratch).collect()
    assert sorted(again, key=str) == sorted(gold, key=str)
    nine = int(dt.datetime(2024, 3, 5, 9, tzinfo=dt.timezone.utc).timestamp()) // 3600
    early_gold = medallion.gold_of_run(spark, scratch, nine).collect()
    assert [(r.plan, r.model, r.event_time) for r in early_gold] == [
        ("Basic", "Old", dt.datetime(2024, 3, 5, 10, 0, 0))]


def test_hourly_replay_is_empty_when_the_last_hour_lacks_a_side(spark, scratch):
    dev = device_rows(spark, [{"source_file": "device_2024_3_5_9_0_0-s0.json"}])
    sub = subscription_rows(spark, [{"source_file": "subscription_2024_3_5_9_5_0-s0.json"},
                                    {"source_file": "subscription_2024_3_5_10_5_0-s1.json"}])
    assert medallion.hourly_refresh_replay(spark, dev, sub, scratch).count() == 0


@pytest.mark.parametrize("with_plans", [False, True])
def test_catalog_append_doubles_and_matches_by_name(spark, scratch, with_plans):
    from tidewater.plans import catalog_loads
    dev = device_rows(spark, [{"user_id": 1}, {"user_id": 1}])
    sub = subscription_rows(spark, [{"user_id": 1}])
    dev = dev.select(*reversed(dev.columns))
    db = f"t_ingest_{int(with_plans)}_{abs(hash(scratch)) % 10**8}"
    if with_plans:
        plans = catalog_loads.catalog_enrich_append(spark, dev, sub, db, runs=2,
                                                    as_of=[AS_OF, AS_OF], location=scratch)
        assert plans.count() == 2 * 1 * 1
        assert plans.columns == ["plan", "price", "importance", "model", "event_time"]
    else:
        counts = catalog_loads.catalog_ingest(spark, dev, sub, db, runs=2, location=scratch)
        assert {r.table_name: r.row_count for r in counts.collect()} == {"device": 4,
                                                                         "subscription": 2}


def test_catalog_batch_missing_a_column_appends_nothing(spark, scratch):
    from tidewater.plans import catalog_loads
    dev = device_rows(spark, [{"user_id": 1}]).drop("model")
    sub = subscription_rows(spark, [{"user_id": 1}])
    db = f"t_missing_{abs(hash(scratch)) % 10**8}"
    with pytest.raises(ValueError):
        catalog_loads.catalog_ingest(spark, dev, sub, db, location=scratch)
    assert spark.table(f"`{db}`.subscription").count() == 0


def test_conform_schema_rejects_values_that_do_not_fit(spark):
    from pyspark.sql import types as T

    from tidewater.sources.sinks import conform_schema
    df = spark.createDataFrame([(3_000_000_000,)], "id long")
    narrow = T.StructType([T.StructField("id", T.IntegerType())])
    with pytest.raises(Exception):
        conform_schema(df, narrow).collect()


def test_rerunning_one_hourly_run_leaves_every_run_unchanged(spark, scratch):
    files = [("device_2024_3_5_9_10_0-s0.json", "subscription_2024_3_5_9_20_0-s0.json"),
             ("device_2024_3_5_10_10_0-s1.json", "subscription_2024_3_5_10_20_0-s1.json")]
    dev = device_rows(spark, [{"source_file": d, "model": f"M{i}", "user_id": 1}
                              for i, (d, _) in enumerate(files)])
    sub = subscription_rows(spark, [{"source_file": s, "plan": "Gold", "user_id": 1}
                                    for _, s in files])
    medallion.refresh_runs(spark, dev, sub, scratch, replace_all=True)
    hours = [int(dt.datetime(2024, 3, 5, h, tzinfo=dt.timezone.utc).timestamp()) // 3600
             for h in (9, 10)]
    before = {h: sorted(medallion.gold_of_run(spark, scratch, h).collect(), key=str)
              for h in hours}
    last_only = "source_file LIKE '%10_%-s1.json'"
    medallion.refresh_runs(spark, dev.where(last_only), sub.where(last_only), scratch)
    after = {h: sorted(medallion.gold_of_run(spark, scratch, h).collect(), key=str)
             for h in hours}
    assert after == before and all(len(v) == 1 for v in after.values())


def test_flagship_gold_and_catalog_plans_match_sql(spark, data_dir, scratch):
    import os

    from tidewater.plans import catalog_loads
    from tidewater.sources.tables import read_table
    from tidewater.testing import compare
    tables = os.path.join(data_dir, "sf0.01")
    dev, sub = read_table(spark, tables, "device"), read_table(spark, tables, "subscription")
    stamp = dt.datetime(2024, 6, 30, 23, 30, tzinfo=dt.timezone.utc)
    micros = int(stamp.timestamp()) * 1_000_000
    sql = medallion.medallion_gold_sql(micros)
    gold = medallion.medallion_refresh(spark, dev, sub, f"{scratch}/zones", stamp)
    only_spark, only_sql = compare(gold, sql, tables)
    assert not only_spark and not only_sql
    plans = catalog_loads.catalog_enrich_append(
        spark, dev, sub, f"t_plans_{abs(hash(scratch)) % 10**8}", runs=2,
        as_of=[stamp] * 2, location=f"{scratch}/db")
    doubled = f"SELECT plan, price, importance, model, event_time FROM ({sql}) UNION ALL " \
              f"SELECT plan, price, importance, model, event_time FROM ({sql})"
    only_spark, only_sql = compare(plans, doubled, tables)
    assert not only_spark and not only_sql


def test_preview_is_a_sub_multiset_of_the_review_table(spark, data_dir):
    import os
    from collections import Counter

    from tidewater import jobs
    from tidewater.sources.tables import read_table
    tables = os.path.join(data_dir, "sf0.001")
    preview = jobs.preview_rows(spark, tables).collect()
    table = Counter(tuple(r) for r in read_table(spark, tables, "review").collect())
    assert len(preview) == min(10, sum(table.values()))
    assert not Counter(tuple(r) for r in preview) - table


def test_existing_catalog_rows_survive_a_new_load(spark, scratch):
    from tidewater.plans import catalog_loads
    dev = device_rows(spark, [{"user_id": 1}])
    sub = subscription_rows(spark, [{"user_id": 1}, {"user_id": 2}])
    db = f"t_survive_{abs(hash(scratch)) % 10**8}"
    catalog_loads.catalog_ingest(spark, dev, sub, db, location=scratch).collect()
    counts = catalog_loads.catalog_ingest(spark, dev, sub, db, location=scratch)
    assert {r.table_name: r.row_count for r in counts.collect()} == {"device": 2,
                                                                     "subscription": 4}


def test_refreshing_one_hour_equals_that_run_of_the_replay(spark, scratch):
    files = [("device_2024_3_5_9_10_0-s0.json", "subscription_2024_3_5_9_20_0-s0.json"),
             ("device_2024_3_5_10_10_0-s1.json", "subscription_2024_3_5_10_20_0-s1.json")]
    dev = device_rows(spark, [{"source_file": d, "model": f"M{i}", "user_id": 1}
                              for i, (d, _) in enumerate(files)])
    sub = subscription_rows(spark, [{"source_file": s, "plan": p, "user_id": 1}
                                    for (_, s), p in zip(files, ("Gold", "Basic"))])
    nine = dt.datetime(2024, 3, 5, 9, tzinfo=dt.timezone.utc)
    one = medallion.refresh_hour(spark, dev, sub, f"{scratch}/one", nine).collect()
    medallion.refresh_runs(spark, dev, sub, f"{scratch}/all", replace_all=True)
    replay = medallion.gold_of_run(spark, f"{scratch}/all", medallion.run_hour_of(nine))
    assert sorted(one, key=str) == sorted(replay.collect(), key=str)
    assert [(r.plan, r.model) for r in one] == [("Gold", "M0")]


def test_a_corrected_hour_without_matches_leaves_no_gold(spark, scratch):
    dev = device_rows(spark, [{"source_file": "device_2024_3_5_9_10_0-s0.json", "user_id": 1}])
    names = {"source_file": "subscription_2024_3_5_9_20_0-s0.json"}
    nine = dt.datetime(2024, 3, 5, 9, tzinfo=dt.timezone.utc)
    for user, rows in ((1, 1), (2, 0)):
        sub = subscription_rows(spark, [{**names, "user_id": user}])
        assert medallion.refresh_hour(spark, dev, sub, scratch, nine).count() == rows
        assert medallion.read_gold(spark, medallion.zone_paths(scratch)["gold"]).count() == rows


def test_any_statement_runs_over_the_landing_views(spark):
    dev = device_rows(spark, [{"user_id": 1}, {"user_id": 1}])
    sub = subscription_rows(spark, [{"user_id": 1, "plan": "Gold"}, {"user_id": None}])
    got = subs.query_landing_views(sub, dev, """
        SELECT device_model, fn_subscription_importance(subscription_plan) AS tier
        FROM vw_subscription JOIN vw_device ON subscription_user_id = device_user_id""")
    assert [tuple(r) for r in got.collect()] == [("M1", "High")]


def test_device_in_use_is_the_latest_not_after_the_subscription(spark):
    day = 86_400_000
    dev = device_rows(spark, [{"model": m, "dt_current_timestamp": t, "user_id": u} for m, t, u in (
        ("B", day, 1), ("A", day, 1), ("Late", 5 * day, 1), (None, 3 * day, 1), ("X", None, 1),
        ("Y", day, None))])
    sub = subscription_rows(spark, [{"dt_current_timestamp": t, "user_id": u} for t, u in (
        (day - 1, 1), (day, 1), (2 * day + 5, 1), (4 * day, 1), (None, 1), (9 * day, None))])
    got = {(r.user_id, r.dt_current_timestamp): (r.model, r.device_timestamp)
           for r in subs.subscription_device_as_of(sub, dev).collect()}
    assert got == {(1, day - 1): (None, None), (1, day): ("A", day), (1, 2 * day + 5): ("A", day),
                   (1, 4 * day): (None, 3 * day), (1, None): (None, None),
                   (None, 9 * day): (None, None)}


def test_two_runs_of_the_catalog_job_append_to_the_same_tables(spark, data_dir, scratch):
    from tidewater import jobs
    target = {"database": f"t_lasting_{abs(hash(scratch)) % 10**8}", "location": scratch}
    once, twice = ({r.table_name: r.row_count for r in
                    jobs.catalog_ingest(spark, f"{data_dir}/sf0.001", **target).collect()}
                   for _ in range(2))
    assert once and twice == {name: 2 * n for name, n in once.items()}
