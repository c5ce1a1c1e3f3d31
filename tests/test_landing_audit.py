import datetime as dt

from tests.helpers import device_rows
from tidewater.operators import landing_audit


def _files(spark, names_and_rows):
    rows = []
    for name, n in names_and_rows:
        rows += [{"source_file": name, "id": i} for i in range(n)]
    return device_rows(spark, rows)


def test_a_single_old_load_is_kept(spark):
    dev = _files(spark, [("device_2020_1_1_0_0_0-s0.json", 3)])
    kept = landing_audit.load_retention(dev, "device", as_of=dt.datetime(2024, 1, 1))
    assert kept.count() == 3


def test_retention_keeps_the_newest_and_recently_superseded_loads(spark):
    dev = _files(spark, [("device_2024_1_1_0_0_0-s0.json", 1),
                         ("device_2024_1_20_0_0_0-s1.json", 2),
                         ("device_2024_1_25_0_0_0-s2.json", 4),
                         ("device_2024_1_30_0_0_0-s3.json", 8)])
    kept = landing_audit.load_retention(dev, "device")
    files = {r.source_file for r in kept.collect()}
    # as_of = Jan 30; cutoff Jan 23: the Jan 20 load was superseded on Jan 25 (kept), the Jan 1
    # load on Jan 20 (dropped).
    assert files == {"device_2024_1_20_0_0_0-s1.json", "device_2024_1_25_0_0_0-s2.json",
                     "device_2024_1_30_0_0_0-s3.json"}
    assert kept.count() == 14


def test_load_history_orders_by_landing_time_not_name(spark):
    dev = _files(spark, [("device_2024_1_10_0_0_0-s0.json", 2),
                         ("device_2024_1_9_23_0_0-s1.json", 1)])
    hist = sorted(landing_audit.load_history({"device": dev}).collect(),
                  key=lambda r: r.load_number)
    assert [r.source_file for r in hist] == ["device_2024_1_9_23_0_0-s1.json",
                                             "device_2024_1_10_0_0_0-s0.json"]
    assert [r.total_rows for r in hist] == [1, 3]
    assert hist[1].previous_file == "device_2024_1_9_23_0_0-s1.json"
    assert hist[0].landed_at == dt.datetime(2024, 1, 9, 23, 0, 0)


def test_json_array_and_json_lines_give_the_same_rows(spark, scratch):
    import json
    import os

    from tidewater.sources.landing import landing_scan
    objs = [{"id": i, "uid": f"u{i}", "build_number": 1, "dt_current_timestamp": 5,
             "manufacturer": "M", "model": "X", "platform": "P", "serial_number": "a\\/b\"c",
             "user_id": 3000000000 + i, "version": 2} for i in range(3)]
    os.makedirs(f"{scratch}/array")
    os.makedirs(f"{scratch}/lines")
    with open(f"{scratch}/array/device_2024_1_1_0_0_0-s0.json", "w") as f:
        f.write(json.dumps(objs))
    with open(f"{scratch}/lines/device_2024_1_1_0_0_0-s0.json", "w") as f:
        f.write("\n".join(json.dumps(o) for o in objs))
    a = landing_scan(spark, f"{scratch}/array", "device").collect()
    b = landing_scan(spark, f"{scratch}/lines", "device").collect()
    assert sorted(a) == sorted(b) and len(a) == 3
    assert a[0].source_file == "device_2024_1_1_0_0_0-s0.json"
