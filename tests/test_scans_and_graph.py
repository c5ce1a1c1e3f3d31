import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidewater.operators.review_graph import review_graph_components
from tidewater.operators.sequence import ordered_scan


def _brute(rows):
    out = {}
    for key in {r[0] for r in rows}:
        seq = sorted((r for r in rows if r[0] == key), key=lambda r: r[1])
        total, best = 0, None
        for i, (k, t, v) in enumerate(seq):
            total += v
            out[(k, t)] = (i + 1, seq[i - 1][2] if i else None,
                           seq[i + 1][2] if i + 1 < len(seq) else None, total, best)
            best = v if best is None else max(best, v)
    return out


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.integers(0, 60),
                          st.integers(-5, 5)), min_size=1, max_size=40,
                unique_by=lambda r: (r[0], r[1])))
def test_ordered_scan_equals_a_single_window(spark, rows):
    df = spark.createDataFrame(rows, "k string, t int, v int")
    scanned = ordered_scan(df, ["k"], ["t"], F.floor(F.col("t") / 7), row_number="n",
                           lag={"v": "prev"}, lead={"v": "next"}, running_sum={"v": "total"},
                           max_before={"v": "best"})
    got = {(r.k, r.t): (r.n, r.prev, r.next, r.total, r.best) for r in scanned.collect()}
    assert got == _brute(rows)


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for u, b in edges:
        ru, rb = find(("u", u)), find(("b", b))
        if ru != rb:
            parent[ru] = rb
    groups = {}
    for node in list(parent):
        groups.setdefault(find(node), []).append(node)
    out = {}
    for members in groups.values():
        label = min(n[1] for n in members if n[0] == "b")
        for kind, ident in members:
            out[("business" if kind == "b" else "user", ident)] = (label, len(members))
    return out


def test_components_match_union_find(spark):
    rng = random.Random(3)
    edges = [(f"u{rng.randrange(60)}", f"b{rng.randrange(40)}") for _ in range(70)]
    edges += [("x", "x"), ("lonely", "zz"), ("u1", "b1"), ("u1", "b1")]   # same text, both kinds
    review = spark.createDataFrame([(u, b) for u, b in edges], "user_id string, business_id string")
    got = {(r.node_kind, r.node_id): (r.component, r.component_size)
           for r in review_graph_components(review).collect()}
    assert got == _union_find(edges)


def test_json_files_are_picked_by_pattern_as_lines_or_arrays(spark, scratch, caplog):
    from tidewater.sources.landing import json_glob_scan
    # reviews made up for the test
    files = {"a.json": '{"review_id": "1", "text": "x\\n y", "other": 1}\n{"stars": 2}\n',
             "b.json": '[{"review_id": "2"}, {"review_id": "2", "text": null}]\n',
             "c.txt": '{"review_id": "3"}\n'}
    for name, text in files.items():
        with open(f"{scratch}/{name}", "w") as f:
            f.write(text)
    with caplog.at_level("INFO", "tidewater"):
        rows = json_glob_scan(spark, {"review": f"{scratch}/*.json"})["review"].collect()
    assert sorted((r.review_id or "", r.text, r.stars) for r in rows if r.review_id != "2") == [
        ("", None, 2.0), ("1", "x\n y", None)]
    assert len(rows) == 4 and "review: 4 rows" in caplog.text
