"""Recommendations over made-up tastes: each group of people goes to its own group of places."""

import random
import re
from collections import Counter

import pytest

from tidewater.operators.recommendations import business_recommendations


@pytest.fixture(scope="module")
def town(spark):
    draw = random.Random(3)
    seen, later = [], {}
    for k in range(240):
        own = draw.sample([f"g{k % 6}-{n:02d}" for n in range(14)], 7)
        later[f"u{k:03d}"] = own.pop()
        seen += [(f"u{k:03d}", b, 5.0) for b in own]
        seen += [(f"u{k:03d}", f"mall{n}", 3.0) for n in range(12) if draw.random() < 0.5]
    seen += [seen[0], ("u000", "shut", 5.0), ("u006", "shut", 5.0), (None, "g0-00", 1.0),
             ("u001", None, 1.0), ("stranger", "g1-01", None)]
    review = spark.createDataFrame(seen, "user_id string, business_id string, stars double")
    places = sorted({b for _, b, _ in seen if b})
    business = spark.createDataFrame([(b, int(b != "shut")) for b in places] + [("unvisited", 1)],
                                     "business_id string, is_open long")
    reviewer = spark.createDataFrame([(u,) for u in later] + [("newcomer",), ("newcomer",), (None,)],
                                     "user_id string")
    got = business_recommendations(review, business, reviewer, top=5).collect()
    return seen, later, got


def test_recommendations_find_more_later_visits_than_the_most_popular_places(town):
    seen, later, got = town
    been = {(u, b) for u, b, _ in seen}
    popular = [b for b, _ in Counter(b for _, b in been if b).most_common()]
    by_popularity = sum(b in [p for p in popular if (u, p) not in been][:5] for u, b in later.items())
    listed = {(r.user_id, r.business_id) for r in got}
    assert sum(x in listed for x in later.items()) > max(2 * by_popularity, len(later) // 3)


def test_recommendations_are_new_open_and_ranked(town):
    seen, later, got = town
    assert not {(r.user_id, r.business_id) for r in got} & {(u, b) for u, b, _ in seen}
    assert "shut" not in {r.business_id for r in got}
    assert {r.user_id for r in got} == {*later, "newcomer"}
    for u in (*later, "newcomer"):
        rows = sorted((r.rank, r.business_id, r.score) for r in got if r.user_id == u)
        assert [r[0] for r in rows] == [1, 2, 3, 4, 5] and len({r[1] for r in rows}) == 5
        scores = [r[2] for r in rows]
        assert scores == [None] * 5 if u == "newcomer" else scores == sorted(scores, reverse=True)


def test_no_reviews_give_no_recommendations(spark):
    empty = spark.createDataFrame([], "user_id string, business_id string, stars double, is_open long")
    assert business_recommendations(empty, empty, empty).count() == 0


def test_visits_are_not_shuffled_with_the_traits_of_related_places(spark):
    rows = [(f"u{k}", f"b{n}", 4.0, 1) for k in range(6) for n in range(k, k + 3)]
    seen = spark.createDataFrame(rows, "user_id string, business_id string, stars double, is_open long")
    plan = business_recommendations(seen, seen, seen)._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    moved = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    assert moved and not [m for m in moved if "user" in m and "offers#" in m]
