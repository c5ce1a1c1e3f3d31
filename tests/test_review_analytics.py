import math
import os

import pytest
from pyspark.sql import functions as F

from tidewater.operators import review_sketches, reviews
from tidewater.sources.tables import read_table


@pytest.fixture(scope="module")
def review(spark, data_dir):
    return read_table(spark, os.path.join(data_dir, "sf0.01"), "review")


def test_distinct_reviewer_estimates_are_exact_when_small_and_close_otherwise(spark, review):
    exact = {r.business_id: r.n for r in review.groupBy("business_id")
             .agg(F.countDistinct("user_id").alias("n")).collect()}
    est = {r.business_id: r.reviewers_estimate for r in
           review_sketches.approx_distinct_reviewers_per_business(review).collect()}
    assert est.keys() == exact.keys()
    for b, n in exact.items():
        if n < 100:
            assert est[b] == n
        else:
            assert abs(est[b] - n) <= 0.05 * n


def test_length_quantiles_are_within_one_percent_of_rank(spark, review):
    rows = reviews.distinct_reviews(review).select("stars", F.char_length("text").alias("len"))
    lengths = {}
    for r in rows.collect():
        lengths.setdefault(r.stars, []).append(r.len)
    for r in review_sketches.approx_review_length_quantiles(review).collect():
        values = sorted(lengths[r.stars])
        assert r.reviews == len(values)
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * len(values))
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * len(values) + 1


def test_heavy_businesses_are_exactly_those_over_the_threshold(spark, review):
    total = review.count()
    exact = {r.business_id: r["count"] for r in review.groupBy("business_id").count().collect()}
    got = {r.business_id: r for r in review_sketches.approx_heavy_businesses(review).collect()}
    for b, n in exact.items():
        if n >= 0.01 * total:
            assert b in got
        if n < 0.009 * total:
            assert b not in got
    for b, r in got.items():
        assert abs(r.reviews_estimate - exact[b]) <= 0.001 * total
        assert abs(r.share_estimate - r.reviews_estimate / total) < 1e-12


def test_top_k_per_state_equals_a_single_window(spark, data_dir):
    from pyspark.sql import Window
    tables = os.path.join(data_dir, "sf0.01")
    review = read_table(spark, tables, "review")
    business = read_table(spark, tables, "business")
    got = reviews.top_businesses_per_state(review, business, k=3, spread=4).collect()
    counts = (reviews.distinct_reviews(review).groupBy("business_id").count()
              .join(business, "business_id"))
    w = Window.partitionBy("state").orderBy(F.desc("count"), "business_id")
    want = counts.withColumn("r", F.row_number().over(w)).where("r <= 3").collect()
    assert sorted((r.state or "", r.review_rank, r.business_id) for r in got) == \
        sorted((r.state or "", r.r, r.business_id) for r in want)


def test_sketches_hold_on_tables_with_nulls_and_repeats(spark, data_dir):
    tables = os.path.join(data_dir, "odd")
    if not os.path.isdir(tables):
        pytest.skip("no odd tables")
    review = read_table(spark, tables, "review")
    test_distinct_reviewer_estimates_are_exact_when_small_and_close_otherwise(spark, review)
    test_length_quantiles_are_within_one_percent_of_rank(spark, review)
    test_heavy_businesses_are_exactly_those_over_the_threshold(spark, review)


def test_busy_reviewers_are_split_without_losing_pairs(spark, data_dir):
    from tidewater.operators.review_overlap import business_also_reviewed
    # Made-up visits: one user reviewed nearly everything, a few reviewed some.
    rows = [("busy", f"b{k}") for k in range(90)] + [("u", f"b{k}") for k in range(0, 90, 7)]
    rows += [("w", "b7"), ("w", "b14"), ("w", "b14"), (None, "b1"), ("x", "lone")]
    visits = spark.createDataFrame(rows, "user_id string, business_id string")
    own = {}
    for u, b in rows:
        own.setdefault(b, set()).update({u} - {None})
    want = set()
    for b, users in own.items():
        found = sorted((-len(users & o) / len(users | o), -len(users & o), x) for x, o in own.items()
                       if x != b and users & o)[:10]
        want |= {(b, k + 1, x, -n, -o) for k, (o, n, x) in enumerate(found)}
    for per_slot in (256, 8):
        got = business_also_reviewed(visits, per_slot=per_slot).collect()
        assert set(map(tuple, got)) == want and len(got) == len(want)
