"""Sketch-based review reports: cheap on the skewed review table because every sketch merges
map-side (one partial state per task and group), so a hot business never lands whole in a task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.operators.reviews import distinct_reviews


def approx_distinct_reviewers_per_business(review: DataFrame,
                                           lg_entries: int = 14) -> DataFrame:
    """Per business: a theta-sketch estimate of its distinct reviewers.

    The sketch keeps a 64-bit hash of each reviewer up to ``2 ** lg_entries`` of them, so counts
    below that are exact; beyond it the relative standard error is about 0.8%.
    """
    return review.groupBy("business_id").agg(
        F.theta_sketch_estimate(F.theta_sketch_agg("user_id", lg_entries))
        .alias("reviewers_estimate"))


def approx_review_length_quantiles(review: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per stars value: exact distinct reviews and approximate 50/90/99th length percentiles.

    Length is counted in Unicode code points over the whole text.  The quantile summaries merge
    map-side; their rank error is at most ``reviews / accuracy``.
    """
    lengths = distinct_reviews(review.select("review_id", "stars",
                                             F.char_length("text").alias("len")))
    q = F.percentile_approx("len", [0.5, 0.9, 0.99], accuracy)
    out = lengths.groupBy("stars").agg(F.count(F.lit(1)).alias("reviews"), q.alias("q"))
    return out.select("stars", "reviews", F.col("q")[0].cast("int").alias("p50"),
                      F.col("q")[1].cast("int").alias("p90"),
                      F.col("q")[2].cast("int").alias("p99"))


def approx_heavy_businesses(review: DataFrame, threshold: float = 0.01,
                            support: float = 0.009) -> DataFrame:
    """Businesses with at least ``threshold`` of all review rows, with their counts.

    A frequent-items summary (at ``support`` < ``threshold``, so no business at the threshold
    is missed) proposes at most ``1 / support`` candidates; only those are then counted, against
    a broadcast of that bounded candidate set.
    """
    ids = review.select("business_id")
    total = ids.count()
    if total == 0:
        return ids.select("business_id", F.lit(0).cast("bigint").alias("reviews_estimate"),
                          F.lit(0.0).alias("share_estimate")).limit(0)
    candidates = (ids.freqItems(["business_id"], support)
                  .select(F.explode("business_id_freqItems").alias("business_id")))
    counts = (ids.join(F.broadcast(candidates), "business_id", "left_semi")
              .groupBy("business_id").agg(F.count(F.lit(1)).alias("reviews_estimate")))
    heavy = counts.where(F.col("reviews_estimate") >= F.lit(threshold * total))
    return heavy.select("business_id", "reviews_estimate",
                        (F.col("reviews_estimate") / F.lit(float(total))).alias("share_estimate"))
