"""Businesses whose reviewers overlap most, for "people who reviewed this also reviewed".

Pairs of businesses are counted through their common reviewers, all of them, however many businesses
a reviewer rated.  A reviewer's businesses are dealt into slots of about ``PER_SLOT``, and every pair
of slots is a join key of its own, so the pairs of one busy reviewer spread over many tasks; counts are
combined before they are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PER_SLOT = 256


def shared_reviewers(review: DataFrame, per_slot: int = PER_SLOT) -> DataFrame:
    """(a, b, n_a, n_b, shared) for businesses a < b with common reviewers, and the reviewers of each."""
    visits = review.where("user_id is not null and business_id is not null").select(
        "user_id", "business_id").distinct()
    # Sizes join the visits, as there are far fewer of them than pairs.
    visits = visits.join(visits.groupBy("business_id").agg(F.count("*").alias("n")), "business_id")
    slots = visits.groupBy("user_id").agg(F.ceil(F.count("*") / per_slot).cast("int").alias("slots")) \
        .where("slots > 1")
    placed = visits.join(slots, "user_id", "left").withColumn(
        "slots", F.coalesce("slots", F.lit(1))).withColumn(
        "slot", F.pmod(F.xxhash64("business_id"), F.col("slots")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("slots") - 1)).alias("other")
    left = placed.select("user_id", F.col("business_id").alias("a"), F.col("n").alias("n_a"),
                         F.col("slot").alias("i"), other).withColumnRenamed("other", "j")
    right = placed.select("user_id", F.col("business_id").alias("b"), F.col("n").alias("n_b"),
                          F.col("slot").alias("j"), other).withColumnRenamed("other", "i")
    return left.join(right, ["user_id", "i", "j"]).where("a < b").groupBy(
        "a", "b", "n_a", "n_b").agg(F.count("*").alias("shared"))


def business_also_reviewed(review: DataFrame, top: int = 10, per_slot: int = PER_SLOT) -> DataFrame:
    """For each business, the ``top`` others by overlap: common reviewers among those of either.

    Ties go to more common reviewers, then to the smaller id.
    """
    rated = shared_reviewers(review, per_slot).withColumn(
        "overlap", F.col("shared") / (F.col("n_a") + F.col("n_b") - F.col("shared")))
    pair = lambda one, other: F.struct(F.col(one).alias("business_id"),
                                       F.col(other).alias("other_business_id"))
    both = rated.select(F.explode(F.array(pair("a", "b"), pair("b", "a"))).alias("pair"), "shared",
                        "overlap")
    best = Window.partitionBy("business_id").orderBy(F.desc("overlap"), F.desc("shared_reviewers"),
                                                     "other_business_id")
    # The limit on the rank is applied before the rows are shuffled as well.
    return both.select("pair.*", F.col("shared").alias("shared_reviewers"), "overlap").withColumn(
        "rank", F.row_number().over(best)).where(F.col("rank") <= top).select(
        "business_id", "rank", "other_business_id", "shared_reviewers", "overlap")


# ------------------------------------------------------------- reference SQL (DuckDB dialect)

BUSINESS_ALSO_REVIEWED_SQL = """
WITH v AS (SELECT DISTINCT business_id AS b, user_id AS u FROM review
           WHERE business_id IS NOT NULL AND user_id IS NOT NULL),
n AS (SELECT b, count(*) AS reviewers FROM v GROUP BY b),
p AS (SELECT x.b, y.b AS other, count(*) AS shared FROM v x JOIN v y ON x.u = y.u AND x.b <> y.b
      GROUP BY 1, 2),
o AS (SELECT p.b, other, shared, shared / (n.reviewers + m.reviewers - shared) AS overlap
      FROM p JOIN n ON n.b = p.b JOIN n m ON m.b = other)
SELECT b AS business_id, CAST(r AS INTEGER) AS rank, other AS other_business_id,
       CAST(shared AS BIGINT) AS shared_reviewers, overlap
FROM (SELECT *, row_number() OVER (PARTITION BY b ORDER BY overlap DESC, shared DESC, other) AS r
      FROM o) t WHERE r <= 10"""
