"""When a business's ratings changed most, and from which level to which.

Every moment at which a business was reviewed splits its reviews into earlier and later ones.  The sums
on both sides come from running totals over the months of a business, so that the reviews of a very
popular one are scanned by many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.timetext import parse_local_datetime
from tidewater.operators.reviews import distinct_reviews
from tidewater.operators.sequence import ordered_scan

EQUAL = 0.000001  # strengths this close count as equal


def business_rating_shifts(review: DataFrame, least_reviews: int = 10) -> DataFrame:
    """The strongest shift of each business with ``least_reviews`` or more on both sides of a moment.

    With a reviews before and b from the moment on, the strength is a*b/(a+b) times the squared
    difference of mean stars: the part of the ratings' variation that the split explains.  The
    earliest of equally strong moments is taken.
    """
    rows = distinct_reviews(review.select("review_id", "business_id", "stars", "date")).select(
        "business_id", "stars", parse_local_datetime(F.col("date")).alias("shift_at")).where(
        "business_id is not null and stars is not null and shift_at is not null")
    moments = rows.groupBy("business_id", "shift_at").agg(F.count("*").alias("n"),
                                                          F.sum("stars").alias("sum"))
    month = F.year("shift_at") * 12 + F.month("shift_at")
    running = ordered_scan(moments, ["business_id"], ["shift_at"], month,
                           running_sum={"n": "n_upto", "sum": "sum_upto"})
    totals = moments.groupBy("business_id").agg(F.sum("n").alias("n_all"), F.sum("sum").alias("sum_all"))
    before, sum_before = F.col("n_upto") - F.col("n"), F.col("sum_upto") - F.col("sum")
    split = running.join(totals, "business_id").select(
        "business_id", "shift_at", before.alias("reviews_before"),
        (F.col("n_all") - before).alias("reviews_after"), sum_before.alias("sum_before"),
        (F.col("sum_all") - sum_before).alias("sum_after")).where(
        (F.col("reviews_before") >= least_reviews) & (F.col("reviews_after") >= least_reviews)).select(
        "business_id", "shift_at", "reviews_before", "reviews_after",
        F.try_divide("sum_before", "reviews_before").alias("stars_before"),
        F.try_divide("sum_after", "reviews_after").alias("stars_after"))
    a, b = F.col("reviews_before"), F.col("reviews_after")
    gap = F.col("stars_before") - F.col("stars_after")
    rated = split.withColumn("strength", F.try_divide(a * b, a + b) * gap * gap)
    greatest = rated.groupBy("business_id").agg(F.max("strength").alias("greatest"))
    shift = F.struct("shift_at", "reviews_before", "reviews_after", "stars_before", "stars_after")
    return rated.join(greatest, "business_id").where(F.col("strength") >= F.col("greatest") - EQUAL) \
        .groupBy("business_id").agg(F.min(shift).alias("shift")).select("business_id", "shift.*")


# ------------------------------------------------------------- reference SQL (DuckDB dialect)

BUSINESS_RATING_SHIFTS_SQL = r"""
WITH r AS (SELECT business_id, stars, CASE WHEN regexp_full_match(date,
             '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
             THEN TRY_CAST(replace(date, 'T', ' ') AS TIMESTAMP) END AS t
           FROM (SELECT DISTINCT * FROM review) d WHERE stars IS NOT NULL AND business_id IS NOT NULL),
m AS (SELECT DISTINCT business_id, t FROM r WHERE t IS NOT NULL),
s AS (SELECT m.business_id, m.t, count(*) FILTER (r.t < m.t) AS a, count(*) FILTER (r.t >= m.t) AS b,
             avg(r.stars) FILTER (r.t < m.t) AS x, avg(r.stars) FILTER (r.t >= m.t) AS y
      FROM m JOIN r ON r.business_id = m.business_id AND r.t IS NOT NULL GROUP BY ALL),
v AS (SELECT *, a * b / (a + b) * (x - y) * (x - y) AS strength FROM s WHERE a >= 10 AND b >= 10),
w AS (SELECT *, max(strength) OVER (PARTITION BY business_id) AS greatest FROM v)
SELECT business_id, t AS shift_at, a AS reviews_before, b AS reviews_after, x AS stars_before,
       y AS stars_after
FROM w WHERE strength >= greatest - 0.000001
QUALIFY row_number() OVER (PARTITION BY business_id ORDER BY t) = 1"""
