"""Review denormalisation and review-table reports.

``review`` is the largest table and is skewed (one business holds about a tenth of all reviews),
so reports aggregate reviews per business or user *before* joining the small dimension tables:
partial aggregation absorbs the hot business on the map side and the join then sees one row per
business.  Where reports count "distinct reviews", exact copies (same ``review_id``) collapse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.timetext import parse_local_datetime

WIDE_REVIEW_COLUMNS = ("user_id", "user", "user_avg_stars", "user_useful", "user_review_count",
                       "yelping_since", "business_id", "business", "city", "state",
                       "business_stars", "business_review_count", "review_useful",
                       "review_stars", "date")


def distinct_reviews(review: DataFrame) -> DataFrame:
    """One row per review_id: rows with equal review_id are exact copies, in any columns."""
    return review.distinct()


def review_denormalise(review: DataFrame, business: DataFrame, reviewer: DataFrame) -> DataFrame:
    """Wide review table: each review row joined to its business and reviewer (15 columns).

    Inner joins: reviews whose business or reviewer is missing drop out; repeated review rows
    stay repeated.  Columns are qualified because name, stars, useful and review_count occur in
    more than one input.
    """
    r, b, u = review.alias("r"), business.alias("b"), reviewer.alias("u")
    joined = (r.join(b, F.col("r.business_id") == F.col("b.business_id"), "inner")
              .join(u, F.col("r.user_id") == F.col("u.user_id"), "inner"))
    return joined.select(
        F.col("u.user_id").alias("user_id"), F.col("u.name").alias("user"),
        F.col("u.average_stars").alias("user_avg_stars"), F.col("u.useful").alias("user_useful"),
        F.col("u.review_count").alias("user_review_count"),
        F.col("u.yelping_since").alias("yelping_since"),
        F.col("b.business_id").alias("business_id"), F.col("b.name").alias("business"),
        F.col("b.city").alias("city"), F.col("b.state").alias("state"),
        F.col("b.stars").alias("business_stars"),
        F.col("b.review_count").alias("business_review_count"),
        F.col("r.useful").alias("review_useful"), F.col("r.stars").alias("review_stars"),
        F.col("r.date").alias("date"))


def _per_business(review: DataFrame) -> DataFrame:
    reviews = distinct_reviews(review.select("review_id", "business_id", "stars", "useful",
                                             "date"))
    t = parse_local_datetime(F.col("date"))
    return reviews.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("reviews"), F.avg("stars").alias("avg_stars"),
        F.sum("useful").alias("useful_total"), F.min(t).alias("first_review"),
        F.max(t).alias("last_review"))


def business_review_stats(review: DataFrame, business: DataFrame) -> DataFrame:
    """Per business row: distinct reviews, mean stars, useful votes, first and last review."""
    stats = _per_business(review)
    joined = business.select("business_id", "name").join(stats, "business_id", "left")
    return joined.select(
        "business_id", "name", F.coalesce("reviews", F.lit(0)).cast("bigint").alias("reviews"),
        "avg_stars", F.coalesce("useful_total", F.lit(0)).cast("bigint").alias("useful_total"),
        "first_review", "last_review")


def business_star_histogram(review: DataFrame, business: DataFrame) -> DataFrame:
    """Per business row: distinct reviews at each star rating 1-5 and without stars.

    The pivot values are fixed, so Spark needs no extra pass to find them; ratings outside 1-5
    count in no column but in ``reviews``.
    """
    reviews = distinct_reviews(review.select("review_id", "business_id", "stars"))
    counts = reviews.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        *[F.count(F.when(F.col("stars") == k, F.lit(1))).alias(f"stars_{k}")
          for k in range(1, 6)],
        F.count(F.when(F.col("stars").isNull(), F.lit(1))).alias("no_stars"))
    joined = business.select("business_id", "name").join(counts, "business_id", "left")
    cols = ["reviews"] + [f"stars_{k}" for k in range(1, 6)] + ["no_stars"]
    return joined.select("business_id", "name",
                         *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in cols])


def business_review_count_drift(review: DataFrame, business: DataFrame) -> DataFrame:
    """Stored review_count against the distinct reviews present, per business row."""
    counts = (distinct_reviews(review.select("review_id", "business_id"))
              .groupBy("business_id").agg(F.count(F.lit(1)).alias("observed")))
    joined = business.select("business_id", "review_count").join(counts, "business_id", "left")
    observed = F.coalesce("observed", F.lit(0)).cast("bigint")
    return joined.select("business_id", F.col("review_count").alias("stored_review_count"),
                         observed.alias("observed_reviews"),
                         (F.col("review_count") - observed).alias("difference"))


def reviewer_review_stats(review: DataFrame, reviewer: DataFrame) -> DataFrame:
    """Stored reviewer counts and average next to those recomputed from distinct reviews."""
    per_user = (distinct_reviews(review.select("review_id", "user_id", "business_id", "stars"))
                .groupBy("user_id").agg(F.count(F.lit(1)).alias("observed"),
                                        F.avg("stars").alias("observed_average_stars"),
                                        F.countDistinct("business_id").alias("businesses")))
    joined = reviewer.select("user_id", "review_count", "average_stars").join(
        per_user, "user_id", "left")
    return joined.select(
        "user_id", F.col("review_count").alias("stored_review_count"),
        F.coalesce("observed", F.lit(0)).cast("bigint").alias("observed_reviews"),
        F.col("average_stars").alias("stored_average_stars"), "observed_average_stars",
        F.coalesce("businesses", F.lit(0)).cast("bigint").alias("businesses"))


def review_orphans(review: DataFrame, business: DataFrame, reviewer: DataFrame) -> DataFrame:
    """Distinct reviews whose business or reviewer is missing, with which one."""
    reviews = distinct_reviews(review.select("review_id", "business_id", "user_id"))
    known_b = business.select("business_id", F.lit(True).alias("has_business"))
    known_u = reviewer.select("user_id", F.lit(True).alias("has_user"))
    flagged = (reviews.join(known_b, "business_id", "left").join(known_u, "user_id", "left"))
    no_b = F.col("has_business").isNull()
    no_u = F.col("has_user").isNull()
    missing = (F.when(no_b & no_u, F.lit("both")).when(no_b, F.lit("business"))
               .otherwise(F.lit("user")))
    return flagged.where(no_b | no_u).select("review_id", "business_id", "user_id",
                                            missing.alias("missing"))


def review_exact_duplicates(review: DataFrame) -> DataFrame:
    """review_ids delivered in more than one row, with the number of copies."""
    return (review.groupBy("review_id")
            .agg(F.count(F.lit(1)).alias("copies"), F.first("business_id").alias("business_id"))
            .where(F.col("copies") > 1).select("review_id", "business_id", "copies"))


def state_monthly_reviews(review: DataFrame, business: DataFrame) -> DataFrame:
    """Distinct reviews, mean stars and businesses per (state, calendar month)."""
    reviews = distinct_reviews(review.select("review_id", "business_id", "stars", "date"))
    month = F.trunc(F.to_date(parse_local_datetime(F.col("date"))), "month")
    per_bm = reviews.groupBy("business_id", month.alias("review_month")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("stars").alias("stars_sum"),
        F.count("stars").alias("stars_n"))
    joined = per_bm.join(business.select("business_id", "state"), "business_id", "inner")
    return joined.groupBy("state", "review_month").agg(
        F.sum("n").cast("bigint").alias("reviews"),
        F.try_divide(F.sum("stars_sum"), F.sum("stars_n")).alias("avg_stars"),
        F.count(F.lit(1)).alias("businesses"))


def top_businesses_per_state(review: DataFrame, business: DataFrame, k: int = 10,
                             spread: int = 64) -> DataFrame:
    """The ``k`` most reviewed businesses per state (ties by business_id).

    Two-stage top-k: rank within (state, hash bucket of business_id) first, so a state with most
    businesses is ranked by ``spread`` tasks; the second stage ranks at most ``spread * k`` rows
    per state.  The result is exact.
    """
    counts = (distinct_reviews(review.select("review_id", "business_id"))
              .groupBy("business_id").agg(F.count(F.lit(1)).alias("reviews")))
    ranked = counts.join(business.select("business_id", "name", "state"), "business_id", "inner")
    order = [F.col("reviews").desc(), F.col("business_id").asc()]
    bucket = F.pmod(F.xxhash64("business_id"), F.lit(spread))
    local = (ranked.withColumn("__b", bucket)
             .withColumn("__r", F.row_number().over(
                 Window.partitionBy("state", "__b").orderBy(*order)))
             .where(F.col("__r") <= k))
    final = local.withColumn("review_rank", F.row_number().over(
        Window.partitionBy("state").orderBy(*order)).cast("int"))
    return final.where(F.col("review_rank") <= k).select(
        "state", "review_rank", "business_id", "name", "reviews")


def repeat_reviews_same_business(review: DataFrame) -> DataFrame:
    """(user, business) pairs with two or more distinct reviews, with dates and star spread."""
    reviews = distinct_reviews(review.select("review_id", "user_id", "business_id", "stars",
                                             "date"))
    t = parse_local_datetime(F.col("date"))
    out = reviews.groupBy("user_id", "business_id").agg(
        F.count(F.lit(1)).alias("reviews"), F.min(t).alias("first_date"),
        F.max(t).alias("last_date"), (F.max("stars") - F.min("stars")).alias("star_spread"))
    return out.where(F.col("reviews") >= 2)


def reviewer_tenure_cohorts(review: DataFrame, reviewer: DataFrame) -> DataFrame:
    """Reviewer cohorts by joining year: size, active members, reviews written, mean stars."""
    per_user = (distinct_reviews(review.select("review_id", "user_id", "stars"))
                .groupBy("user_id").agg(F.count(F.lit(1)).alias("n"),
                                        F.sum("stars").alias("stars_sum"),
                                        F.count("stars").alias("stars_n")))
    cohort = F.substring("yelping_since", 1, 4).try_cast("int")
    members = reviewer.select("user_id", cohort.alias("cohort_year"))
    joined = members.join(per_user, "user_id", "left")
    return joined.groupBy("cohort_year").agg(
        F.count(F.lit(1)).alias("reviewers"),
        F.count(F.when(F.col("n") > 0, F.lit(1))).alias("active_reviewers"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("reviews"),
        F.try_divide(F.sum("stars_sum"), F.sum("stars_n")).alias("avg_stars"))


def city_spelling_variants(business: DataFrame) -> DataFrame:
    """Stored city values that share a normal form (trimmed, lower-cased) with another value."""
    normal = F.lower(F.regexp_replace("city", r"(?U)^\s+|\s+$", ""))
    per_value = (business.where(F.col("city").isNotNull())
                 .groupBy(normal.alias("city_normal"), "city")
                 .agg(F.count(F.lit(1)).alias("businesses")))
    variants = (per_value.groupBy("city_normal").agg(F.count(F.lit(1)).alias("values"))
                .where(F.col("values") >= 2).select("city_normal"))
    return per_value.join(variants, "city_normal", "inner").select(
        "city_normal", "city", "businesses")


def category_review_stats(review: DataFrame, business: DataFrame) -> DataFrame:
    """Per category: businesses listing it, their distinct reviews and mean stars."""
    parts = F.transform(F.split("categories", ","), lambda s: F.regexp_replace(
        s, r"(?U)^\s+|\s+$", ""))
    listed = (business.select("business_id", F.explode(parts).alias("category"))
              .where(F.col("category") != "").distinct())
    per_b = (distinct_reviews(review.select("review_id", "business_id", "stars"))
             .groupBy("business_id").agg(F.count(F.lit(1)).alias("n"),
                                         F.sum("stars").alias("stars_sum"),
                                         F.count("stars").alias("stars_n")))
    joined = listed.join(per_b, "business_id", "left")
    return joined.groupBy("category").agg(
        F.count(F.lit(1)).alias("businesses"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("reviews"),
        F.try_divide(F.sum("stars_sum"), F.sum("stars_n")).alias("avg_stars"))


# ------------------------------------------------------------- reference SQL (DuckDB dialect)

_REVIEW_TIME = ("(CASE WHEN regexp_full_match(date, '\\d{4}-\\d{2}-\\d{2}[ T]\\d{2}:\\d{2}:\\d{2}"
                "(\\.\\d{1,6})?') THEN TRY_CAST(replace(date, 'T', ' ') AS TIMESTAMP) END)")
_DISTINCT_REVIEWS = "(SELECT DISTINCT * FROM review)"

REVIEW_DENORMALISE_SQL = """
SELECT u.user_id, u.name AS "user", u.average_stars AS user_avg_stars, u.useful AS user_useful,
       u.review_count AS user_review_count, u.yelping_since, b.business_id,
       b.name AS business, b.city, b.state, b.stars AS business_stars,
       b.review_count AS business_review_count, r.useful AS review_useful,
       r.stars AS review_stars, r.date
FROM review r JOIN business b ON r.business_id = b.business_id
JOIN reviewer u ON r.user_id = u.user_id"""

BUSINESS_REVIEW_STATS_SQL = f"""
SELECT b.business_id, b.name, CAST(count(r.review_id) AS BIGINT) AS reviews,
       avg(r.stars) AS avg_stars, CAST(coalesce(sum(r.useful), 0) AS BIGINT) AS useful_total,
       min({_REVIEW_TIME}) AS first_review, max({_REVIEW_TIME}) AS last_review
FROM business b LEFT JOIN {_DISTINCT_REVIEWS} r ON r.business_id = b.business_id
GROUP BY b.business_id, b.name"""

BUSINESS_REVIEW_COUNT_DRIFT_SQL = f"""
SELECT b.business_id, b.review_count AS stored_review_count,
       CAST(count(r.review_id) AS BIGINT) AS observed_reviews,
       b.review_count - count(r.review_id) AS difference
FROM business b LEFT JOIN {_DISTINCT_REVIEWS} r ON r.business_id = b.business_id
GROUP BY b.business_id, b.review_count"""

REVIEWER_REVIEW_STATS_SQL = f"""
SELECT u.user_id, u.review_count AS stored_review_count,
       CAST(count(r.review_id) AS BIGINT) AS observed_reviews,
       u.average_stars AS stored_average_stars, avg(r.stars) AS observed_average_stars,
       CAST(count(DISTINCT r.business_id) AS BIGINT) AS businesses
FROM reviewer u LEFT JOIN {_DISTINCT_REVIEWS} r ON r.user_id = u.user_id
GROUP BY u.user_id, u.review_count, u.average_stars"""

REVIEW_ORPHANS_SQL = f"""
SELECT review_id, business_id, user_id,
       CASE WHEN nb AND nu THEN 'both' WHEN nb THEN 'business' ELSE 'user' END AS missing
FROM (SELECT r.review_id, r.business_id, r.user_id,
             r.business_id NOT IN (SELECT business_id FROM business
                                   WHERE business_id IS NOT NULL) AS nb,
             r.user_id NOT IN (SELECT user_id FROM reviewer WHERE user_id IS NOT NULL) AS nu
      FROM {_DISTINCT_REVIEWS} r) t
WHERE nb OR nu"""

REVIEW_EXACT_DUPLICATES_SQL = """
SELECT review_id, any_value(business_id) AS business_id, CAST(count(*) AS BIGINT) AS copies
FROM review GROUP BY review_id HAVING count(*) > 1"""

STATE_MONTHLY_REVIEWS_SQL = f"""
SELECT b.state, CAST(date_trunc('month', {_REVIEW_TIME}) AS DATE) AS review_month,
       CAST(count(*) AS BIGINT) AS reviews, avg(r.stars) AS avg_stars,
       CAST(count(DISTINCT r.business_id) AS BIGINT) AS businesses
FROM {_DISTINCT_REVIEWS} r JOIN business b ON r.business_id = b.business_id
GROUP BY 1, 2"""

TOP_BUSINESSES_PER_STATE_SQL = f"""
SELECT state, CAST(review_rank AS INTEGER) AS review_rank, business_id, name, reviews
FROM (SELECT b.state, b.business_id, b.name, CAST(count(*) AS BIGINT) AS reviews,
             row_number() OVER (PARTITION BY b.state ORDER BY count(*) DESC,
                                b.business_id COLLATE "C") AS review_rank
      FROM {_DISTINCT_REVIEWS} r JOIN business b ON r.business_id = b.business_id
      GROUP BY b.state, b.business_id, b.name) t
WHERE review_rank <= 10"""

REPEAT_REVIEWS_SAME_BUSINESS_SQL = f"""
SELECT user_id, business_id, CAST(count(*) AS BIGINT) AS reviews,
       min({_REVIEW_TIME}) AS first_date, max({_REVIEW_TIME}) AS last_date,
       max(stars) - min(stars) AS star_spread
FROM {_DISTINCT_REVIEWS} r GROUP BY user_id, business_id HAVING count(*) >= 2"""

REVIEWER_TENURE_COHORTS_SQL = f"""
SELECT TRY_CAST(substr(u.yelping_since, 1, 4) AS INTEGER) AS cohort_year,
       CAST(count(DISTINCT u.user_id) AS BIGINT) AS reviewers,
       CAST(count(DISTINCT r.user_id) AS BIGINT) AS active_reviewers,
       CAST(count(r.review_id) AS BIGINT) AS reviews, avg(r.stars) AS avg_stars
FROM reviewer u LEFT JOIN {_DISTINCT_REVIEWS} r ON r.user_id = u.user_id
GROUP BY 1"""

CITY_SPELLING_VARIANTS_SQL = """
WITH v AS (SELECT lower(regexp_replace(city, '^\\s+|\\s+$', '', 'g')) AS city_normal, city,
                  CAST(count(*) AS BIGINT) AS businesses
           FROM business WHERE city IS NOT NULL GROUP BY 1, 2)
SELECT city_normal, city, businesses FROM v
WHERE city_normal IN (SELECT city_normal FROM v GROUP BY 1 HAVING count(*) >= 2)"""

CATEGORY_REVIEW_STATS_SQL = f"""
WITH listed AS (SELECT DISTINCT business_id, trim(c) AS category
                FROM (SELECT business_id, unnest(string_split(categories, ',')) AS c
                      FROM business) t
                WHERE trim(c) <> '')
SELECT l.category, CAST(count(DISTINCT l.business_id) AS BIGINT) AS businesses,
       CAST(count(r.review_id) AS BIGINT) AS reviews, avg(r.stars) AS avg_stars
FROM listed l LEFT JOIN {_DISTINCT_REVIEWS} r ON r.business_id = l.business_id
GROUP BY l.category"""

BUSINESS_STAR_HISTOGRAM_SQL = f"""
SELECT b.business_id, b.name, CAST(count(r.review_id) AS BIGINT) AS reviews,
       {", ".join(f"CAST(count(*) FILTER (WHERE r.stars = {k}) AS BIGINT) AS stars_{k}"
                  for k in range(1, 6))},
       CAST(count(*) FILTER (WHERE r.review_id IS NOT NULL AND r.stars IS NULL) AS BIGINT)
           AS no_stars
FROM business b LEFT JOIN {_DISTINCT_REVIEWS} r ON r.business_id = b.business_id
GROUP BY b.business_id, b.name"""
