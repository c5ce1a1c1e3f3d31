"""Recommendations: which businesses a reviewer would like among those not yet reviewed.

Two steps, as scoring every reviewer against every business would grow with their product:

1. Candidates are the businesses that share most reviewers with one the reviewer has been to, and the
   most reviewed businesses of all.  Both lists have a fixed length.
2. A matrix factorisation of all visits ranks them.  Stars above ``NEUTRAL`` speak for a business,
   stars below it against it.

Reviewers without reviews get the most reviewed businesses, without a score.
"""

from __future__ import annotations

from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.operators.review_overlap import business_also_reviewed
from tidewater.operators.sequence import ordered_scan
from tidewater.session import checkpoint_root

NEUTRAL = 2.5
FACTORS = 16
VISITS_PER_BLOCK = 1_000_000


def _numbered(visits: DataFrame, name: str, number: str) -> DataFrame:
    """(name, number): the distinct ids, numbered from 1 in their order, as the model needs them."""
    ids = visits.select(name).distinct()
    return ordered_scan(ids, [], [name], F.substring(name, 1, 2), row_number=number).withColumn(
        number, F.col(number).cast("int"))


def fit_tastes(rated: DataFrame, seed: int = 11) -> tuple[DataFrame, DataFrame]:
    """(user, taste) and (item, traits), whose products say how well the two fit.

    ``rated`` has one row per user and item, both numbered, with a liking.
    """
    n = rated.count()
    if not n:
        unknown = F.lit(None).cast("array<float>")
        return rated.select("user", unknown.alias("taste")), rated.select("item", unknown.alias("traits"))
    blocks = 10 + n // VISITS_PER_BLOCK
    model = ALS(rank=FACTORS, maxIter=10, regParam=0.05, alpha=5.0, implicitPrefs=True, seed=seed,
                userCol="user", itemCol="item", ratingCol="liking", numUserBlocks=blocks,
                numItemBlocks=blocks).fit(rated)
    return (model.userFactors.select(F.col("id").alias("user"), F.col("features").alias("taste")),
            model.itemFactors.select(F.col("id").alias("item"), F.col("features").alias("traits")))


def _fit(taste: Column, traits: Column) -> Column:
    return sum((taste[k] * traits[k] for k in range(1, FACTORS)), taste[0] * traits[0])


def _scored(offers: Column) -> Column:
    """The offers as parallel lists, which take a fraction of the room of a row for each."""
    return F.struct(offers["item"].alias("item"), offers["reviewers"].alias("reviewers"),
                    F.transform(offers["traits"], lambda t: _fit(F.col("taste"), t)).alias("score"))


def business_recommendations(review: DataFrame, business: DataFrame, reviewer: DataFrame,
                             top: int = 10, related: int = 20, popular: int = 50) -> DataFrame:
    """(user_id, rank, business_id, score): up to ``top`` open businesses for each reviewer.

    None of them has a review by that reviewer.  Ties go to the more reviewed business, then to the
    smaller id.
    """
    checkpoint_root(review.sparkSession)
    visits = review.where("user_id is not null and business_id is not null").groupBy(
        "user_id", "business_id").agg(F.max("stars").alias("stars")).checkpoint()
    users = _numbered(visits, "user_id", "user").checkpoint()
    places = _numbered(visits, "business_id", "item").checkpoint()
    liking = F.coalesce(F.col("stars") - NEUTRAL, F.lit(0.5)).cast("float")
    rated = visits.join(users, "user_id").join(places, "business_id").select(
        "user", "item", liking.alias("liking")).checkpoint()
    tastes, traits = fit_tastes(rated)
    is_open = business.where("is_open = 1").select("business_id").distinct()
    offers = rated.groupBy("item").agg(F.count("*").alias("reviewers")).join(
        places.join(is_open, "business_id"), "item").join(traits, "item").select(
        "item", F.struct("item", "reviewers", "traits").alias("offer")).checkpoint()

    # Numbers stand for ids from here on, in the same order.
    near = business_also_reviewed(rated.select(F.col("user").alias("user_id"), F.col("item").alias(
        "business_id")), related).select(F.col("business_id").alias("visited"),
                                         F.col("other_business_id").alias("item"))
    near = near.join(offers, "item").groupBy("visited").agg(F.collect_list("offer").alias("offers"))
    most_reviewed = offers.orderBy(F.desc("offer.reviewers"), "item").limit(popular)
    favourites = most_reviewed.agg(F.collect_list("offer").alias("offers")).scalar()

    people = reviewer.where("user_id is not null").select("user_id").distinct().join(
        users, "user_id", "left").checkpoint()
    known = people.where("user is not null").join(tastes, "user").select("user", "taste")
    by_visit = rated.join(known, "user").join(near, F.col("item") == F.col("visited"), "left").select(
        "user", F.col("item").alias("seen"), _scored(F.col("offers")).alias("scored"))
    by_popularity = known.withColumn("offers", favourites).select(
        "user", F.lit(None).cast("int").alias("seen"), _scored(F.col("offers")).alias("scored"))
    # All that concerns a reviewer is shuffled once; a visit also rules out its own business.
    gathered = by_visit.unionByName(by_popularity).repartition("user")
    options = F.concat(
        F.coalesce(F.arrays_zip("scored.item", "scored.reviewers", "scored.score"), F.array()),
        F.array(F.struct(F.col("seen").alias("item"), F.lit(None).cast("long").alias("reviewers"),
                         F.lit(None).cast("float").alias("score"))))
    unseen = gathered.select("user", "seen", F.inline(options)).where("item is not null").groupBy(
        "user", "item").agg(F.max("reviewers").alias("reviewers"), F.max("score").alias("score"),
                            F.max(F.coalesce(F.col("seen") == F.col("item"), F.lit(False))).alias("been")) \
        .where("not been")
    best = Window.partitionBy("user").orderBy(F.desc_nulls_last("score"), F.desc("reviewers"), "item")
    ranked = unseen.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top).join(
        people, "user").select("user_id", "rank", "item", F.col("score").cast("double").alias("score"))
    newcomers = people.where("user is null").withColumn("offers", favourites).select(
        "user_id", F.posexplode("offers.item").alias("rank", "item")).where(F.col("rank") < top).select(
        "user_id", (F.col("rank") + 1).alias("rank"), "item", F.lit(None).cast("double").alias("score"))
    return ranked.unionByName(newcomers).join(places, "item").select(
        "user_id", "rank", "business_id", "score")
