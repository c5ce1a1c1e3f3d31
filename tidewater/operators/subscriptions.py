"""Subscription enrichment: de-duplicate, price, tier and join subscriptions to devices.

The enrichment's unit of work is the *distinct* row over a de-duplication key that includes the
source timestamp: rows differing only in ``uid`` collapse, rows differing in time do not.  Gold is
the fan-out inner join of distinct subscriptions and distinct devices on a non-null user id.

Reports over gold never build the fan-out: they aggregate each side per user first and multiply
counts, so a user with many rows on both sides costs one row per (user, group), not their product.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.plans import (KNOWN_PLANS, PRICE_TYPE, is_known_plan, plan_importance,
                                       plan_importance_sql, plan_price, plan_price_sql,
                                       register_sql_importance_function)
from tidewater.functions.timetext import utc_date
from tidewater.operators.relational import sql_over_views
from tidewater.operators.sequence import ordered_scan

DEVICE_KEY = ("user_id", "model", "dt_current_timestamp")
SUBSCRIPTION_KEY = ("user_id", "plan", "status", "dt_current_timestamp")

SILVER_COLUMNS = ("subscription_user_id", "subscription_plan", "subscription_price",
                  "subscription_status", "subscription_importance", "subscription_event_time",
                  "device_user_id", "device_model", "device_event_time")
GOLD_COLUMNS = ("plan", "price", "importance", "model", "event_time", "date")


def distinct_devices(device: DataFrame) -> DataFrame:
    """Distinct (user_id, model, dt_current_timestamp)."""
    return device.select(*DEVICE_KEY).distinct()


def distinct_subscriptions(subscription: DataFrame) -> DataFrame:
    """Distinct (user_id, plan, status, dt_current_timestamp)."""
    return subscription.select(*SUBSCRIPTION_KEY).distinct()


def clean_devices(device: DataFrame) -> DataFrame:
    """Distinct devices with the silver column names."""
    return distinct_devices(device).select(
        F.col("user_id").alias("device_user_id"),
        F.col("model").alias("device_model"),
        F.col("dt_current_timestamp").alias("device_event_time"))


def clean_subscriptions(subscription: DataFrame) -> DataFrame:
    """Distinct subscriptions, priced and tiered, with the silver column names."""
    return distinct_subscriptions(subscription).select(
        F.col("user_id").alias("subscription_user_id"),
        F.col("plan").alias("subscription_plan"),
        plan_price("plan").alias("subscription_price"),
        F.col("status").alias("subscription_status"),
        plan_importance("plan").alias("subscription_importance"),
        F.col("dt_current_timestamp").alias("subscription_event_time"))


def subscription_device_join(subscriptions: DataFrame, devices: DataFrame) -> DataFrame:
    """Silver: many-to-many inner join on user; NULL users never match."""
    joined = subscriptions.join(
        devices, subscriptions["subscription_user_id"] == devices["device_user_id"], "inner")
    return joined.select(*SILVER_COLUMNS)


def enrich(subscription: DataFrame, device: DataFrame) -> DataFrame:
    """Silver rows from landing subscription and device rows."""
    return subscription_device_join(clean_subscriptions(subscription), clean_devices(device))


def gold_from_silver(silver: DataFrame, as_of=None, with_date: bool = True) -> DataFrame:
    """Gold: plan, price, importance, model, event_time (processing time or ``as_of``), date.

    ``date`` is the UTC calendar date of ``event_time``.
    """
    event_time = (F.lit(as_of).cast("timestamp") if as_of is not None
                  else F.current_timestamp())
    gold = silver.select(
        F.col("subscription_plan").alias("plan"),
        F.col("subscription_price").cast(PRICE_TYPE).alias("price"),
        F.col("subscription_importance").alias("importance"),
        F.col("device_model").alias("model"),
        event_time.alias("event_time"))
    if with_date:
        gold = gold.withColumn("date", utc_date("event_time"))
    return gold


# ------------------------------------------------------------------------------ SQL over views

PRICED_SUBSCRIPTIONS_QUERY = f"""
SELECT subscription_user_id, subscription_plan,
       {plan_price_sql("subscription_plan")} AS subscription_price, subscription_status,
       fn_subscription_importance(subscription_plan) AS subscription_importance,
       subscription_event_time
FROM vw_subscription"""


def query_landing_views(subscription: DataFrame, device: DataFrame,
                        query: str = PRICED_SUBSCRIPTIONS_QUERY) -> DataFrame:
    """Result of a SQL statement over the distinct landing rows.

    It can read ``vw_device`` and ``vw_subscription`` and call
    ``fn_subscription_importance(plan)``; by default it prices and tiers every subscription.
    """
    spark = subscription.sparkSession
    register_sql_importance_function(spark)
    subscriptions = clean_subscriptions(subscription).drop("subscription_price",
                                                           "subscription_importance")
    return sql_over_views(spark, {"vw_device": clean_devices(device),
                                  "vw_subscription": subscriptions}, query)


# ---------------------------------------------------------------------------- device in use

def subscription_device_as_of(subscription: DataFrame, device: DataFrame) -> DataFrame:
    """Each distinct subscription with the device its user had when it was recorded.

    That is the user's latest device not after the subscription; of devices with the same time, the
    one with the least model.  Subscriptions without one keep null device columns.  A user's rows
    are scanned in blocks of a day, so a user with very many rows is spread over tasks.
    """
    at = "dt_current_timestamp"
    devices = (device.where(F.col("user_id").isNotNull() & F.col(at).isNotNull())
               .groupBy("user_id", at).agg(F.min("model").alias("model"))
               .select("user_id", at, F.lit(False).alias("subscribes"),
                       F.struct(at, "model").alias("device")))
    rows = distinct_subscriptions(subscription).withColumn("subscribes", F.lit(True))
    scanned = ordered_scan(rows.unionByName(devices, allowMissingColumns=True), ["user_id"],
                           [at, "subscribes"], F.floor(F.col(at) / 86_400_000),
                           max_before={"device": "used"})
    return scanned.where("subscribes").select(
        "user_id", "plan", "status", at, plan_price("plan").alias("price"),
        plan_importance("plan").alias("importance"), F.col("used.model").alias("model"),
        F.col(f"used.{at}").alias("device_timestamp"))


# ---------------------------------------------------------------- reports over the enrichment

def _device_counts_per_user(device: DataFrame) -> DataFrame:
    return (distinct_devices(device).where(F.col("user_id").isNotNull())
            .groupBy("user_id").agg(F.count(F.lit(1)).alias("devices")))


def plan_tier_revenue(subscription: DataFrame, device: DataFrame) -> DataFrame:
    """Gold rows and summed price per importance tier, without building the fan-out.

    Each distinct subscription contributes one gold row per distinct device of its user.
    """
    subs = (distinct_subscriptions(subscription).where(F.col("user_id").isNotNull())
            .select("user_id", plan_price("plan").alias("price"),
                    plan_importance("plan").alias("importance")))
    per_user_tier = subs.groupBy("user_id", "importance").agg(
        F.count(F.lit(1)).alias("subs"), F.sum("price").alias("price_sum"))
    joined = per_user_tier.join(_device_counts_per_user(device), "user_id")
    return joined.groupBy("importance").agg(
        F.sum(F.col("subs") * F.col("devices")).cast("bigint").alias("gold_rows"),
        F.sum(F.col("price_sum") * F.col("devices")).cast("decimal(14,2)").alias("revenue"))


def subscriber_device_models(subscription: DataFrame, device: DataFrame) -> DataFrame:
    """Gold rows and distinct users per (plan, model); plan and model compare exactly."""
    subs = (distinct_subscriptions(subscription).where(F.col("user_id").isNotNull())
            .groupBy("user_id", "plan").agg(F.count(F.lit(1)).alias("subs")))
    devs = (distinct_devices(device).where(F.col("user_id").isNotNull())
            .groupBy("user_id", "model").agg(F.count(F.lit(1)).alias("devs")))
    pairs = subs.join(devs, "user_id")
    out = pairs.groupBy("plan", "model").agg(
        F.sum(F.col("subs") * F.col("devs")).cast("bigint").alias("gold_rows"),
        F.count(F.lit(1)).alias("users"))
    return out.select("plan", "model", plan_importance("plan").alias("importance"),
                      plan_price("plan").alias("price"), "gold_rows", "users")


def subscriber_fanout(subscription: DataFrame, device: DataFrame) -> DataFrame:
    """Per user with both sides: distinct subscriptions, devices, their product and revenue."""
    subs = (distinct_subscriptions(subscription).where(F.col("user_id").isNotNull())
            .groupBy("user_id").agg(F.count(F.lit(1)).alias("subscriptions"),
                                    F.sum(plan_price("plan")).alias("price_sum")))
    joined = subs.join(_device_counts_per_user(device), "user_id")
    return joined.select(
        "user_id", "subscriptions", "devices",
        (F.col("subscriptions") * F.col("devices")).cast("bigint").alias("gold_rows"),
        (F.col("price_sum") * F.col("devices")).cast("decimal(18,2)").alias("revenue"))


def enrichment_unmatched(subscription: DataFrame, device: DataFrame) -> DataFrame:
    """Distinct subscriptions and devices that produce no gold row, with the reason."""
    subs = distinct_subscriptions(subscription)
    devs = distinct_devices(device)
    sub_users = subs.where(F.col("user_id").isNotNull()).select("user_id").distinct()
    dev_users = devs.where(F.col("user_id").isNotNull()).select("user_id").distinct()
    reason = F.when(F.col("user_id").isNull(), F.lit("null_user")).otherwise(F.lit("no_match"))
    has_user = F.col("user_id").isNotNull()

    def lost(rows: DataFrame, other_users: DataFrame) -> DataFrame:
        # rows without a user never match; joined, they would all meet in one task
        return rows.where(~has_user).unionByName(
            rows.where(has_user).join(other_users, "user_id", "left_anti"))

    lost_subs = lost(subs, dev_users).select(
        F.lit("subscription").alias("side"), "user_id", "plan", "status",
        F.lit(None).cast("string").alias("model"), "dt_current_timestamp",
        reason.alias("reason"))
    lost_devs = lost(devs, sub_users).select(
        F.lit("device").alias("side"), "user_id", F.lit(None).cast("string").alias("plan"),
        F.lit(None).cast("string").alias("status"), "model", "dt_current_timestamp",
        reason.alias("reason"))
    return lost_subs.unionByName(lost_devs)


def plan_value_audit(subscription: DataFrame) -> DataFrame:
    """Every raw plan value: raw rows, distinct subscriptions, price, tier and whether known."""
    per_key = subscription.groupBy(*SUBSCRIPTION_KEY).agg(F.count(F.lit(1)).alias("n"))
    out = per_key.groupBy("plan").agg(F.sum("n").cast("bigint").alias("raw_rows"),
                                      F.count(F.lit(1)).alias("distinct_subscriptions"))
    return out.select("plan", "raw_rows", "distinct_subscriptions",
                      plan_price("plan").alias("price"),
                      plan_importance("plan").alias("importance"),
                      is_known_plan("plan").alias("known"))


def subscription_status_by_plan(subscription: DataFrame) -> DataFrame:
    """Distinct subscriptions and distinct users per (plan, status)."""
    out = distinct_subscriptions(subscription).groupBy("plan", "status").agg(
        F.count(F.lit(1)).alias("subscriptions"), F.countDistinct("user_id").alias("users"))
    return out.select("plan", "status", plan_importance("plan").alias("importance"),
                      "subscriptions", "users")


def device_model_reach(device: DataFrame) -> DataFrame:
    """Per model: distinct devices, distinct owners, and platforms seen on any of its rows."""
    reach = distinct_devices(device).groupBy("model").agg(
        F.count(F.lit(1)).alias("devices"), F.countDistinct("user_id").alias("users"))
    platforms = (device.select("model", "platform").where(F.col("platform").isNotNull())
                 .distinct().groupBy("model").agg(F.count(F.lit(1)).alias("platforms")))
    joined = reach.join(platforms, reach["model"].eqNullSafe(platforms["model"]), "left")
    return joined.select(reach["model"], "devices", "users",
                         F.coalesce(F.col("platforms"), F.lit(0)).cast("bigint")
                         .alias("platforms"))


def payment_method_revenue(subscription: DataFrame) -> DataFrame:
    """List value of distinct subscriptions per (payment_method, payment_term)."""
    keyed = subscription.select(*SUBSCRIPTION_KEY, "payment_method", "payment_term").distinct()
    return keyed.groupBy("payment_method", "payment_term").agg(
        F.count(F.lit(1)).alias("subscriptions"),
        F.sum(plan_price("plan")).cast("decimal(18,2)").alias("list_value"),
        F.countDistinct("user_id").alias("users"))


# ------------------------------------------------------------- reference SQL (DuckDB dialect)
# Each statement states a report's result over views named after the raw tables; the tests
# compare the report with it.

_PRICE = plan_price_sql("plan")
_TIER = plan_importance_sql("plan")
_DISTINCT = """
WITH d AS (SELECT DISTINCT user_id, model, dt_current_timestamp FROM device),
     s AS (SELECT DISTINCT user_id, plan, status, dt_current_timestamp FROM subscription)"""

PLAN_TIER_REVENUE_SQL = f"""{_DISTINCT}
SELECT {_TIER} AS importance, CAST(count(*) AS BIGINT) AS gold_rows,
       CAST(sum({_PRICE}) AS DECIMAL(14,2)) AS revenue
FROM s JOIN d ON s.user_id = d.user_id
GROUP BY 1"""

SUBSCRIBER_DEVICE_MODELS_SQL = f"""{_DISTINCT}
SELECT s.plan AS plan, d.model AS model, {plan_importance_sql("s.plan")} AS importance,
       {plan_price_sql("s.plan")} AS price, CAST(count(*) AS BIGINT) AS gold_rows,
       CAST(count(DISTINCT s.user_id) AS BIGINT) AS users
FROM s JOIN d ON s.user_id = d.user_id
GROUP BY s.plan, d.model"""

SUBSCRIBER_FANOUT_SQL = f"""{_DISTINCT},
     sc AS (SELECT user_id, count(*) AS subscriptions, sum({_PRICE}) AS price_sum
            FROM s WHERE user_id IS NOT NULL GROUP BY user_id),
     dc AS (SELECT user_id, count(*) AS devices FROM d WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT sc.user_id, CAST(subscriptions AS BIGINT) AS subscriptions,
       CAST(devices AS BIGINT) AS devices, CAST(subscriptions * devices AS BIGINT) AS gold_rows,
       CAST(price_sum * devices AS DECIMAL(18,2)) AS revenue
FROM sc JOIN dc ON sc.user_id = dc.user_id"""

ENRICHMENT_UNMATCHED_SQL = f"""{_DISTINCT}
SELECT 'subscription' AS side, user_id, plan, status, CAST(NULL AS VARCHAR) AS model,
       dt_current_timestamp,
       CASE WHEN user_id IS NULL THEN 'null_user' ELSE 'no_match' END AS reason
FROM s WHERE user_id IS NULL OR user_id NOT IN (SELECT user_id FROM d WHERE user_id IS NOT NULL)
UNION ALL
SELECT 'device', user_id, NULL, NULL, model, dt_current_timestamp,
       CASE WHEN user_id IS NULL THEN 'null_user' ELSE 'no_match' END
FROM d WHERE user_id IS NULL OR user_id NOT IN (SELECT user_id FROM s WHERE user_id IS NOT NULL)"""

PLAN_VALUE_AUDIT_SQL = f"""
SELECT plan, CAST(sum(n) AS BIGINT) AS raw_rows,
       CAST(count(*) AS BIGINT) AS distinct_subscriptions, {_PRICE} AS price,
       {_TIER} AS importance, coalesce(plan IN ({", ".join("'" + p + "'" for p in KNOWN_PLANS)}),
                                      false) AS known
FROM (SELECT user_id, plan, status, dt_current_timestamp, count(*) AS n
      FROM subscription GROUP BY ALL) t
GROUP BY plan"""

SUBSCRIPTION_STATUS_BY_PLAN_SQL = f"""{_DISTINCT}
SELECT plan, status, {_TIER} AS importance, CAST(count(*) AS BIGINT) AS subscriptions,
       CAST(count(DISTINCT user_id) AS BIGINT) AS users
FROM s GROUP BY plan, status"""

DEVICE_MODEL_REACH_SQL = f"""{_DISTINCT},
     r AS (SELECT model, count(*) AS devices, count(DISTINCT user_id) AS users
           FROM d GROUP BY model),
     p AS (SELECT model, count(DISTINCT platform) AS platforms FROM device GROUP BY model)
SELECT r.model, CAST(devices AS BIGINT) AS devices, CAST(users AS BIGINT) AS users,
       CAST(coalesce(platforms, 0) AS BIGINT) AS platforms
FROM r LEFT JOIN p ON r.model IS NOT DISTINCT FROM p.model"""

PAYMENT_METHOD_REVENUE_SQL = f"""
SELECT payment_method, payment_term, CAST(count(*) AS BIGINT) AS subscriptions,
       CAST(sum({_PRICE}) AS DECIMAL(18,2)) AS list_value,
       CAST(count(DISTINCT user_id) AS BIGINT) AS users
FROM (SELECT DISTINCT user_id, plan, status, dt_current_timestamp, payment_method,
                      payment_term FROM subscription) t
GROUP BY payment_method, payment_term"""

SQL_OVER_VIEWS_SQL = f"""
SELECT DISTINCT user_id, plan, {plan_price_sql("plan")} AS price, status,
       {plan_importance_sql("plan")} AS importance, dt_current_timestamp
FROM subscription"""

SUBSCRIPTION_DEVICE_AS_OF_SQL = f"""
WITH s AS (SELECT DISTINCT user_id, plan, status, dt_current_timestamp FROM subscription),
     d AS (SELECT user_id, dt_current_timestamp AS device_timestamp, min(model) AS model
           FROM device GROUP BY ALL)
SELECT s.*, {plan_price_sql("s.plan")} AS price, {plan_importance_sql("s.plan")} AS importance,
       d.model, d.device_timestamp
FROM s ASOF LEFT JOIN d
ON s.user_id = d.user_id AND s.dt_current_timestamp >= d.device_timestamp"""
