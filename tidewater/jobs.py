"""Job entry points: each takes ``(spark, tables_dir)`` and returns the job's result DataFrame.

``tables_dir`` holds the raw tables as ``{name}.parquet``.  Jobs that write (zones, catalog
tables, checkpoints) write under a fresh folder below the session's checkpoint root, so reruns
never collide and inputs are never touched, unless a lasting target is named.
"""

from __future__ import annotations

import secrets
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import (catalog, consumers, event_profiles, landing_audit, processing_delay,
                                 rating_shifts, recommendations, relational, review_graph,
                                 review_overlap, review_sketches, review_text, reviews, topics)
from tidewater.operators import subscriptions as subs
from tidewater.plans import catalog_loads, event_publish, medallion, review_job
from tidewater.session import new_run_dir
from tidewater.sources.sinks import overwrite_sink
from tidewater.sources.tables import read_table, table_path
from tidewater.streaming import enrichment as stream_enrichment
from tidewater.streaming import sessions
from tidewater.streaming import topics as stream_topics
from tidewater.streaming.schemas import WIDE_REVIEW_SCHEMA
from tidewater.streaming.sources import table_stream


def _tables(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, tables_dir, n) for n in names]


# ------------------------------------------------------------------ subscription enrichment

def medallion_refresh(spark: SparkSession, tables_dir: str, as_of=None,
                      zone_root: str = "") -> DataFrame:
    """Full refresh of bronze, silver and gold from the landing rows; gold read back."""
    device, subscription = _tables(spark, tables_dir, "device", "subscription")
    return medallion.medallion_refresh(spark, device, subscription,
                                       zone_root or new_run_dir(spark, "medallion"), as_of)


def hourly_refresh_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold as the hourly scheduled refresh leaves it after replaying every landing hour."""
    device, subscription = _tables(spark, tables_dir, "device_hourly", "subscription_hourly")
    return medallion.hourly_refresh_replay(spark, device, subscription,
                                           new_run_dir(spark, "hourly"))


def plan_tier_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold rows and summed price per importance tier: the enrichment's check figures."""
    device, subscription = _tables(spark, tables_dir, "device", "subscription")
    return subs.plan_tier_revenue(subscription, device)


def subscriber_device_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which device models subscribers use: gold rows and distinct users per plan and model."""
    device, subscription = _tables(spark, tables_dir, "device", "subscription")
    return subs.subscriber_device_models(subscription, device)


def subscriber_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user with both sides: subscriptions, devices and the gold rows their product makes."""
    device, subscription = _tables(spark, tables_dir, "device", "subscription")
    return subs.subscriber_fanout(subscription, device)


def enrichment_unmatched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct subscriptions and devices the enrichment join drops, with the reason."""
    device, subscription = _tables(spark, tables_dir, "device", "subscription")
    return subs.enrichment_unmatched(subscription, device)


def subscription_device_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The device each subscriber used when a subscription was recorded, for revenue per model."""
    device, subscription = _tables(spark, tables_dir, "device", "subscription")
    return subs.subscription_device_as_of(subscription, device)


def sql_over_views(spark: SparkSession, tables_dir: str,
                   query: str = subs.PRICED_SUBSCRIPTIONS_QUERY) -> DataFrame:
    """A SQL statement over the cleaned landing rows; by default, subscriptions with price and tier."""
    device, subscription = _tables(spark, tables_dir, "device", "subscription")
    return subs.query_landing_views(subscription, device, query)


def plan_value_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw plan value with its rows, distinct subscriptions, price, tier and whether known."""
    (subscription,) = _tables(spark, tables_dir, "subscription")
    return subs.plan_value_audit(subscription)


def subscription_status_by_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct subscriptions and users per plan and status (blocked ones reach gold too)."""
    (subscription,) = _tables(spark, tables_dir, "subscription")
    return subs.subscription_status_by_plan(subscription)


def device_model_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per device model: distinct devices, owners and platforms."""
    (device,) = _tables(spark, tables_dir, "device")
    return subs.device_model_reach(device)


def payment_method_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List value of distinct subscriptions per payment method and term."""
    (subscription,) = _tables(spark, tables_dir, "subscription")
    return subs.payment_method_revenue(subscription)


def catalog_ingest(spark: SparkSession, tables_dir: str, runs: int = 1, database: str = "",
                   location: str = "") -> DataFrame:
    """Append the landing rows to typed catalog tables ``runs`` times; count them.

    The tables of ``database`` keep what earlier runs appended; without a name they are new.
    """
    device, subscription = _tables(spark, tables_dir, "device", "subscription")
    database = database or f"landing_{uuid.uuid4().hex[:10]}"
    return catalog_loads.catalog_ingest(spark, device, subscription, database, runs,
                                        location or new_run_dir(spark, database))


def catalog_enrich_append(spark: SparkSession, tables_dir: str, runs: int = 1,
                          as_of=None, database: str = "", location: str = "") -> DataFrame:
    """Catalog ingest, then the batch's enriched rows appended to ``plans``; plans read back."""
    device, subscription = _tables(spark, tables_dir, "device", "subscription")
    database = database or f"landing_{uuid.uuid4().hex[:10]}"
    return catalog_loads.catalog_enrich_append(spark, device, subscription, database, runs,
                                               as_of, location or new_run_dir(spark, database))


# ------------------------------------------------------------------------- landing audits

def _landing(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    device, subscription = _tables(spark, tables_dir, "device", "subscription")
    return {"device": device, "subscription": subscription}


def scan_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the landing input is split: rows per landing file of each table."""
    return landing_audit.scan_profile(_landing(spark, tables_dir))


def landing_file_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing file: rows, exact repeats, uid-only copies, null users and times."""
    return landing_audit.landing_file_audit(_landing(spark, tables_dir))


def load_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per landing load: time, previous load, rows added, running total."""
    return landing_audit.load_history(_landing(spark, tables_dir))


def landing_late_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing files that arrived more than an hour after their objects were produced."""
    return landing_audit.landing_late_files(_landing(spark, tables_dir))


def load_retention(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Keep the device loads a 7-day retention of full refreshes keeps; written to a new path."""
    (device,) = _tables(spark, tables_dir, "device")
    kept = landing_audit.load_retention(device, "device", as_of)
    target = new_run_dir(spark, "retained_device")
    overwrite_sink(kept, target)
    return spark.read.schema(device.schema).parquet(target)


# ---------------------------------------------------------------------------------- reviews

def review_denormalise(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The wide review table; input row counts are logged, the result's when it is computed."""
    review, business, reviewer = _tables(spark, tables_dir, "review", "business", "reviewer")
    return review_job.review_denormalise(review, business, reviewer)


def business_review_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per business: distinct reviews, mean stars, useful votes, first and last review."""
    review, business = _tables(spark, tables_dir, "review", "business")
    return reviews.business_review_stats(review, business)


def business_star_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per business: distinct reviews at each star rating and without stars."""
    review, business = _tables(spark, tables_dir, "review", "business")
    return reviews.business_star_histogram(review, business)


def business_review_count_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored business review counts against the distinct reviews present."""
    review, business = _tables(spark, tables_dir, "review", "business")
    return reviews.business_review_count_drift(review, business)


def reviewer_review_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per reviewer: stored counts and average next to recomputed ones."""
    review, reviewer = _tables(spark, tables_dir, "review", "reviewer")
    return reviews.reviewer_review_stats(review, reviewer)


def review_orphans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews the wide table loses because their business or reviewer is missing."""
    review, business, reviewer = _tables(spark, tables_dir, "review", "business", "reviewer")
    return reviews.review_orphans(review, business, reviewer)


def review_exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews delivered more than once, with the number of copies."""
    (review,) = _tables(spark, tables_dir, "review")
    return reviews.review_exact_duplicates(review)


def state_monthly_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct reviews, mean stars and businesses per state and month."""
    review, business = _tables(spark, tables_dir, "review", "business")
    return reviews.state_monthly_reviews(review, business)


def top_businesses_per_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most reviewed businesses in each state."""
    review, business = _tables(spark, tables_dir, "review", "business")
    return reviews.top_businesses_per_state(review, business)


def repeat_reviews_same_business(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users who reviewed the same business more than once."""
    (review,) = _tables(spark, tables_dir, "review")
    return reviews.repeat_reviews_same_business(review)


def business_also_reviewed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each business, the ten others whose reviewers overlap most with its own."""
    return review_overlap.business_also_reviewed(*_tables(spark, tables_dir, "review"))


def business_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten open businesses that each reviewer would probably like and has not reviewed."""
    return recommendations.business_recommendations(*_tables(spark, tables_dir, "review", "business",
                                                             "reviewer"))


def business_rating_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The moment at which each business's ratings changed most, with the levels around it."""
    return rating_shifts.business_rating_shifts(*_tables(spark, tables_dir, "review"))


def reviewer_tenure_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviewer cohorts by joining year: size, activity, reviews and ratings."""
    review, reviewer = _tables(spark, tables_dir, "review", "reviewer")
    return reviews.reviewer_tenure_cohorts(review, reviewer)


def city_spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City values that differ only in case or surrounding white space."""
    (business,) = _tables(spark, tables_dir, "business")
    return reviews.city_spelling_variants(business)


def category_review_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per business category: businesses, distinct reviews and mean stars."""
    review, business = _tables(spark, tables_dir, "review", "business")
    return reviews.category_review_stats(review, business)


def preview_rows(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Any ten review rows, for a quick look."""
    (review,) = _tables(spark, tables_dir, "review")
    return relational.preview_rows(review, n)


def approx_distinct_reviewers_per_business(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate of distinct reviewers per business, exact for small ones."""
    (review,) = _tables(spark, tables_dir, "review")
    return review_sketches.approx_distinct_reviewers_per_business(review)


def approx_review_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 50/90/99th percentile review length per star rating."""
    (review,) = _tables(spark, tables_dir, "review")
    return review_sketches.approx_review_length_quantiles(review)


def approx_heavy_businesses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Businesses holding at least 1% of all reviews, for skew planning."""
    (review,) = _tables(spark, tables_dir, "review")
    return review_sketches.approx_heavy_businesses(review)


def review_graph_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected groups of reviewers and businesses linked by reviews."""
    (review,) = _tables(spark, tables_dir, "review")
    return review_graph.review_graph_components(review)


def review_stars_from_text(spark: SparkSession, tables_dir: str,
                           model_path: str = "") -> DataFrame:
    """Held-out star predictions; the fitted model and its accuracy are kept."""
    (review,) = _tables(spark, tables_dir, "review")
    return review_text.review_stars_from_text(review,
                                              model_path or new_run_dir(spark, "star_model"))


def business_predicted_stars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per business: stored against text-predicted mean stars, scored with the saved model."""
    (review,) = _tables(spark, tables_dir, "review")
    return review_text.business_predicted_stars(review, new_run_dir(spark, "star_model"))


def review_text_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Theme clusters of review text, with each theme's strongest words."""
    (review,) = _tables(spark, tables_dir, "review")
    return review_text.review_text_clusters(review)


# ---------------------------------------------------------------------------- topic copies

def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    (topic_log,) = _tables(spark, tables_dir, "topic_log")
    return topics.event_decode(topic_log)


def event_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed thirteen-field user events, one per valid message of the topic copy."""
    return _events(spark, tables_dir)


def event_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages that are not valid UTF-8 JSON objects, with their raw values."""
    (topic_log,) = _tables(spark, tables_dir, "topic_log")
    return topics.event_quarantine(topic_log)


def event_pseudonymise(spark: SparkSession, tables_dir: str, secret: str = "") -> DataFrame:
    """Events for analysts, without personal data, written to a table of their own.

    Without a secret a new one is drawn and forgotten, so tokens of two runs cannot be linked.
    """
    target = new_run_dir(spark, "pseudonymous_events")
    rows = topics.event_pseudonymise(_events(spark, tables_dir), secret or secrets.token_hex(32))
    overwrite_sink(rows, target)
    return spark.read.schema(rows.schema).parquet(target)


def event_time_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded events' dates and times in their wire text form."""
    return topics.event_time_text(_events(spark, tables_dir))


def event_dedup_by_uuid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One event per topic and uuid, dropping producer re-sends."""
    return topics.event_dedup_by_uuid(_events(spark, tables_dir))


def event_user_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user on the main topic: events, first and last time, countries."""
    return topics.event_user_activity(topics.event_dedup_by_uuid(_events(spark, tables_dir)))


def event_user_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current profile per event user, without anything from before their latest delete."""
    (topic_log,) = _tables(spark, tables_dir, "topic_log")
    return event_profiles.event_user_profiles(
        topics.event_dedup_by_uuid(topics.event_decode(topic_log)), topic_log)


def event_field_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic and event field: how many decoded events lack it."""
    return topics.event_field_nulls(_events(spark, tables_dir))


def approx_distinct_event_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact events and estimated distinct users per topic and day."""
    return topics.approx_distinct_event_users(_events(spark, tables_dir))


def latest_per_key(spark: SparkSession, tables_dir: str,
                   topic: str = topics.COMPACTED_TOPIC) -> DataFrame:
    """Compacted view of the keyed topic: newest message per key, deletes removing keys."""
    (topic_log,) = _tables(spark, tables_dir, "topic_log")
    return topics.latest_per_key(topic_log, topic)


def compaction_summary(spark: SparkSession, tables_dir: str,
                       topic: str = topics.COMPACTED_TOPIC) -> DataFrame:
    """Per partition of the keyed topic: messages, keys, live and deleted keys."""
    (topic_log,) = _tables(spark, tables_dir, "topic_log")
    return topics.compaction_summary(topic_log, topic)


def topic_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition: messages, keyed, deletes, valid, invalid, bytes, time range."""
    (topic_log,) = _tables(spark, tables_dir, "topic_log")
    return topics.topic_profile(topic_log)


def partition_offset_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition: offset range, gaps and copied rows."""
    (topic_log,) = _tables(spark, tables_dir, "topic_log")
    return topics.partition_offset_audit(topic_log)


def event_lateness_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition: how often and how far broker time runs backwards."""
    (topic_log,) = _tables(spark, tables_dir, "topic_log")
    return topics.event_lateness_profile(topic_log)


def delivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each producer send as delivered (with its position) or failed."""
    (send_attempts,) = _tables(spark, tables_dir, "send_attempts")
    return consumers.delivery_report(send_attempts, _events(spark, tables_dir))


def send_failure_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day of sending: attempts, events, delivered, failed and re-sent."""
    (send_attempts,) = _tables(spark, tables_dir, "send_attempts")
    return consumers.send_failure_report(send_attempts, _events(spark, tables_dir))


def consumer_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per consumer group and partition: committed position, log end and lag."""
    offsets, topic_log = _tables(spark, tables_dir, "consumer_offsets", "topic_log")
    return consumers.consumer_lag(offsets, topic_log)


def consumer_group_lag_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per consumer group and topic: partitions, never committed, total and max lag."""
    return consumers.consumer_group_lag_totals(consumer_lag(spark, tables_dir))


def consumer_commit_cadence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per consumer group and partition: commits and the gaps between them."""
    (offsets,) = _tables(spark, tables_dir, "consumer_offsets")
    return consumers.consumer_commit_cadence(offsets)


def consumer_processing_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long each group took to process the messages of each partition and day."""
    return processing_delay.consumer_processing_delay(
        *_tables(spark, tables_dir, "consumer_offsets", "topic_log"))


def consumer_commit_rewinds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Commits that moved a consumer group's position backwards."""
    (offsets,) = _tables(spark, tables_dir, "consumer_offsets")
    return consumers.consumer_commit_rewinds(offsets)


def stream_publish(spark: SparkSession, tables_dir: str, topic: str = "user-events-copy",
                   partitions: int = 4, keyed: bool = False) -> DataFrame:
    """Publish the main topic's decoded events to a new topic copy and read it back decoded."""
    events = _events(spark, tables_dir).where(F.col("topic") == topics.MAIN_TOPIC)
    return event_publish.publish_and_read_back(events, new_run_dir(spark, "topic"), topic,
                                               partitions, keyed)


# ------------------------------------------------------------------------ metastore extracts

def _meta(spark: SparkSession, tables_dir: str) -> list[DataFrame]:
    return _tables(spark, tables_dir, "meta_dbs", "meta_tbls", "meta_sds", "meta_columns")


def catalog_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tables of the database named default, from metastore extracts."""
    dbs, tbls, _, _ = _meta(spark, tables_dir)
    return catalog.catalog_tables(dbs, tbls)


def catalog_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Storage descriptors of the default database's tables."""
    dbs, tbls, sds, _ = _meta(spark, tables_dir)
    return catalog.catalog_locations(dbs, tbls, sds)


def catalog_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns of the default database's tables, in position order."""
    dbs, tbls, sds, cols = _meta(spark, tables_dir)
    return catalog.catalog_columns(dbs, tbls, sds, cols)


def catalog_database_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per metastore database: tables, views and declared columns."""
    dbs, tbls, sds, cols = _meta(spark, tables_dir)
    return catalog.catalog_database_summary(dbs, tbls, sds, cols)


# ---------------------------------------------------------------------------------- streams

def _stream_dirs(spark: SparkSession, name: str) -> dict[str, str]:
    root = new_run_dir(spark, name)
    return {"out": f"{root}/out", "quarantine": f"{root}/quarantine",
            "checkpoint": f"{root}/checkpoint", "root": root}


def event_stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the topic copy into a typed events table (exactly once per message)."""
    dirs = _stream_dirs(spark, "event_ingest")
    stream_topics.ingest_events(spark, table_path(tables_dir, "topic_log"), dirs["out"],
                                dirs["quarantine"], dirs["checkpoint"])
    return stream_topics.read_events(spark, dirs["out"])


def stream_bounded_ingest(spark: SparkSession, tables_dir: str,
                          deadline_seconds: float = 100.0) -> DataFrame:
    """Ingest what is there and what arrives until the deadline, then stop between batches."""
    dirs = _stream_dirs(spark, "bounded_ingest")
    stream_topics.ingest_events(spark, table_path(tables_dir, "topic_log"), dirs["out"],
                                dirs["quarantine"], dirs["checkpoint"],
                                deadline_seconds=deadline_seconds, available_now=False)
    return stream_topics.read_events(spark, dirs["out"])


def stream_latest_per_key(spark: SparkSession, tables_dir: str,
                          topic: str = topics.COMPACTED_TOPIC) -> DataFrame:
    """The compacted view maintained by a stream over the topic copy."""
    dirs = _stream_dirs(spark, "compacted_view")
    stream_topics.compacted_view(spark, table_path(tables_dir, "topic_log"), dirs["out"],
                                 dirs["checkpoint"], topic)
    return stream_topics.read_compacted_view(spark, dirs["out"])


def stream_event_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events with re-sends dropped on the stream, each (topic, uuid) once."""
    dirs = _stream_dirs(spark, "event_dedup")
    stream_topics.dedup_events(spark, table_path(tables_dir, "topic_log"), dirs["out"],
                               dirs["checkpoint"])
    return stream_topics.read_dedup(spark, dirs["out"])


def stream_user_sessions(spark: SparkSession, tables_dir: str,
                         gap_seconds: float = 1800) -> DataFrame:
    """Sessions of the main topic's users, as a stream over the topic copy leaves them."""
    dirs = _stream_dirs(spark, "user_sessions")
    sessions.user_sessions(spark, table_path(tables_dir, "topic_log"), dirs["out"],
                           dirs["checkpoint"], float(gap_seconds))
    return sessions.read_sessions(spark, dirs["out"])


def stream_topic_throughput(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-minute message counts from the stream: final minutes plus those still open."""
    dirs = _stream_dirs(spark, "throughput")
    stream_topics.topic_throughput(spark, table_path(tables_dir, "topic_log"), dirs["out"],
                                   dirs["checkpoint"])
    final = spark.read.schema(stream_topics.THROUGHPUT_SCHEMA).parquet(dirs["out"])
    return final.unionByName(stream_topics.open_minutes(spark, dirs["checkpoint"]))


def stream_review_enrich(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The wide review table built by a stream of reviews against static dimensions."""
    business, reviewer = _tables(spark, tables_dir, "business", "reviewer")
    dirs = _stream_dirs(spark, "review_enrich")
    stream_enrichment.review_enrich(table_stream(spark, tables_dir, "review"), business,
                                    reviewer, dirs["out"], dirs["checkpoint"])
    return spark.read.schema(WIDE_REVIEW_SCHEMA).parquet(dirs["out"])


def stream_landing_enrich(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Priced subscriber-device pairs appended as landing rows stream in."""
    dirs = _stream_dirs(spark, "landing_enrich")
    files = stream_topics.FILES_PER_BATCH
    stream_enrichment.landing_enrich(table_stream(spark, tables_dir, "device", files),
                                     table_stream(spark, tables_dir, "subscription", files),
                                     dirs["out"], f"{dirs['root']}/seen", dirs["checkpoint"])
    return stream_enrichment.read_landing_pairs(spark, dirs["out"])


def event_round_trip(spark: SparkSession, tables_dir: str, topic: str = "user-events-replay",
                     partitions: int = 4) -> DataFrame:
    """Publish the main topic's events to a topic copy, then consume that copy as a stream."""
    events = _events(spark, tables_dir).where(F.col("topic") == topics.MAIN_TOPIC)
    root = new_run_dir(spark, "round_trip")
    event_publish.publish(events, f"{root}/topic", topic, partitions)
    stream_topics.ingest_events(spark, f"{root}/topic", f"{root}/events", f"{root}/quarantine",
                                f"{root}/checkpoint")
    return stream_topics.read_events(spark, f"{root}/events")
