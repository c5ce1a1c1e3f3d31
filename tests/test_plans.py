"""Plan shape of every batch job: built-in expressions only, no all-pairs joins."""

import os

import pytest

from tidewater.__main__ import available_jobs

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")
# Jobs that run a stream or fit a model while they are called; their results are read-backs.
EXECUTING = {"event_stream_ingest", "stream_bounded_ingest", "stream_latest_per_key",
             "stream_event_dedup", "stream_topic_throughput", "stream_review_enrich",
             "stream_landing_enrich", "event_round_trip", "review_stars_from_text",
             "review_text_clusters", "review_graph_components", "business_predicted_stars"}


@pytest.mark.parametrize("name", sorted(set(available_jobs()) - EXECUTING))
def test_job_plan_has_no_python_or_all_pairs_steps(spark, data_dir, name):
    df = available_jobs()[name](spark, os.path.join(data_dir, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not [step for step in FORBIDDEN if step in plan]


def test_scans_read_only_the_columns_they_use(spark, data_dir):
    from tidewater import jobs
    plan = jobs.business_review_stats(spark, os.path.join(data_dir, "sf0.01")) \
        ._jdf.queryExecution().executedPlan().toString()
    review_scan = [line for line in plan.split("\n") if "review.parquet" in line]
    assert review_scan and all("text" not in line.split("ReadSchema")[-1]
                               for line in review_scan)
