"""The review denormalisation job: three inputs in, the fifteen-column wide table out.

Input row counts come from Parquet footers (no scan of the data); the result's row count is
gathered by an observation while the caller's own action computes it, so no extra job runs.
"""

from __future__ import annotations

import logging
import threading

from pyspark.sql import DataFrame, Observation

from tidewater.operators import reviews
from tidewater.operators.relational import observe_count

log = logging.getLogger(__name__)


def review_denormalise_counted(review: DataFrame, business: DataFrame,
                               reviewer: DataFrame) -> tuple[DataFrame, dict[str, int],
                                                             Observation]:
    """The wide table, the input row counts, and an observation of the result's row count.

    ``observation.get["rows"]`` is available once an action on the returned frame completed.
    """
    counts = {name: df.count() for name, df in
              (("review", review), ("business", business), ("reviewer", reviewer))}
    for name, n in counts.items():
        log.info("input %s: %d rows", name, n)
    wide, observation = observe_count(reviews.review_denormalise(review, business, reviewer),
                                      "wide_review")
    return wide, counts, observation


def _report_when_computed(observation: Observation) -> None:
    # Observation.get blocks until an action on the observed frame has completed.
    log.info("result wide_review: %d rows", observation.get["rows"])


def review_denormalise(review: DataFrame, business: DataFrame,
                       reviewer: DataFrame) -> DataFrame:
    """The wide table; input counts are logged now, the result's once a caller computes it."""
    wide, _, observation = review_denormalise_counted(review, business, reviewer)
    threading.Thread(target=_report_when_computed, args=(observation,), daemon=True).start()
    return wide
