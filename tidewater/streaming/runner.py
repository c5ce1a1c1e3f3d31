"""Running streaming queries: to the end of the available input, or until a deadline."""

from __future__ import annotations

import logging
import time

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

log = logging.getLogger(__name__)


def _stop_between_batches(query: StreamingQuery) -> None:
    """Let the batch at work finish and be committed, then stop."""
    done = lambda: (query.lastProgress or {}).get("batchId")
    last = done()
    while query.isActive and query.status["isTriggerActive"] and done() == last:
        time.sleep(0.05)
    query.stop()


def run(writer: DataStreamWriter, checkpoint: str, deadline_seconds: float | None = None,
        available_now: bool = True, processing_time: str = "1 second") -> StreamingQuery:
    """Start a query and wait for it.

    ``available_now`` processes what is present at start and then stops by itself; otherwise
    the query polls every ``processing_time``.  After ``deadline_seconds`` the batch at work is
    finished and the query stopped, so a restart goes on from whole batches.  A source error
    stops the query and is raised here.
    """
    writer = writer.option("checkpointLocation", checkpoint)
    writer = (writer.trigger(availableNow=True) if available_now
              else writer.trigger(processingTime=processing_time))
    query = writer.start()
    try:
        if deadline_seconds is None:
            query.awaitTermination()
        else:
            finished = query.awaitTermination(deadline_seconds)
            if not finished:
                log.info("deadline of %ss reached; stopping %s", deadline_seconds, query.id)
                _stop_between_batches(query)
    finally:
        if query.isActive:
            query.stop()
    error = query.exception()
    if error is not None:
        raise error
    return query
