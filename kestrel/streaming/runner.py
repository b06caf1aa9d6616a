"""Running streaming queries to completion and stopping them."""

from __future__ import annotations

import time

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def run_available(writer: DataStreamWriter) -> StreamingQuery:
    """Process everything available now (in as many micro-batches as the
    source's per-batch cap needs), then stop."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")
    return query


def run_first_batches(writer: DataStreamWriter, batches: int = 1,
                      timeout_seconds: float = 600.0) -> StreamingQuery:
    """Start the query and stop it once ``batches`` micro-batches committed.

    The stop may interrupt a later batch half-way; a restart with the same
    checkpoint replays it.
    """
    query = writer.trigger(processingTime="0 seconds").start()
    deadline = time.monotonic() + timeout_seconds
    try:
        while time.monotonic() < deadline:
            if query.exception() is not None:
                raise RuntimeError(f"streaming query failed: {query.exception()}")
            progress = query.recentProgress
            done = [p for p in progress if p.get("batchId", -1) >= batches - 1]
            if done or not query.isActive:
                break
            time.sleep(0.05)
        else:
            raise TimeoutError(f"no {batches} micro-batches committed within {timeout_seconds:g} s")
    finally:
        query.stop()
    return query
