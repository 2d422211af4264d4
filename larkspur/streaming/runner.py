"""Starting, draining and inspecting streaming queries."""

from __future__ import annotations

import logging

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

log = logging.getLogger("larkspur.streaming")


def with_trigger(writer: DataStreamWriter, interval: str | None) -> DataStreamWriter:
    """``interval`` such as ``"5 seconds"`` runs continuously; ``None`` processes what is
    available now (in bounded micro-batches) and stops."""
    if interval:
        return writer.trigger(processingTime=interval)
    return writer.trigger(availableNow=True)


def drain(query: StreamingQuery) -> StreamingQuery:
    """Wait for an ``availableNow`` query to finish; re-raise its failure, if any."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
    for progress in query.recentProgress:
        metrics = progress.get("observedMetrics") if isinstance(progress, dict) else None
        if metrics:
            log.info("batch %s metrics %s", progress.get("batchId"), metrics)
    return query
