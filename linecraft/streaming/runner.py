"""Starting streaming queries with a checkpoint and a trigger."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def start_batches(
    df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    output_mode: str = "update",
    available_now: bool = True,
    processing_time: str | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Start ``df`` with a foreachBatch sink.

    ``available_now`` processes what has landed so far and stops (the
    restartable batch-job style); otherwise ``processing_time`` sets a
    periodic trigger for a continuously running job.
    """
    writer = df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def run_until_caught_up(query: StreamingQuery) -> None:
    """Block until the query has processed everything available (and stopped, for availableNow)."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
