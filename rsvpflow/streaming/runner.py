"""Starting micro-batch queries and waiting on them together."""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

# The live trigger: one micro-batch every 20 seconds.
LIVE_TRIGGER = {"processingTime": "20 seconds"}
# Process everything available now in micro-batches, then stop (backfills, tests).
DRAIN_TRIGGER = {"availableNow": True}


def start_batches(
    stream: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    output_mode: str = "append",
    trigger: dict | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Hand each micro-batch and its number to ``write_batch``.

    The checkpoint records offsets and state, so after a stop the query
    resumes where it was and batch numbers continue; a batch that failed
    half-way is replayed with the same number and the same input.
    """
    writer = (
        stream.writeStream.foreachBatch(write_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or LIVE_TRIGGER))
    )
    if name:
        writer = writer.queryName(name)
    return writer.start()


def await_all(queries: list[StreamingQuery]) -> None:
    """Wait until every query ends; if one fails, stop the others and raise its error."""
    pending = list(queries)
    try:
        while pending:
            for q in list(pending):
                if q.awaitTermination(1):
                    pending.remove(q)
                    err = q.exception()
                    if err is not None:
                        raise err
    finally:
        for q in pending:
            q.stop()
