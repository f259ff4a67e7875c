"""Stream the topic into the detail archive, one batch-numbered partition per micro-batch."""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rsvpflow.operators.flatten import flatten_detail
from rsvpflow.sinks import write_batch_folder
from rsvpflow.streaming.runner import start_batches

# Receives a stamped micro-batch and its number.
BatchWriter = Callable[[DataFrame, int], None]


def stamp_batch_id(batch: DataFrame, batch_id: int) -> DataFrame:
    """The micro-batch number as a ``bigint`` column."""
    return batch.withColumn("batch_id", F.lit(batch_id).cast("long"))


def start_archive(records: DataFrame, archive_path: str, checkpoint: str,
                  trigger: dict | None = None, writer: BatchWriter | None = None) -> StreamingQuery:
    """Flatten every record and append it to the archive with its batch number.

    No shuffle: parse and flatten are per-record. By default the archive is a
    Parquet table where a replayed batch rewrites only its own ``batch_id``
    partition; ``writer`` can send each stamped batch elsewhere, such as
    ``rsvpflow.sinks.append_documents`` for a document store.
    """
    detail = flatten_detail(records)

    def write(batch: DataFrame, batch_id: int) -> None:
        stamped = stamp_batch_id(batch, batch_id)
        if writer is None:
            write_batch_folder(batch, archive_path, batch_id)
        else:
            writer(stamped, batch_id)

    return start_batches(detail, write, checkpoint, "append", trigger, None)
