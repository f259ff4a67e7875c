"""Running response counts kept as streaming state, published as a changelog or a keyed table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rsvpflow.operators.counts import response_counts
from rsvpflow.operators.flatten import flatten_detail
from rsvpflow.schemas import COUNT_KEYS
from rsvpflow.sinks.files import COMPACT_EVERY
from rsvpflow.sinks import mark_newest_batch, overwrite_batches, read_latest, write_version_compacting
from rsvpflow.streaming.archive import BatchWriter, stamp_batch_id
from rsvpflow.streaming.runner import start_batches


def running_counts(records: DataFrame) -> DataFrame:
    """The count per key since the stream began, as a streaming aggregation.

    Each micro-batch is partially aggregated per task, shuffled once on the
    seven keys and merged into the state store; in update mode only the keys
    the batch touched are emitted, with their new totals. Only the seven key
    leaves are parsed.
    """
    return response_counts(flatten_detail(records, COUNT_KEYS))


def start_changelog(records: DataFrame, changelog_path: str, checkpoint: str,
                    trigger: dict | None = None, writer: BatchWriter | None = None) -> StreamingQuery:
    """Append each touched key's new total with the micro-batch number.

    By default to a Parquet table partitioned by ``batch_id``, with a marker of
    the newest batch that dashboard queries read instead of scanning every
    batch number (``changelog.read_dashboard``); ``writer`` can
    send each stamped batch elsewhere, such as a JDBC table through
    ``rsvpflow.sinks.append_batch_jdbc`` (delete the batch, then append).
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        stamped = stamp_batch_id(batch, batch_id)
        if writer is None:
            overwrite_batches(stamped, changelog_path)
            mark_newest_batch(batch.sparkSession, changelog_path, batch_id)
        else:
            writer(stamped, batch_id)

    return start_batches(running_counts(records), write, checkpoint, "update", trigger, None)


def start_changelog_and_console(records: DataFrame, changelog_path: str, checkpoint: str,
                                trigger: dict | None = None, rows: int = 20) -> StreamingQuery:
    """One running-count query feeding both the changelog and the console.

    Each micro-batch of changed counts is kept for the two writes, so the
    topic is parsed and the state kept once instead of twice; the console and
    the changelog then share batch numbers.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        overwrite_batches(stamp_batch_id(batch, batch_id), changelog_path)
        mark_newest_batch(batch.sparkSession, changelog_path, batch_id)
        print(f"-------------------------------------------\nBatch: {batch_id}\n-------------------------------------------")
        batch.show(rows, truncate=False)
        batch.unpersist()

    return start_batches(running_counts(records), write, checkpoint, "update", trigger, None)


def start_console(records: DataFrame, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Print each micro-batch's changed counts with cells untruncated."""
    from rsvpflow.streaming.runner import LIVE_TRIGGER

    return (
        running_counts(records)
        .writeStream.format("console")
        .outputMode("update")
        .option("truncate", "false")
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or LIVE_TRIGGER))
        .start()
    )


def start_counts_upsert(records: DataFrame, table_path: str, checkpoint: str,
                        trigger: dict | None = None, compact_every: int = COMPACT_EVERY) -> StreamingQuery:
    """Merge each micro-batch's changed totals into a keyed table of current counts.

    The table is merge-on-read (see ``write_version``): a batch writes its
    changed keys as one version, and ``read_current_counts`` takes each key's
    newest version. Replaying a batch rewrites the same version with the same
    rows, leaving the table as it was.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        write_version_compacting(
            batch.withColumn("last_batch_id", F.lit(batch_id).cast("long")), table_path, batch_id, COUNT_KEYS,
            compact_every,
        )

    return start_batches(running_counts(records), write, checkpoint, "update", trigger, None)


def read_current_counts(spark, table_path: str) -> DataFrame:
    return read_latest(spark, table_path, COUNT_KEYS).select(*COUNT_KEYS, "response_count", "last_batch_id")
