"""Batch twins of the streaming jobs: replay the topic as 20-second micro-batches.

A record's batch is the epoch-aligned interval of its record time; the
non-empty intervals are numbered 0, 1, 2, ... in time order. Numbering needs
only the set of distinct intervals, whose size is the covered time span over
the interval length (about 130,000 per month at 20 s) whatever the volume of
messages; it is numbered once, distributed, and joined back on the interval.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rsvpflow.functions import interval_index
from rsvpflow.operators.flatten import with_leaves
from rsvpflow.schemas import COUNT_KEYS, DETAIL_COLUMNS
from rsvpflow.operators.indexing import dense_rank_values

TRIGGER_SECONDS = 20


# Largest interval table that is broadcast to the join; beyond it both sides are
# shuffled on the interval instead (16 bytes a row: 64 MB at this limit).
BROADCAST_INTERVALS = 4_000_000


def number_intervals(records: DataFrame, seconds: int = TRIGGER_SECONDS) -> DataFrame:
    """``records`` with ``batch_id``: the rank of its non-empty interval in time order.

    The distinct intervals are numbered by ``dense_rank_values`` (range
    partitioned, no single-task sort) and checkpointed, which also gives an
    exact row count; the table is broadcast only below ``BROADCAST_INTERVALS``
    rows and shuffle-joined beyond.
    """
    keyed = records.withColumn("_interval", interval_index(F.col("timestamp"), seconds))
    numbered = dense_rank_values(keyed, "_interval", "batch_id")
    side = F.broadcast(numbered) if numbered.count() <= BROADCAST_INTERVALS else numbered
    return keyed.join(side, "_interval").drop("_interval")


def detail_with_batches(records: DataFrame, seconds: int = TRIGGER_SECONDS, columns: list[str] | None = None) -> DataFrame:
    """Detail rows (or just ``columns``) of every record, then its ``batch_id``."""
    cols = columns or DETAIL_COLUMNS
    numbered = number_intervals(records.select("value", "timestamp"), seconds)
    return with_leaves(numbered, cols, keep=["batch_id"]).select(*cols, "batch_id")


def changelog_from_batches(detail: DataFrame) -> DataFrame:
    """Running count per key at every batch that touched it.

    Counts are first reduced to one row per key and batch (map-side partial
    aggregation absorbs hot keys); the running sum is then a window over one
    key's batches, whose size is bounded by the number of batches.
    """
    per_batch = detail.groupBy(*COUNT_KEYS, "batch_id").agg(F.count("response").alias("n"))
    w = Window.partitionBy(*COUNT_KEYS).orderBy("batch_id").rowsBetween(Window.unboundedPreceding, 0)
    return per_batch.select(
        *COUNT_KEYS, F.sum("n").over(w).cast("long").alias("response_count"), "batch_id"
    )
