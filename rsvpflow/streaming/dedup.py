"""Re-sent messages dropped from the topic stream, however late a copy arrives."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampType

from rsvpflow.operators.flatten import with_leaves
from rsvpflow.schemas import ARCHIVE_SCHEMA, DETAIL_COLUMNS
from rsvpflow.sinks import path_exists, read_latest, write_version_compacting
from rsvpflow.streaming.runner import start_batches

PAIR = ["rsvp_id", "mtime"]
ORDER = ["timestamp", "partition", "offset"]

TABLE_SCHEMA = StructType([
    *(StructField(c, StringType()) for c in PAIR),
    StructField("timestamp", TimestampType()), StructField("partition", IntegerType()), StructField("offset", LongType()),
    *(ARCHIVE_SCHEMA[c] for c in DETAIL_COLUMNS), StructField("version", LongType()),
])


def earliest_copies(records: DataFrame) -> DataFrame:
    """The copy of each (rsvp_id, mtime) pair with the earliest record time, then lowest partition and offset."""
    rows = with_leaves(records, [*PAIR, *DETAIL_COLUMNS], keep=ORDER).where("rsvp_id IS NOT NULL AND mtime IS NOT NULL")
    return rows.groupBy(*PAIR).agg(F.min(F.struct(*ORDER, *DETAIL_COLUMNS)).alias("first")).select(*PAIR, "first.*")


def start_dedup(records: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep a table with the earliest copy of every pair over the whole stream.

    A micro-batch writes the pairs that are new, and those of which it holds an
    older copy than the table. A replayed batch compares with the versions before
    it and rewrites its own, so nothing is passed on twice.
    """

    def write(batch: DataFrame, version: int) -> None:
        first = earliest_copies(batch)
        if path_exists(batch.sparkSession, path):
            first = first.persist()
            known = read_latest(batch.sparkSession, path, PAIR, TABLE_SCHEMA, before=version, only=first)
            known = known.select(*PAIR, F.struct(*ORDER).alias("known"))
            new = first.join(known, PAIR, "left").where(F.col("known").isNull() | (F.struct(*ORDER) < F.col("known"))).drop("known")
        else:
            new = first
        write_version_compacting(new, path, version, PAIR)
        first.unpersist()

    return start_batches(records, write, checkpoint, "append", trigger, None)


def read_dedup(spark, path: str) -> DataFrame:
    return read_latest(spark, path, PAIR, TABLE_SCHEMA).select(*PAIR, *DETAIL_COLUMNS)
