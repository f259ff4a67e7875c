"""Matching the feed with the topic, to find lines that the relay lost."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from rsvpflow.functions import parse_message, select_paths
from rsvpflow.operators.feed import valid_lines
from rsvpflow.operators.flatten import with_leaves
from rsvpflow.schemas import FEED_SCHEMA, MESSAGE_SCHEMA, pruned_message_schema
from rsvpflow.sinks import path_exists, write_batch_folder
from rsvpflow.streaming.runner import start_batches

#: What a message is recognised by on both sides.
MATCH_KEYS = ["rsvp_id", "mtime"]

SEEN_SCHEMA = StructType([FEED_SCHEMA["line_id"], *(MESSAGE_SCHEMA[k] for k in MATCH_KEYS)])


def start_delivery_check(lines: DataFrame, records: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Note the keys of every valid feed line and of every topic record as they arrive.

    Both streams belong to one query, so one checkpoint holds how far each was read,
    and a replayed batch replaces its rows. A record may arrive before its line. Lines
    and records that lack a key cannot be matched and are left out. Nothing is shuffled.
    """
    message = parse_message(F.col("value"), pruned_message_schema(MATCH_KEYS))
    expected = valid_lines(lines).select("line_id", *select_paths(message, MATCH_KEYS))
    arrived = with_leaves(records, MATCH_KEYS).select(F.lit(None).cast("long").alias("line_id"), *MATCH_KEYS)

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch_folder(batch, path, batch_id)

    return start_batches(expected.unionByName(arrived).dropna(subset=MATCH_KEYS), write, checkpoint, "append", trigger, None)


def read_undelivered(spark: SparkSession, path: str) -> DataFrame:
    """Each line none of whose keys' records has arrived so far, once."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], SEEN_SCHEMA)
    seen = spark.read.schema(SEEN_SCHEMA).parquet(path).select(*SEEN_SCHEMA.names)
    arrived = seen.where("line_id IS NULL").select(*MATCH_KEYS)
    return seen.where("line_id IS NOT NULL").join(arrived, MATCH_KEYS, "left_anti").select(*SEEN_SCHEMA.names)
