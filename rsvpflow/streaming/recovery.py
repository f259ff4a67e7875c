"""Counting that goes on from a changelog when the checkpoint with its state is lost."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from rsvpflow.operators.changelog_runs import reached_totals
from rsvpflow.operators.flatten import flatten_detail
from rsvpflow.schemas import CHANGELOG_SCHEMA, COUNT_KEYS
from rsvpflow.sinks import mark_newest_batch, newest_batch_marker, write_batch_folder, write_table
from rsvpflow.streaming.runner import start_batches

SEED_SCHEMA = StructType([*(CHANGELOG_SCHEMA[k] for k in COUNT_KEYS), StructField("seed_count", LongType())])


@dataclass(frozen=True)
class Seeds:
    """Where the totals to start from lie, and the highest batch number of the changelog they come from."""

    path: str
    newest_batch: int


def seed_stream(log: DataFrame, path: str) -> Seeds:
    """Write the totals that ``log`` had reached to ``path``, unless an earlier start did.

    The marker is written last, so totals that were interrupted are written anew,
    and ones that a stream may have read never change.
    """
    spark = log.sparkSession
    newest = newest_batch_marker(spark, path)
    if newest is None:
        write_table(reached_totals(log), path)
        newest = log.agg(F.coalesce(F.max("batch_id"), F.lit(-1))).first()[0]
        mark_newest_batch(spark, path, newest)
    return Seeds(path, newest)


def start_seeded_changelog(records: DataFrame, seeds: Seeds, changelog_path: str, checkpoint: str,
                           trigger: dict | None = None) -> StreamingQuery:
    """Append each touched key's new total to a changelog that goes on behind the old one.

    The seeds are a second source of the counting query. The checkpoint records that
    they were read, so they enter the state once, with the first micro-batch. Keys
    that only the old changelog holds are not written again. Batch numbers follow the
    old ones, and a replayed batch replaces its rows.
    """
    answered = F.when(F.col("response").isNotNull(), 1).otherwise(0).cast("long")
    new = flatten_detail(records, COUNT_KEYS).select(*COUNT_KEYS, answered.alias("n"), F.lit(1).alias("message"))
    old = records.sparkSession.readStream.schema(SEED_SCHEMA).parquet(seeds.path).select(
        *COUNT_KEYS, F.col("seed_count").alias("n"), F.lit(0).alias("message"))
    totals = new.unionByName(old).groupBy(*COUNT_KEYS).agg(F.sum("n").alias("response_count"), F.max("message").alias("message"))

    def write(batch: DataFrame, batch_id: int) -> None:
        changed = batch.where("message = 1").select(*COUNT_KEYS, "response_count")
        write_batch_folder(changed, changelog_path, seeds.newest_batch + 1 + batch_id)

    return start_batches(totals, write, checkpoint, "update", trigger, None)


def read_recovered_counts(spark: SparkSession, seed_path: str, changelog: DataFrame) -> DataFrame:
    """One row per count key of the old or the new changelog: its ``seed_count`` and its newest ``response_count``."""
    seeds = spark.read.schema(SEED_SCHEMA).parquet(seed_path).withColumn("response_count", F.col("seed_count"))
    counts = changelog.select(*COUNT_KEYS, F.lit(0).cast("long").alias("seed_count"), "response_count")
    return seeds.unionByName(counts).groupBy(*COUNT_KEYS).agg(
        F.max("seed_count").alias("seed_count"), F.max("response_count").alias("response_count"))
