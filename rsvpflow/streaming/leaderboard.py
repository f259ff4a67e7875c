"""Leaderboards kept current from a stream: per changelog batch, and per hour of record time.

Both are stored merge-on-read (``write_version``). A micro-batch only needs the
previous top rows of the groups it touches: for a union of rows, the top k of
(previous top k + new rows) equals the top k of everything, and for counts that
only grow, the top k of (previous top k without the updated keys + the updated
keys) is the new top k.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampType

from rsvpflow.functions import answer_count
from rsvpflow.operators.changelog import CHANGELOG_COLUMNS, rank_order
from rsvpflow.operators.counts import RANK_TOP_K, key_order
from rsvpflow.operators.flatten import with_leaves
from rsvpflow.schemas import CHANGELOG_SCHEMA, GROUP_KEYS
from rsvpflow.sinks import path_exists, read_latest, write_version_compacting
from rsvpflow.streaming.runner import start_batches

LEADERBOARD_COLUMNS = CHANGELOG_COLUMNS + ["rank", "yes_response_count", "no_response_count"]
HOURLY_COLUMNS = ["window_start", "rank"] + GROUP_KEYS + ["yes_messages"]
LEADERBOARD_SCHEMA = StructType([
    *(CHANGELOG_SCHEMA[c] for c in CHANGELOG_COLUMNS), StructField("rank", IntegerType()),
    StructField("yes_response_count", LongType()), StructField("no_response_count", LongType()), StructField("version", LongType())])
HOURLY_SCHEMA = StructType([
    StructField("window_start", TimestampType()), StructField("rank", IntegerType()),
    *(StructField(c, StringType()) for c in GROUP_KEYS), StructField("yes_messages", LongType()), StructField("version", LongType())])


def _previous(spark, path: str, group_col: str, touched: DataFrame, before: int, schema: StructType) -> DataFrame | None:
    if not path_exists(spark, path):
        return None
    return read_latest(spark, path, [group_col], schema, before=before, only=touched)


def start_batch_leaderboards(changelog: DataFrame, path: str, checkpoint: str,
                             trigger: dict | None = None, k: int = RANK_TOP_K) -> StreamingQuery:
    """For every changelog batch, its ``k`` leading rows with yes/no counts.

    A changelog batch may arrive over several micro-batches (rows of different
    runs share batch numbers); each arrival is ranked together with the batch's
    previous leaders before it is written, so readers never see a partial ranking.
    """

    def write(rows: DataFrame, version: int) -> None:
        spark = rows.sparkSession
        rows = rows.select(*CHANGELOG_COLUMNS).persist()
        touched = rows.select("batch_id").distinct()
        prev = _previous(spark, path, "batch_id", touched, version, LEADERBOARD_SCHEMA)
        pool = rows if prev is None else rows.unionByName(prev.select(*CHANGELOG_COLUMNS))
        w = Window.partitionBy("batch_id").orderBy(*rank_order())
        ranked = pool.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
        out = ranked.select(
            *CHANGELOG_COLUMNS,
            "rank",
            answer_count(F.col("response"), F.col("response_count"), "yes").alias("yes_response_count"),
            answer_count(F.col("response"), F.col("response_count"), "no").alias("no_response_count"),
        )
        write_version_compacting(out, path, version, ["batch_id"])
        rows.unpersist()

    return start_batches(changelog, write, checkpoint, "append", trigger, None)


def read_batch_leaderboards(spark, path: str) -> DataFrame:
    return read_latest(spark, path, ["batch_id"], LEADERBOARD_SCHEMA).select(*LEADERBOARD_COLUMNS)


def hourly_yes_counts(records: DataFrame) -> DataFrame:
    """Yes answers per hour of record time and group key, as streaming state.

    No watermark: a record counts in its own hour however late it arrives, so
    the state keeps every (hour, group) pair; with RocksDB it lives on disk.
    """
    detail = with_leaves(records, GROUP_KEYS + ["response"], keep=["timestamp"])
    yes = detail.where(F.col("response") == F.lit("yes"))
    return yes.groupBy(F.window("timestamp", "1 hour").alias("w"), *GROUP_KEYS).agg(
        F.count(F.lit(1)).alias("yes_messages")
    ).select(F.col("w.start").alias("window_start"), *GROUP_KEYS, "yes_messages")


def start_hourly_leaderboards(records: DataFrame, path: str, checkpoint: str,
                              trigger: dict | None = None, k: int = RANK_TOP_K) -> StreamingQuery:
    """Per hour of record time, the ``k`` groups with the most yes answers."""
    keys = ["window_start"] + GROUP_KEYS

    def write(updated: DataFrame, version: int) -> None:
        spark = updated.sparkSession
        updated = updated.persist()
        touched = updated.select("window_start").distinct()
        prev = _previous(spark, path, "window_start", touched, version, HOURLY_SCHEMA)
        pool = updated.select(*keys, "yes_messages")
        if prev is not None:
            same_key = reduce(lambda a, b: a & b, [prev[c].eqNullSafe(updated[c]) for c in keys])
            kept = prev.join(updated, same_key, "left_anti").select(*keys, "yes_messages")
            pool = pool.unionByName(kept)
        w = Window.partitionBy("window_start").orderBy(F.col("yes_messages").desc(), *key_order(GROUP_KEYS))
        ranked = pool.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
        write_version_compacting(ranked.select(*HOURLY_COLUMNS), path, version, ["window_start"])
        updated.unpersist()

    return start_batches(hourly_yes_counts(records), write, checkpoint, "update", trigger, None)


def read_hourly_leaderboards(spark, path: str) -> DataFrame:
    return read_latest(spark, path, ["window_start"], HOURLY_SCHEMA).select(*HOURLY_COLUMNS)
