"""Visits: each member's messages grouped by pauses, with late messages put where they belong."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType, TimestampType

from rsvpflow.operators.flatten import with_leaves
from rsvpflow.sinks import path_exists, read_latest, write_version_compacting
from rsvpflow.streaming.runner import start_batches

#: A pause of this length or longer ends a session.
PAUSE_SECONDS = 1800

#: Messages this close together are joined first, whatever their number; it must be shorter than the pause.
SLOT_SECONDS = 300

SESSION_COLUMNS = ["member_id", "session_start", "session_end", "messages", "event_ids"]
SESSION_SCHEMA = StructType([
    StructField("member_id", StringType()), StructField("session_start", TimestampType()), StructField("session_end", TimestampType()),
    StructField("messages", LongType()), StructField("event_ids", ArrayType(StringType())), StructField("version", LongType())])


def message_slots(records: DataFrame) -> DataFrame:
    """Messages of a member within the same few minutes as one short session."""
    rows = with_leaves(records, ["member_id", "event_id"], keep=["timestamp"]).where("member_id IS NOT NULL")
    slot = F.floor(F.unix_micros("timestamp") / (SLOT_SECONDS * 1_000_000))
    return rows.groupBy("member_id", slot.alias("slot")).agg(
        F.min("timestamp").alias("session_start"), F.max("timestamp").alias("session_end"), F.count(F.lit(1)).alias("messages"),
        F.collect_set("event_id").alias("event_ids")).select(*SESSION_COLUMNS)


def joined_sessions(sessions: DataFrame) -> DataFrame:
    """Sessions of a member with shorter pauses than ``PAUSE_SECONDS`` between them made one."""
    along = Window.partitionBy("member_id").orderBy("session_start", "session_end")
    reached = F.max("session_end").over(along.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.unix_micros("session_start") - F.unix_micros(reached) >= PAUSE_SECONDS * 1_000_000
    numbered = sessions.withColumn("_new", F.when(apart, 1).otherwise(0)).withColumn("_session", F.sum("_new").over(along))
    return numbered.groupBy("member_id", "_session").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"), F.sum("messages").alias("messages"),
        F.array_distinct(F.flatten(F.collect_list("event_ids"))).alias("event_ids")).select(*SESSION_COLUMNS)


def start_sessions(records: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep a table of every member's sessions.

    A micro-batch joins its messages with the known sessions of the members it
    touches, so a late message lengthens a session or joins two, and their rows are
    replaced. A replayed batch starts from the versions before it and gives the
    same rows again.
    """

    def write(batch: DataFrame, version: int) -> None:
        new = message_slots(batch).persist()
        if path_exists(batch.sparkSession, path):
            known = read_latest(batch.sparkSession, path, ["member_id"], SESSION_SCHEMA, before=version, only=new)
            write_version_compacting(joined_sessions(new.unionByName(known.select(*SESSION_COLUMNS))), path, version, ["member_id"])
        else:
            write_version_compacting(joined_sessions(new), path, version, ["member_id"])
        new.unpersist()

    return start_batches(records, write, checkpoint, "append", trigger, None)


def read_sessions(spark, path: str) -> DataFrame:
    return read_latest(spark, path, ["member_id"], SESSION_SCHEMA).select(
        "member_id", "session_start", "session_end", "messages", F.size("event_ids").cast("long").alias("events"))
