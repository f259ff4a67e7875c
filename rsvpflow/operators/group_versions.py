"""The history of groups: dated versions of their name, address and place, and which one a message saw."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rsvpflow.functions import epoch_millis

#: What makes a version; a change of any of them starts a new one.
VERSION_COLUMNS = ["group_name", "group_urlname", "group_city", "group_country", "group_state", "group_lat", "group_lon"]

HOUR_MS = 3_600_000
DAY_US = 86_400_000_000


def group_history(messages: DataFrame) -> DataFrame:
    """One dated version for each unbroken stretch of a group's messages that agree.

    ``messages`` has ``group_id``, ``mtime``, the version columns and the record's
    ``timestamp``, ``partition`` and ``offset``. Messages without a group id or a
    valid ``mtime`` are left out.

    A group's messages are first cut into hours, each a task's work of its own, and
    every hour is reduced to its stretches. Only those are put in order for the
    whole group, so a busy group costs one row an hour, however many messages it has.
    """
    value = F.struct(*VERSION_COLUMNS)
    rows = messages.where("group_id IS NOT NULL").withColumn("at", epoch_millis(F.col("mtime"))).where("at IS NOT NULL").select(
        "group_id", F.expr(f"at div {HOUR_MS}").alias("hour"), "at", "timestamp", "partition", "offset", value.alias("value"))
    in_hour = Window.partitionBy("group_id", "hour").orderBy("at", "timestamp", "partition", "offset")
    rows = _numbered_stretches(rows, in_hour, "stretch")
    pieces = rows.groupBy("group_id", "hour", "stretch").agg(
        F.first("value").alias("value"), F.min("at").alias("at"), F.count(F.lit(1)).alias("messages"))
    pieces = _numbered_stretches(pieces, Window.partitionBy("group_id").orderBy("hour", "stretch"), "version")
    versions = pieces.groupBy("group_id", "version").agg(
        F.first("value").alias("value"), F.min("at").alias("at"), F.sum("messages").alias("messages"))
    start = F.timestamp_millis("at")
    return versions.select(
        "group_id", "version", "value.*", start.alias("valid_from"),
        F.lead(start).over(Window.partitionBy("group_id").orderBy("version")).alias("valid_to"), "messages")


def _numbered_stretches(rows: DataFrame, window: Window, name: str) -> DataFrame:
    """Number the stretches of equal ``value`` along ``window`` from 1."""
    same = F.lag("value").over(window).eqNullSafe(F.col("value"))
    return rows.withColumn("_new", F.when(same, 0).otherwise(1)).withColumn(name, F.sum("_new").over(window)).drop("_new")


def messages_with_version(messages: DataFrame, history: DataFrame) -> DataFrame:
    """Every message that names a group with the version that was valid when it was answered.

    ``messages`` has ``topic``, ``partition``, ``offset``, ``timestamp``, ``group_id``
    and ``mtime``; ``history`` is what ``group_history`` returns. A message was
    answered at its ``mtime``, or at its record time if that is no valid time. The
    version is the last that began by then, or none.

    Both sides meet on group and day, so a busy group is spread over its days, and
    versions are only repeated for days on which their group has messages.
    """
    answered = F.coalesce(epoch_millis(F.col("mtime")) * 1000, F.unix_micros("timestamp"))
    rows = messages.where("group_id IS NOT NULL").select("topic", "partition", "offset", "group_id", answered.alias("at"))
    rows = rows.withColumn("day", F.expr(f"at div {DAY_US}"))
    # Of versions that begin at one instant only the last is ever seen; it lasts until a later instant.
    began = Window.partitionBy("group_id").orderBy("since")
    spans = history.groupBy("group_id", F.unix_micros("valid_from").alias("since")).agg(
        F.max_by(F.struct("version", "group_name", "group_city"), "version").alias("seen"))
    spans = spans.withColumn("until", F.lead("since").over(began))
    days = rows.select("group_id", "day").distinct()
    daily = days.join(spans, "group_id").withColumnsRenamed({"group_id": "_group", "day": "_day"}).where(
        (F.col("since") < (F.col("_day") + 1) * DAY_US) & (F.col("until").isNull() | (F.col("until") > F.col("_day") * DAY_US)))
    valid = (F.col("at") >= F.col("since")) & (F.col("until").isNull() | (F.col("at") < F.col("until")))
    return rows.join(daily, (F.col("group_id") == F.col("_group")) & (F.col("day") == F.col("_day")) & valid, "left").select(
        "topic", "partition", "offset", "group_id", F.timestamp_micros("at").alias("answered_at"), "seen.version", "seen.group_name", "seen.group_city")
