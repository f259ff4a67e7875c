"""The current state of each RSVP and the history of its answers.

An RSVP is identified by ``rsvp_id``; later messages supersede earlier ones.
Messages are ordered by ``mtime`` read as a whole number (null or other text
first), then record time, partition and offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rsvpflow.functions import epoch_day, epoch_millis, whole_number
from rsvpflow.operators.counts import flag, is_answer, response_counts
from rsvpflow.operators.sequence import value_runs
from rsvpflow.schemas import COUNT_KEYS

STATE_COLUMNS = [
    "rsvp_id",
    "mtime",
    "response",
    "guests",
    "member_id",
    "event_id",
    "group_id",
    "group_name",
    "group_country",
    "group_state",
    "group_city",
    "group_lat",
    "group_lon",
    "partition",
    "offset",
]


def message_order(wide: DataFrame) -> list[Column]:
    """Sort key of a message within its RSVP, ascending from first to last."""
    mnum = whole_number(F.col("mtime"))
    return [
        F.when(mnum.isNull(), 0).otherwise(1).alias("has_mtime"),
        F.coalesce(mnum, F.lit(0).cast("decimal(38,0)")).alias("mtime_num"),
        F.col("timestamp").alias("ts"),
        F.col("partition").alias("p"),
        F.col("offset").alias("o"),
    ]


def latest_rsvp_state(wide: DataFrame) -> DataFrame:
    """The last message of every rsvp_id.

    A ``max_by`` aggregation keeps one candidate per RSVP and task before the
    shuffle, so an RSVP with many messages is reduced map-side instead of
    being sorted in one task.
    """
    rows = wide.where(F.col("rsvp_id").isNotNull())
    last = rows.groupBy("rsvp_id").agg(
        F.max_by(F.struct(*[F.col(c) for c in STATE_COLUMNS if c != "rsvp_id"]), F.struct(*message_order(rows))).alias("s")
    )
    return last.select("rsvp_id", *[F.col(f"s.{c}").alias(c) for c in STATE_COLUMNS if c != "rsvp_id"])


def current_response_counts(state: DataFrame) -> DataFrame:
    return response_counts(state, COUNT_KEYS)


def event_headcount(state: DataFrame) -> DataFrame:
    """Yes answers per event and the guests they bring; guests that are not a
    whole number, or more than a long can hold, count 0."""
    guests = F.coalesce(whole_number(F.col("guests")).try_cast("long"), F.lit(0)).cast("decimal(38,0)")
    yes = is_answer("yes")
    per_event = state.where(F.col("event_id").isNotNull()).groupBy("event_id").agg(
        F.sum(flag(yes)).alias("yes_rsvps"),
        F.sum(F.when(yes, guests).otherwise(F.lit(0))).cast("long").alias("guests"),
    )
    return per_event.select(
        "event_id", "yes_rsvps", "guests", (F.col("yes_rsvps") + F.col("guests")).alias("headcount")
    )


def event_starts(wide: DataFrame) -> DataFrame:
    """``start`` of each event in milliseconds: the ``time`` of its last message that has a valid one.

    Messages without an RSVP id or a valid ``mtime`` are left out.
    """
    rows = wide.where("rsvp_id IS NOT NULL AND event_id IS NOT NULL").select(
        "event_id", epoch_millis(F.col("mtime")).alias("at"), "timestamp", "partition", "offset", epoch_millis(F.col("time")).alias("start"))
    order = F.struct("at", "timestamp", "partition", "offset")
    return rows.where("at IS NOT NULL AND start IS NOT NULL").groupBy("event_id").agg(F.max_by("start", order).alias("start"))


#: How long an event is taken to last, as messages carry no end.
EVENT_MS = 3 * 3_600_000


def double_bookings(state: DataFrame, starts: DataFrame, lasting_ms: int = EVENT_MS) -> DataFrame:
    """Members whose current answer is yes to two events that overlap.

    ``state`` is what ``latest_rsvp_state`` returns. One row per member and pair of
    events, the earlier first. Events meet in slots as long as an event, so a
    member's events are compared with those of neighbouring slots only.
    """
    attended = state.where("member_id IS NOT NULL AND event_id IS NOT NULL").where(is_answer("yes")).select("member_id", "event_id").distinct()
    attended = attended.join(starts, "event_id").withColumn("slot", F.expr(f"start div {lasting_ms}"))
    first = attended.select("member_id", F.explode(F.array("slot", F.col("slot") + 1)).alias("slot"),
                            F.col("event_id").alias("event_a"), F.col("start").alias("a"))
    pairs = first.join(attended.select("member_id", "slot", F.col("event_id").alias("event_b"), F.col("start").alias("b")), ["member_id", "slot"])
    pairs = pairs.where(((F.col("a") < F.col("b")) | ((F.col("a") == F.col("b")) & (F.col("event_a") < F.col("event_b"))))
                        & (F.col("b") - F.col("a") < lasting_ms))
    return pairs.select("member_id", "event_a", "event_b", F.timestamp_millis("a").alias("start_a"), F.timestamp_millis("b").alias("start_b"))


def yes_timeline(wide: DataFrame) -> DataFrame:
    """How an event's current yes answers add up, by UTC hour of ``mtime``, until the event starts.

    One row per event and hour at whose end the count differs from the hour
    before. An RSVP counts by its last message up to then, so a changed answer
    or event moves it. Messages without an RSVP id or a valid ``mtime`` are left
    out. An event starts at the ``time`` of its last message that has a valid
    one; without any, all hours are kept.

    Each RSVP is first reduced to one answer an hour, then to the hours in which
    it enters or leaves an event, so neither a busy RSVP nor a busy event is
    ordered message by message.
    """
    hour_ms = 3_600_000
    rows = wide.where("rsvp_id IS NOT NULL").withColumn("at", epoch_millis(F.col("mtime"))).where("at IS NOT NULL")
    order = F.struct("at", "timestamp", "partition", "offset")
    hour = F.expr(f"at div {hour_ms}").alias("hour")
    hourly = rows.groupBy("rsvp_id", hour).agg(
        F.max_by(F.struct(F.when(is_answer("yes"), F.col("event_id")).alias("event_id")), order)["event_id"].alias("joined"))
    left = F.lag("joined").over(Window.partitionBy("rsvp_id").orderBy("hour"))
    moves = hourly.withColumn("left", left).select("hour", F.explode(F.array(
        F.struct(F.col("joined").alias("event_id"), F.lit(1).alias("step")), F.struct(F.col("left").alias("event_id"), F.lit(-1).alias("step")))).alias("m"))
    steps = moves.where("m.event_id IS NOT NULL").groupBy("m.event_id", "hour").agg(F.sum("m.step").alias("step")).where("step <> 0")
    count = F.sum("step").over(Window.partitionBy("event_id").orderBy("hour"))
    return steps.withColumn("yes_count", count).join(event_starts(wide), "event_id", "left").where(
        F.col("start").isNull() | (F.col("hour") * hour_ms < F.col("start"))
    ).select("event_id", F.timestamp_millis(F.col("hour") * hour_ms).alias("hour_start"), "yes_count")


def response_flips(wide: DataFrame) -> DataFrame:
    """RSVPs whose answer changed: first and last answer, messages and changes.

    Two or more distinct answers hold exactly when some neighbouring pair of
    messages differs, so ``changes > 0`` selects the RSVPs. The ordered scan
    runs on range-partitioned slices (``value_runs``), so one RSVP with a huge
    number of messages is still spread over many tasks.
    """
    rows = wide.where(F.col("rsvp_id").isNotNull() & F.col("response").isNotNull())
    keyed = rows.select("rsvp_id", "response", *message_order(rows))
    runs = value_runs(keyed, "rsvp_id", ["has_mtime", "mtime_num", "ts", "p", "o"], "response")
    return runs.where(F.col("changes") > 0).select(
        "rsvp_id",
        F.col("first_value").alias("first_response"),
        F.col("last_value").alias("last_response"),
        F.col("rows").alias("messages"),
        "changes",
    )


def ingest_lag_quantiles(wide: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Daily approximate 50th, 90th and 99th percentiles of record time minus mtime.

    ``percentile_approx`` keeps a mergeable quantile summary per day and task;
    its rank error is at most 1/``accuracy`` of the day's rows.
    """
    mtime = whole_number(F.col("mtime"))
    lag = (F.unix_millis(F.col("timestamp")).cast("decimal(38,0)") - mtime).cast("double")
    rows = wide.where(mtime.isNotNull()).select(epoch_day(F.col("timestamp")).alias("day"), lag.alias("lag_ms"))
    q = F.percentile_approx("lag_ms", [0.5, 0.9, 0.99], accuracy)
    return rows.groupBy("day").agg(F.count(F.lit(1)).alias("records"), q.alias("q")).select(
        "day",
        "records",
        F.col("q")[0].alias("p50_ms"),
        F.col("q")[1].alias("p90_ms"),
        F.col("q")[2].alias("p99_ms"),
    )


def first_copy_per_pair(wide: DataFrame, detail_columns: list[str]) -> DataFrame:
    """One row per (rsvp_id, mtime): the copy with the earliest record time,
    then lowest partition, then lowest offset."""
    rows = wide.where(F.col("rsvp_id").isNotNull() & F.col("mtime").isNotNull())
    first = rows.groupBy("rsvp_id", "mtime").agg(
        F.min_by(F.struct(*[F.col(c) for c in detail_columns]), F.struct("timestamp", "partition", "offset")).alias("s")
    )
    return first.select("rsvp_id", "mtime", *[F.col(f"s.{c}").alias(c) for c in detail_columns])
