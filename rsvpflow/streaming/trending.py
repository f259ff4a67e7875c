"""Groups whose answers surge against their own usual level."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType, TimestampType

from rsvpflow.operators.flatten import with_leaves
from rsvpflow.sinks import read_latest, write_batch_folder, write_version_compacting
from rsvpflow.streaming.runner import start_batches

#: An hour's weight in the usual level halves with every day that passes.
KEEP = 0.5 ** (1 / 24)

#: An hour is a surge from this many answers on, and from this many times the usual number.
LEAST_ANSWERS, LEAST_RATIO = 5, 4.0

#: A group is judged once it has been watched for so many hours.
WARM_UP_HOURS = 24

#: An hour is over when records this much newer than its end have arrived.
LATENESS = "1 hour"

LEVEL_COLUMNS = ["group_id", "first_hour", "next_hour", "total"]
LEVEL_SCHEMA = StructType([StructField("group_id", StringType()), StructField("first_hour", LongType()), StructField("next_hour", LongType()),
                           StructField("total", DoubleType()), StructField("version", LongType())])
SURGE_COLUMNS = ["group_id", "window_start", "answers", "usual"]
SURGE_SCHEMA = StructType([StructField("group_id", StringType()), StructField("window_start", TimestampType()),
                           StructField("answers", LongType()), StructField("usual", DoubleType())])


def closed_hours(records: DataFrame) -> DataFrame:
    """Answers per group and hour of record time (in hours since 1970), each hour once, when it is over.

    Busy groups are counted within the tasks first. A record that comes after its
    hour was closed is not counted.
    """
    rows = with_leaves(records, ["group_id", "response"], keep=["timestamp"]).withWatermark("timestamp", LATENESS)
    counted = rows.where("group_id IS NOT NULL AND response IS NOT NULL").groupBy("group_id", F.window("timestamp", "1 hour").alias("span")).agg(
        F.count(F.lit(1)).alias("answers"))
    return counted.select("group_id", F.expr("unix_seconds(span.start) div 3600").alias("hour"), "answers")


def _next_level(level: Column, new: Column) -> Column:
    """The level after one more hour with answers, and that hour among ``found`` if it is a surge.

    ``total`` is the weighted sum of all hours before ``next_hour``; the usual number
    of answers is ``total`` by the sum of their weights. Hours without answers count too.
    """
    hour, answers = new["hour"], new["answers"]
    watched = hour - level["first_hour"]
    total = level["total"] * F.pow(F.lit(KEEP), hour - level["next_hour"])
    usual = total * (1 - KEEP) / (KEEP * (1 - F.pow(F.lit(KEEP), watched)))
    surge = (watched >= WARM_UP_HOURS) & (answers >= LEAST_ANSWERS) & (answers >= LEAST_RATIO * usual)
    found = F.when(surge, F.array_append(level["found"], F.struct(hour.alias("hour"), answers.alias("answers"), usual.alias("usual"))))
    return F.struct(level["first_hour"].alias("first_hour"), (hour + 1).alias("next_hour"), ((total + answers) * KEEP).alias("total"),
                    F.coalesce(found, level["found"]).alias("found"))


def judged(hours: DataFrame, levels: DataFrame) -> DataFrame:
    """The groups of ``hours`` with their new level and the surges ``found`` in these hours."""
    new = hours.groupBy("group_id").agg(F.array_sort(F.collect_list(F.struct("hour", "answers"))).alias("hours"))
    first = F.coalesce("first_hour", F.col("hours")[0]["hour"])
    start = F.struct(first.alias("first_hour"), F.coalesce("next_hour", first).alias("next_hour"), F.coalesce("total", F.lit(0.0)).alias("total"),
                     F.array().cast("array<struct<hour:bigint,answers:bigint,usual:double>>").alias("found"))
    return new.join(levels, "group_id", "left").select("group_id", F.aggregate("hours", start, _next_level).alias("level")).select("group_id", "level.*")


def start_trending(records: DataFrame, path: str, level_path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append every surge to the table at ``path`` once its hour is over.

    The table at ``level_path`` holds three numbers per group, replaced when an hour
    with answers closes. A replayed batch starts from the levels before it and
    replaces its rows.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        hours = batch.persist()
        levels = read_latest(batch.sparkSession, level_path, ["group_id"], LEVEL_SCHEMA, before=batch_id, only=hours)
        groups = judged(hours, levels.select(*LEVEL_COLUMNS)).persist()
        surges = groups.select("group_id", F.explode("found").alias("surge")).select(
            "group_id", F.timestamp_seconds(F.col("surge.hour") * 3600).alias("window_start"), "surge.answers", "surge.usual")
        write_batch_folder(surges, path, batch_id)
        write_version_compacting(groups.select(*LEVEL_COLUMNS), level_path, batch_id, ["group_id"])
        groups.unpersist()
        hours.unpersist()

    return start_batches(closed_hours(records), write, checkpoint, "append", trigger, None)
