"""Messages per hour of record time and response, late records counted in their own hour."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rsvpflow.operators.flatten import with_leaves
from rsvpflow.sinks import read_latest, write_version_compacting
from rsvpflow.streaming.runner import start_batches

HOURLY_KEYS = ["window_start", "response"]


def hourly_response_counts(records: DataFrame) -> DataFrame:
    """Streaming count per 1-hour window of record time and response.

    Windows are epoch-aligned whole hours. Without a watermark every window
    stays open, so a late record updates its window; the state holds one row
    per hour and response value.
    """
    detail = with_leaves(records, ["response"], keep=["timestamp"])
    counted = detail.groupBy(F.window("timestamp", "1 hour").alias("w"), "response").agg(
        F.count(F.lit(1)).alias("messages")
    )
    return counted.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "response", "messages"
    )


def start_hourly_counts(records: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    def write(updated: DataFrame, version: int) -> None:
        write_version_compacting(updated, path, version, HOURLY_KEYS)

    return start_batches(hourly_response_counts(records), write, checkpoint, "update", trigger, None)


def read_hourly_counts(spark, path: str) -> DataFrame:
    return read_latest(spark, path, HOURLY_KEYS).select("window_start", "window_end", "response", "messages")
