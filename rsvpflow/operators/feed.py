"""The raw feed: line validity and the relay from feed lines to topic records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rsvpflow.functions import is_blank_line, json_line_is_valid, json_normalized
from rsvpflow.functions import parse_message, select_paths
from rsvpflow.schemas import DETAIL_COLUMNS, MESSAGE_SCHEMA

LINE_CLASSES = ["valid", "blank", "invalid"]


def valid_lines(lines: DataFrame) -> DataFrame:
    """Lines that hold exactly one JSON value, unchanged; every other line is dropped alone."""
    return lines.where(json_line_is_valid(F.col("value")))


def line_class_counts(lines: DataFrame) -> DataFrame:
    """Lines per validity class, all three classes present, from one scan."""
    cls = (
        F.when(is_blank_line(F.col("value")), F.lit("blank"))
        .when(json_line_is_valid(F.col("value")), F.lit("valid"))
        .otherwise(F.lit("invalid"))
    )
    sums = lines.select(cls.alias("c")).agg(
        *[F.sum(F.when(F.col("c") == k, 1).otherwise(0)).alias(k) for k in LINE_CLASSES]
    )
    stacked = F.explode(
        F.array(*[F.struct(F.lit(k).alias("line_class"), F.coalesce(F.col(k), F.lit(0)).cast("long").alias("lines")) for k in LINE_CLASSES])
    ).alias("s")
    return sums.select(stacked).select("s.line_class", "s.lines")


def relay_records(lines: DataFrame) -> DataFrame:
    """Unkeyed topic records for every valid line: the line's JSON value
    re-serialised as UTF-8 (a repeated key keeps its last value)."""
    normalized = lines.select("line_id", json_normalized(F.col("value")).alias("json"))
    return normalized.where(F.col("json").isNotNull()).select(
        "line_id", F.lit(None).cast("binary").alias("key"), F.encode(F.col("json"), "UTF-8").alias("value")
    )


def feed_detail_rows(lines: DataFrame) -> DataFrame:
    """Valid lines parsed with the message schema and flattened, keeping line_id."""
    msg = parse_message(F.col("value"), MESSAGE_SCHEMA)
    return valid_lines(lines).select("line_id", *select_paths(msg, DETAIL_COLUMNS))
