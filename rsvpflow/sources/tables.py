"""Parquet tables in a folder: the topic as landed records, the feed, archive and changelog.

Each table is ``<folder>/<name>.parquet``, a file or a folder of files. Batch
reads let Catalyst prune columns and push filters into the scan. Stream reads
use Spark's file source with the table's fixed schema, which is the offline
stand-in for a Kafka subscription with the same envelope columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rsvpflow.schemas import APPENDS_SCHEMA, ARCHIVE_SCHEMA, CHANGELOG_SCHEMA, ENVELOPE_SCHEMA, FEED_SCHEMA

TOPIC = "rsvp_messages"
FEED = "feed_lines"
ARCHIVE = "detail_archive"
CHANGELOG = "response_count_log"
APPENDS = "count_log_appends"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def _read(spark: SparkSession, folder: str, name: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(table_path(folder, name))


def spread(df: DataFrame, partitions: int | None) -> DataFrame:
    """Deal rows out to ``partitions`` tasks if the caller asks for it; by default the scan's own splits stay."""
    return df.repartition(partitions) if partitions else df


def read_topic(spark: SparkSession, folder: str, partitions: int | None = None) -> DataFrame:
    """Topic records with the Kafka envelope columns."""
    return spread(_read(spark, folder, TOPIC, ENVELOPE_SCHEMA), partitions)


def read_feed(spark: SparkSession, folder: str, partitions: int | None = None) -> DataFrame:
    return spread(_read(spark, folder, FEED, FEED_SCHEMA), partitions)


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    return _read(spark, folder, ARCHIVE, ARCHIVE_SCHEMA)


def read_changelog(spark: SparkSession, folder: str) -> DataFrame:
    return _read(spark, folder, CHANGELOG, CHANGELOG_SCHEMA)


def read_appends(spark: SparkSession, folder: str) -> DataFrame:
    """A count changelog that also tells which append wrote each row."""
    return _read(spark, folder, APPENDS, APPENDS_SCHEMA)


def _stream(spark: SparkSession, folder: str, name: str, schema: StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a table's files. A table stored as a single file is streamed by
    listing its folder with a name filter, since a file source needs a folder."""
    path = table_path(folder, name)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if "://" not in path and os.path.isfile(path):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)


def stream_topic(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return _stream(spark, folder, TOPIC, ENVELOPE_SCHEMA, max_files_per_trigger)


def stream_feed(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return _stream(spark, folder, FEED, FEED_SCHEMA, max_files_per_trigger)


def stream_changelog(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return _stream(spark, folder, CHANGELOG, CHANGELOG_SCHEMA, max_files_per_trigger)
