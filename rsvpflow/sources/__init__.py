"""Readers for the topic, the raw feed, the archive and the count changelog, batch and stream."""

from rsvpflow.sources.tables import (
    read_appends,
    read_archive,
    read_changelog,
    read_feed,
    read_topic,
    stream_changelog,
    stream_feed,
    stream_topic,
    table_path,
)
from rsvpflow.sources.kafka import kafka_stream, kafka_batch
from rsvpflow.sources.jdbc import read_changelog_jdbc, read_newest_batch_jdbc

__all__ = [
    "kafka_batch",
    "kafka_stream",
    "read_appends",
    "read_archive",
    "read_changelog",
    "read_changelog_jdbc",
    "read_feed",
    "read_newest_batch_jdbc",
    "read_topic",
    "stream_changelog",
    "stream_feed",
    "stream_topic",
    "table_path",
]
