"""Streaming jobs and table-writing jobs, run to completion over a folder of tables.

Each function drains its stream with an ``availableNow`` trigger and returns
the written table read back. Outputs and checkpoints live under ``root``; run
again with the same ``root``, a stream resumes from its checkpoint and a
backfill overwrites what it wrote. Without ``root`` each run takes a fresh
folder under the session's shared folder (``spark.checkpoint.dir``). Live deployments
start the same queries with ``rsvpflow.streaming.runner.LIVE_TRIGGER`` and a
Kafka source instead.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from rsvpflow.operators import backfill, feed
from rsvpflow.operators.anonymise import with_member_tokens
from rsvpflow.operators.archive import nested_messages
from rsvpflow.operators.changelog import CHANGELOG_COLUMNS
from rsvpflow.operators.changelog_runs import repaired_changelog
from rsvpflow.operators.flatten import with_leaves
from rsvpflow.operators.quality import mark_unusable
from rsvpflow.schemas import ARCHIVE_SCHEMA, CHANGELOG_SCHEMA, COUNT_KEYS, DETAIL_COLUMNS, ENVELOPE_SCHEMA, FEED_SCHEMA
from rsvpflow.session import run_dir
from rsvpflow.sinks import kafka_records, overwrite_batch_ranges, path_exists, publish_records, write_table
from rsvpflow.sources import read_appends, read_archive, read_changelog, read_feed, read_topic, stream_changelog, stream_feed, stream_topic
from rsvpflow.streaming import counts as stream_counts
from rsvpflow.streaming import dedup, hourly, ingest, leaderboard, recovery, sessions, trending
from rsvpflow.streaming.app import AppPaths, run_app
from rsvpflow.streaming.archive import start_archive
from rsvpflow.streaming.runner import DRAIN_TRIGGER, await_all

FEED_OUT = ["line_id", "value"]


def _drain(query) -> None:
    await_all([query])


def count_changelog_stream(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Running counts kept as streaming state, each touched key appended with its batch number."""
    base = root or run_dir(spark, "count_changelog")
    _drain(stream_counts.start_changelog(stream_topic(spark, folder), f"{base}/changelog", f"{base}/checkpoint", DRAIN_TRIGGER))
    return spark.read.schema(CHANGELOG_SCHEMA).parquet(f"{base}/changelog").select(*CHANGELOG_COLUMNS)


def detail_archive_stream(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """The topic streamed into the detail archive with micro-batch numbers."""
    base = root or run_dir(spark, "detail_archive")
    _drain(start_archive(stream_topic(spark, folder), f"{base}/archive", f"{base}/checkpoint", DRAIN_TRIGGER))
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(f"{base}/archive")


def rsvp_stream_app(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """The whole application; returns the count changelog it appended."""
    base = root or run_dir(spark, "rsvp_stream_app")
    paths = AppPaths(f"{base}/archive", f"{base}/changelog", f"{base}/checkpoints")
    run_app(lambda: stream_topic(spark, folder), paths, DRAIN_TRIGGER)
    return spark.read.schema(CHANGELOG_SCHEMA).parquet(paths.changelog).select(*CHANGELOG_COLUMNS)


def current_counts_upsert(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """A keyed table of current counts merged per micro-batch, with the last batch that touched each key."""
    base = root or run_dir(spark, "current_counts")
    _drain(stream_counts.start_counts_upsert(stream_topic(spark, folder), f"{base}/table", f"{base}/checkpoint", DRAIN_TRIGGER))
    return stream_counts.read_current_counts(spark, f"{base}/table")


def dedup_stream_by_rsvp(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """The stream with each (rsvp_id, mtime) pair passed once, its earliest copy kept."""
    base = root or run_dir(spark, "dedup_by_rsvp")
    _drain(dedup.start_dedup(stream_topic(spark, folder), f"{base}/out", f"{base}/checkpoint", DRAIN_TRIGGER))
    return dedup.read_dedup(spark, f"{base}/out")


def hourly_response_counts(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Streaming messages per hour of record time and response; late records count in their hour."""
    base = root or run_dir(spark, "hourly_counts")
    _drain(hourly.start_hourly_counts(stream_topic(spark, folder), f"{base}/table", f"{base}/checkpoint", DRAIN_TRIGGER))
    return hourly.read_hourly_counts(spark, f"{base}/table")


def hourly_top_groups(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Streaming top ten groups by yes answers in each hour of record time."""
    base = root or run_dir(spark, "hourly_top_groups")
    _drain(leaderboard.start_hourly_leaderboards(stream_topic(spark, folder), f"{base}/table", f"{base}/checkpoint", DRAIN_TRIGGER))
    return leaderboard.read_hourly_leaderboards(spark, f"{base}/table")


def live_leaderboard(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """For every changelog batch, its ten leading rows with yes and no counts, kept by a stream."""
    base = root or run_dir(spark, "live_leaderboard")
    _drain(leaderboard.start_batch_leaderboards(stream_changelog(spark, folder), f"{base}/table", f"{base}/checkpoint", DRAIN_TRIGGER))
    return leaderboard.read_batch_leaderboards(spark, f"{base}/table")


def json_lines_ingest(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Landed feed lines streamed through, valid JSON lines only, unchanged."""
    base = root or run_dir(spark, "json_lines")
    _drain(ingest.start_valid_lines(stream_feed(spark, folder), f"{base}/out", f"{base}/checkpoint", DRAIN_TRIGGER))
    return _landed(spark, f"{base}/out", FEED_SCHEMA).select(*FEED_OUT)


def feed_detail_ingest(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Landed feed lines validated, parsed and flattened, keeping each line's id."""
    base = root or run_dir(spark, "feed_detail")
    _drain(ingest.start_feed_detail(stream_feed(spark, folder), f"{base}/out", f"{base}/checkpoint", DRAIN_TRIGGER))
    schema = StructType([FEED_SCHEMA["line_id"], *(ARCHIVE_SCHEMA[c] for c in DETAIL_COLUMNS)])
    return _landed(spark, f"{base}/out", schema).select("line_id", *DETAIL_COLUMNS)


def _landed(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """What a stream wrote to ``path``; no rows if it had nothing to write."""
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


RATE_LIMIT = 20


def rate_limited_ingest(spark: SparkSession, folder: str, max_per_trigger: int = RATE_LIMIT,
                        root: str | None = None) -> DataFrame:
    """The topic delivered at most ``max_per_trigger`` records per micro-batch."""
    base = root or run_dir(spark, "rate_limited")
    ingest.land_new_records(read_topic(spark, folder), f"{base}/landing", max_per_trigger)
    if not path_exists(spark, f"{base}/landing"):
        return spark.createDataFrame([], StructType([*ENVELOPE_SCHEMA.fields, StructField("batch_id", LongType())]))
    _drain(ingest.start_paced_copy(ingest.paced_topic(spark, f"{base}/landing"), f"{base}/out", f"{base}/checkpoint", DRAIN_TRIGGER))
    schema = StructType([*ENVELOPE_SCHEMA.fields, StructField("batch_id", LongType())])
    return _landed(spark, f"{base}/out", schema)


def changelog_backfill(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """The count changelog replayed from the whole topic as 20-second batches,
    written partitioned by batch_id ranges (a re-run overwrites what it wrote)."""
    base = root or run_dir(spark, "changelog_backfill")
    detail = backfill.detail_with_batches(read_topic(spark, folder), columns=COUNT_KEYS)
    overwrite_batch_ranges(backfill.changelog_from_batches(detail), f"{base}/changelog")
    return spark.read.parquet(f"{base}/changelog").select(*CHANGELOG_COLUMNS)


def detail_backfill(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """The archive rebuilt from the whole topic, stamped with 20-second batch numbers."""
    base = root or run_dir(spark, "detail_backfill")
    overwrite_batch_ranges(backfill.detail_with_batches(read_topic(spark, folder)), f"{base}/archive")
    return spark.read.parquet(f"{base}/archive").select(*[f.name for f in ARCHIVE_SCHEMA.fields])


def malformed_message_quarantine(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Split the topic in one pass: records without any usable field go to the
    quarantine table with their envelope, all others to the detail rows."""
    base = root or run_dir(spark, "quarantine")
    env = [f.name for f in ENVELOPE_SCHEMA.fields if f.name != "key"]
    flat = mark_unusable(with_leaves(read_topic(spark, folder), DETAIL_COLUMNS, keep=env))
    out = flat.select(
        *[F.when(F.col("quarantined"), F.col(c)).alias(c) if c == "value" else F.col(c) for c in env],
        *DETAIL_COLUMNS,
        "quarantined",
    )
    write_table(out, f"{base}/split", ["quarantined"])
    split = spark.read.parquet(f"{base}/split")
    return split.where(F.col("quarantined").cast("boolean")).select("topic", "partition", "offset", "timestamp", "value")


def kafka_publish(spark: SparkSession, folder: str, servers: str | None = None, topic: str = "rsvp_counts",
                  root: str | None = None) -> DataFrame:
    """Publish every changelog row as an unkeyed JSON record; without Kafka
    servers the records land as Parquet in the shared folder."""
    base = root or run_dir(spark, "kafka_publish")
    records = kafka_records(read_changelog(spark, folder), CHANGELOG_COLUMNS)
    publish_records(records, topic, servers, f"{base}/topic", mode="overwrite")
    return spark.read.parquet(f"{base}/topic") if not servers else records


def feed_relay(spark: SparkSession, folder: str, servers: str | None = None, topic: str = "rsvps",
               root: str | None = None) -> DataFrame:
    """Relay valid feed lines to the topic in line order, one unkeyed record each."""
    base = root or run_dir(spark, "feed_relay")
    records = feed.relay_records(read_feed(spark, folder)).orderBy("line_id")
    publish_records(records, topic, servers, f"{base}/topic", mode="overwrite")
    landed = spark.read.parquet(f"{base}/topic") if not servers else records
    return landed.select("line_id", "key", "value").orderBy("line_id")


def feed_relay_stream(spark: SparkSession, folder: str, servers: str | None = None, topic: str = "rsvps",
                      root: str | None = None) -> DataFrame:
    """Valid feed lines published as they arrive, with the micro-batch that published each."""
    base = root or run_dir(spark, "feed_relay_stream")
    _drain(ingest.start_relay(stream_feed(spark, folder), f"{base}/topic", f"{base}/checkpoint", DRAIN_TRIGGER, servers, topic))
    schema = StructType([FEED_SCHEMA["line_id"], ENVELOPE_SCHEMA["key"], ENVELOPE_SCHEMA["value"], StructField("batch_id", LongType())])
    return _landed(spark, f"{base}/topic", schema)


def member_sessions(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Each member's visits on the stream: first and last message, messages and events; late messages join their visit."""
    base = root or run_dir(spark, "member_sessions")
    _drain(sessions.start_sessions(stream_topic(spark, folder), f"{base}/table", f"{base}/checkpoint", DRAIN_TRIGGER))
    return sessions.read_sessions(spark, f"{base}/table")


def count_stream_recovery(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Counting resumed without its checkpoint: every key's total in the old changelog and its total now."""
    base = root or run_dir(spark, "count_recovery")
    seeds = recovery.seed_stream(read_appends(spark, folder), f"{base}/seeds")
    _drain(recovery.start_seeded_changelog(stream_topic(spark, folder), seeds, f"{base}/changelog", f"{base}/checkpoint", DRAIN_TRIGGER))
    return recovery.read_recovered_counts(spark, seeds.path, _landed(spark, f"{base}/changelog", CHANGELOG_SCHEMA))


def trending_groups_stream(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Hours in which a group got far more answers than is usual for it."""
    base = root or run_dir(spark, "trending_groups")
    _drain(trending.start_trending(stream_topic(spark, folder), f"{base}/surges", f"{base}/levels", f"{base}/checkpoint", DRAIN_TRIGGER))
    return _landed(spark, f"{base}/surges", trending.SURGE_SCHEMA).select(*trending.SURGE_COLUMNS)


def archive_replay(spark: SparkSession, folder: str, servers: str | None = None, topic: str = "rsvps", root: str | None = None) -> DataFrame:
    """The detail archive published again as nested messages, one unkeyed record per row."""
    base = root or run_dir(spark, "archive_replay")
    records = nested_messages(read_archive(spark, folder))
    publish_records(records, topic, servers, f"{base}/topic", mode="overwrite")
    return spark.read.parquet(f"{base}/topic") if not servers else records


def changelog_repair(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """The changelog that records its appends, written anew with each batch once and totals that continue across runs."""
    base = root or run_dir(spark, "changelog_repair")
    write_table(repaired_changelog(read_appends(spark, folder)), f"{base}/changelog")
    return spark.read.parquet(f"{base}/changelog")


def archive_anonymised_export(spark: SparkSession, folder: str, secret: str | None = None, root: str | None = None) -> DataFrame:
    """The detail archive as a table to share: members' names, photos and ids are gone, a token links a member's rows.

    ``secret``, or else MEMBER_TOKEN_SECRET, decides the tokens. Without either a new
    one is drawn, and tokens link rows of this export only.
    """
    base = root or run_dir(spark, "archive_export")
    key = secret or os.environ.get("MEMBER_TOKEN_SECRET") or secrets.token_hex(32)
    write_table(with_member_tokens(read_archive(spark, folder), key), f"{base}/export")
    return spark.read.parquet(f"{base}/export")


def feed_line_validation_report(spark: SparkSession, folder: str) -> DataFrame:
    """Feed lines per class: valid JSON, blank or invalid."""
    return feed.line_class_counts(read_feed(spark, folder))
