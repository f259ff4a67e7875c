"""Batch queries over the topic table ``rsvp_messages`` in a folder of tables.

Each function takes a session and the folder, reads only the columns it needs
and returns a lazy DataFrame (a few resolve a scalar first, noted where so).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rsvpflow.operators import counts, envelope, graph, group_versions, quality, rsvp_state, venues
from rsvpflow.operators.flatten import decode_envelope as _decode
from rsvpflow.operators.flatten import flatten_detail as _flatten
from rsvpflow.operators.flatten import flatten_detail_wide as _wide
from rsvpflow.operators.flatten import with_leaves
from rsvpflow.schemas import COUNT_KEYS, DETAIL_COLUMNS, GROUP_KEYS
from rsvpflow.sources import read_topic


def _detail(spark: SparkSession, folder: str, columns: list[str]) -> DataFrame:
    return _flatten(read_topic(spark, folder).select("value"), columns)


def decode_envelope(spark: SparkSession, folder: str) -> DataFrame:
    """Payload text (UTF-8, invalid bytes replaced) and record time of every topic record."""
    return _decode(read_topic(spark, folder))


def flatten_detail(spark: SparkSession, folder: str) -> DataFrame:
    """The 22-column detail row of every record; unparseable payloads give all-null rows."""
    return _flatten(read_topic(spark, folder).select("value"))


def flatten_detail_wide(spark: SparkSession, folder: str) -> DataFrame:
    """Detail row plus partition, offset, rsvp_id, mtime, group_urlname and record time."""
    return _wide(read_topic(spark, folder))


def response_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Messages with a response per group name, place and response over the whole topic."""
    return counts.response_counts(_detail(spark, folder, COUNT_KEYS))


def all_time_top_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The ten largest count keys over the whole topic, ranked, ties by the keys."""
    return counts.all_time_top_groups(_detail(spark, folder, COUNT_KEYS))


def distinct_members_by_group(spark: SparkSession, folder: str) -> DataFrame:
    """Per group id: messages, distinct members and distinct members answering yes."""
    return counts.distinct_members_by_group(_detail(spark, folder, ["group_id", "member_id", "response"]))


def distinct_member_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The seven count keys with distinct members instead of messages."""
    return counts.distinct_member_counts(_detail(spark, folder, COUNT_KEYS + ["member_id"]))


def approx_distinct_members_by_group(spark: SparkSession, folder: str) -> DataFrame:
    """Per group id: HyperLogLog++ estimate of distinct members."""
    return counts.approx_distinct_members_by_group(_detail(spark, folder, ["group_id", "member_id"]))


def response_pivot_by_group(spark: SparkSession, folder: str) -> DataFrame:
    """Per group key: yes, no, other and missing response counts side by side."""
    return counts.response_pivot_by_group(_detail(spark, folder, COUNT_KEYS))


def topic_rsvp_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per group topic urlkey: messages listing it, their yes answers and distinct groups."""
    return counts.topic_rsvp_counts(_detail(spark, folder, ["group_topics", "group_id", "response"]))


def venue_response_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Response counts per venue id, name and coordinates."""
    return counts.venue_response_counts(_detail(spark, folder, counts.VENUE_KEYS + ["response"]))


def member_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per member: messages, distinct groups and events, yes answers."""
    return counts.member_activity(_detail(spark, folder, ["member_id", "group_id", "event_id", "response"]))


def geo_response_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Response counts by country, state and city with subtotals and a grand total."""
    return counts.geo_response_rollup(_detail(spark, folder, ["group_country", "group_state", "group_city", "response"]))


def group_rename_report(spark: SparkSession, folder: str) -> DataFrame:
    """Group ids seen under two or more names, which splits their counts."""
    return counts.group_rename_report(_detail(spark, folder, ["group_id", "group_name"]))


def namesake_groups_report(spark: SparkSession, folder: str) -> DataFrame:
    """Group keys shared by two or more group ids, whose counts merge."""
    return counts.namesake_groups_report(_detail(spark, folder, GROUP_KEYS + ["group_id"]))


def response_value_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Every response text with its count and a trimmed, lower-cased form."""
    return counts.response_value_profile(_detail(spark, folder, ["response"]))


def detail_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """For each of the 22 detail columns, how many detail rows leave it null."""
    return counts.detail_null_profile(_detail(spark, folder, DETAIL_COLUMNS), DETAIL_COLUMNS)


def heavy_hitter_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups with at least 1% of the messages that name a group (resolves the total first)."""
    return counts.heavy_hitters(_detail(spark, folder, ["group_id"]), "group_id", threshold=0.01)


def partition_offset_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic partition: records, offset and time ranges, null payloads."""
    return envelope.partition_offset_summary(read_topic(spark, folder))


def late_record_report(spark: SparkSession, folder: str) -> DataFrame:
    """Records older than a record at a lower offset of their partition, with the lag."""
    return envelope.late_records(read_topic(spark, folder))


def redelivered_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Payloads carried two or more times, byte for byte, with copies and time span."""
    return envelope.redelivered_messages(read_topic(spark, folder))


def _wide_cols(spark: SparkSession, folder: str, columns: list[str]) -> DataFrame:
    return with_leaves(read_topic(spark, folder), columns, keep=["partition", "offset", "timestamp"])


STATE_LEAVES = ["rsvp_id", "mtime", "response", "guests", "member_id", "event_id", "group_id"] + GROUP_KEYS


def latest_rsvp_state(spark: SparkSession, folder: str) -> DataFrame:
    """The last message of every rsvp_id: re-sent copies and changed answers count once."""
    return rsvp_state.latest_rsvp_state(_wide_cols(spark, folder, STATE_LEAVES))


def current_response_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The seven-key counts over current RSVPs only."""
    return rsvp_state.current_response_counts(latest_rsvp_state(spark, folder))


def event_headcount(spark: SparkSession, folder: str) -> DataFrame:
    """Per event: current yes answers plus the guests they bring."""
    return rsvp_state.event_headcount(latest_rsvp_state(spark, folder))


def event_yes_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Per event: the running count of current yes answers by hour until the event starts."""
    return rsvp_state.yes_timeline(_wide_cols(spark, folder, ["rsvp_id", "mtime", "response", "event_id", "time"]))


def response_flips(spark: SparkSession, folder: str) -> DataFrame:
    """RSVPs whose answer changed, with first and last answer and number of changes."""
    return rsvp_state.response_flips(_wide_cols(spark, folder, ["rsvp_id", "mtime", "response"]))


def ingest_lag_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day: approximate 50th, 90th and 99th percentiles of record time minus mtime."""
    return rsvp_state.ingest_lag_quantiles(_wide_cols(spark, folder, ["mtime"]))


def coordinate_validation_report(spark: SparkSession, folder: str) -> DataFrame:
    """Group and venue coordinates that are missing, not numbers, out of range or 0,0."""
    return quality.coordinate_validation(_wide_cols(spark, folder, DETAIL_COLUMNS))


# Reference SQL for the envelope-level topic queries over the view ``rsvp_messages``.
PARTITION_OFFSET_SUMMARY_SQL = """
SELECT topic, "partition", CAST(count(*) AS BIGINT) AS records,
       min("offset") AS min_offset, max("offset") AS max_offset,
       min("timestamp") AS first_timestamp, max("timestamp") AS last_timestamp,
       CAST(count(*) FILTER (WHERE value IS NULL) AS BIGINT) AS null_values
FROM rsvp_messages
GROUP BY topic, "partition"
"""

LATE_RECORD_REPORT_SQL = """
WITH r AS (
  SELECT topic, "partition", "offset", "timestamp",
         max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
  FROM rsvp_messages
)
SELECT topic, "partition", "offset", "timestamp",
       CAST(epoch_us(prior) - epoch_us("timestamp") AS BIGINT) AS lag_us
FROM r WHERE "timestamp" < prior
"""

REDELIVERED_MESSAGES_SQL = """
SELECT value, CAST(count(*) AS BIGINT) AS copies, min("timestamp") AS first_timestamp,
       max("timestamp") AS last_timestamp, CAST(count(DISTINCT "partition") AS BIGINT) AS partitions
FROM rsvp_messages
WHERE value IS NOT NULL
GROUP BY value
HAVING count(*) >= 2
"""


def group_similarity_by_members(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of groups (at least 5 members each) whose member sets largely overlap."""
    return graph.similar_groups(_detail(spark, folder, ["group_id", "member_id"]))


def group_member_components(spark: SparkSession, folder: str) -> DataFrame:
    """Each group's connected component through shared members, labelled by its smallest group id."""
    return graph.connected_components(_detail(spark, folder, ["group_id", "member_id"]))


def member_retention_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Of the members first seen in a week, how many are active in each later week."""
    return counts.retention_cohorts(with_leaves(read_topic(spark, folder), ["member_id"], keep=["timestamp"]))


def topic_pair_affinity(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of group topics that occur together on groups far more often than chance (resolves the number of groups first)."""
    return counts.topic_pairs(_detail(spark, folder, ["group_id", "group_topics"]))


def group_weekly_new_members(spark: SparkSession, folder: str) -> DataFrame:
    """Per group and ISO week: members seen there for the first time, and members so far."""
    return counts.weekly_new_members(with_leaves(read_topic(spark, folder), ["group_id", "member_id"], keep=["timestamp"]))


def group_history(spark: SparkSession, folder: str) -> DataFrame:
    """Dated versions of every group: one for each change of its name, address or place."""
    return group_versions.group_history(_wide_cols(spark, folder, ["group_id", "mtime", *group_versions.VERSION_COLUMNS]))


def rsvp_group_version(spark: SparkSession, folder: str) -> DataFrame:
    """Every message with the version of its group that was valid when it was answered."""
    messages = with_leaves(read_topic(spark, folder), ["group_id", "mtime"], keep=["topic", "partition", "offset", "timestamp"])
    return group_versions.messages_with_version(messages, group_history(spark, folder))


def nearby_venue_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of venue ids at most 100 metres apart, probably one venue entered twice."""
    return venues.nearby_venues(_detail(spark, folder, ["venue_id", "lat", "lon"]))


def member_double_bookings(spark: SparkSession, folder: str) -> DataFrame:
    """Members whose current answer is yes to two events that overlap."""
    starts = rsvp_state.event_starts(_wide_cols(spark, folder, ["rsvp_id", "mtime", "event_id", "time"]))
    return rsvp_state.double_bookings(latest_rsvp_state(spark, folder), starts)
