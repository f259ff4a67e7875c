"""Runs that are repeated, and the parts of the Kafka, SQL and document stores that need no server."""

import collections
import datetime

from rsvpflow.operators.counts import retention_cohorts, weekly_new_members
from rsvpflow.plans import changelog, streams
from rsvpflow.schemas import ARCHIVE_SCHEMA
from rsvpflow.sinks.documents import with_document_ids
from rsvpflow.sinks.jdbc import table_exists
from rsvpflow.sources import read_archive, read_changelog
from rsvpflow.sources.kafka import kafka_options

from helpers import rows_of
from streams import add_batch, envelope_rows


def test_paced_intake_goes_on_with_new_records(spark, scratch):
    """Made-up records of two partitions; more arrive before the second run, none before the third."""
    sizes = []
    for k in (0, 1, 1):
        if len(sizes) == k:
            rows = [r for p in (0, 1) for r in envelope_rows(["{}"] * (12 + k), partition=p, start_offset=12 * k)]
            add_batch(spark, f"{scratch}/in", "rsvp_messages", rows, k)
        got = streams.rate_limited_ingest(spark, f"{scratch}/in", 5, f"{scratch}/out").collect()
        sizes.append(len(got))
        batches = collections.Counter(r["batch_id"] for r in got)
        assert len({(r["partition"], r["offset"]) for r in got}) == len(got)
        assert sorted(batches) == list(range(len(batches))) and max(batches.values()) <= 5
        for p in (0, 1):
            order = [r["batch_id"] for r in sorted((r for r in got if r["partition"] == p), key=lambda r: r["offset"])]
            assert order == sorted(order)
    assert sizes == [24, 50, 50]


def test_weeks_begin_on_monday_in_utc(spark):
    """A Sunday evening in UTC, which is Monday already further east."""
    evening = datetime.datetime(2026, 3, 8, 20, tzinfo=datetime.timezone.utc)
    rows = spark.createDataFrame([("g", "m", evening)], "group_id string, member_id string, timestamp timestamp")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        assert weekly_new_members(rows).first()["week_start"] == datetime.date(2026, 3, 2)
        assert retention_cohorts(rows).first()["cohort_week"] == datetime.date(2026, 3, 2)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


class Names:
    """Stands in for a database's list of tables, which compares names exactly."""

    def __init__(self, *names):
        self.names = names

    def getTables(self, catalog, schema, name, kinds):
        self.found = (schema, name) in self.names
        return self

    def next(self):
        return self.found

    def close(self):
        pass


def test_table_is_found_whatever_its_capitals():
    assert table_exists(Names((None, "RSVP_COUNTS")), "rsvp_counts")
    assert table_exists(Names(("app", "counts")), "App.Counts")
    assert not table_exists(Names((None, "other")), "counts")


def test_replayed_documents_have_the_same_ids(spark, odd):
    """Equal rows are told apart, and another split into tasks changes nothing."""
    batch = read_archive(spark, odd)
    first = sorted(r["_id"] for r in with_document_ids(batch, 3).select("_id").collect())
    assert len(set(first)) == len(first) == batch.count()
    assert first == sorted(r["_id"] for r in with_document_ids(batch.repartition(7), 3).select("_id").collect())
    assert not set(first) & {r["_id"] for r in with_document_ids(batch, 4).select("_id").collect()}
    assert with_document_ids(spark.createDataFrame([], ARCHIVE_SCHEMA), 0).collect() == []


def test_dashboard_from_the_rows_of_one_batch(spark, small):
    newest = changelog.latest_batch(spark, small)
    grid, bars = changelog.dashboard(newest)
    assert rows_of(grid) == rows_of(changelog.top_groups_grid(spark, small))
    assert rows_of(bars) == rows_of(changelog.top_groups_yes_no(spark, small))
    grid, bars = changelog.dashboard(read_changelog(spark, small).limit(0))
    assert grid.collect() == bars.collect() == []


def test_kafka_options():
    assert kafka_options("b:9092", "rsvps") == {
        "kafka.bootstrap.servers": "b:9092", "subscribe": "rsvps", "startingOffsets": "latest", "failOnDataLoss": "true"}
    found = kafka_options("b:9092", "rsvps", "earliest", 20, {"failOnDataLoss": "false"}, 64)
    assert (found["startingOffsets"], found["maxOffsetsPerTrigger"], found["minPartitions"], found["failOnDataLoss"]) == ("earliest", "20", "64", "false")
