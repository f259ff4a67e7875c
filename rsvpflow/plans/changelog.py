"""Batch queries over the count changelog ``response_count_log`` and the archive ``detail_archive``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rsvpflow.operators import archive, changelog
from rsvpflow.operators.changelog_runs import changelog_gaps
from rsvpflow.session import materialize
from rsvpflow.sources import read_appends, read_archive, read_changelog, read_newest_batch_jdbc


def max_batch_id(spark: SparkSession, folder: str) -> DataFrame:
    """The newest micro-batch number of the count changelog (null when empty)."""
    return changelog.max_batch_id(read_changelog(spark, folder))


def latest_batch(spark: SparkSession, folder: str) -> DataFrame:
    """The changelog rows of the newest micro-batch."""
    return changelog.latest_batch(read_changelog(spark, folder))


def split_response_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Each changelog count under a yes or a no column by exact response text."""
    return changelog.split_response_counts(read_changelog(spark, folder))


def top_groups_grid(spark: SparkSession, folder: str) -> DataFrame:
    """The dashboard grid: the ten leading counts of the newest changelog batch."""
    return changelog.top_groups_grid(read_changelog(spark, folder))


def top_groups_yes_no(spark: SparkSession, folder: str) -> DataFrame:
    """The dashboard bars: the grid's rows as group name with yes and no counts."""
    return changelog.top_groups_yes_no(read_changelog(spark, folder))


def final_counts_from_changelog(spark: SparkSession, folder: str) -> DataFrame:
    """The latest recorded count of every key (greatest batch, then count)."""
    return changelog.final_counts_from_changelog(read_changelog(spark, folder))


def changelog_increments(spark: SparkSession, folder: str) -> DataFrame:
    """Per key, each distinct changelog row's step from the previous one; restarts show as negative steps."""
    return changelog.changelog_increments(read_changelog(spark, folder))


def changelog_distinct_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Changelog rows once each, with how often retried appends repeated them."""
    return changelog.changelog_distinct_rows(read_changelog(spark, folder))


def archive_response_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The seven-key counts recomputed from the detail archive."""
    return archive.archive_response_counts(read_archive(spark, folder))


def archive_batch_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Per archive batch number: rows, all-null rows and distinct rows."""
    return archive.archive_batch_sizes(read_archive(spark, folder))


def archive_repeated_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Archive rows stored two or more times, with their copies."""
    return archive.archive_repeated_rows(read_archive(spark, folder))


def changelog_gap_report(spark: SparkSession, folder: str) -> DataFrame:
    """Batches that the changelog lost or repeated, told from its appends."""
    return changelog_gaps(read_appends(spark, folder))


def read_dashboard_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str]):
    """The dashboard's grid and bars from the SQL table of the count stream; the database sends its newest batch only."""
    return dashboard(read_newest_batch_jdbc(spark, url, table, properties))


def dashboard(batch):
    """Grid and bars from the rows of one batch, read once so that both show the same."""
    rows = materialize(batch, "dashboard")
    newest = changelog.newest_batch_number(rows)
    return changelog.top_groups_grid(rows, newest=newest), changelog.top_groups_yes_no(rows, newest=newest)


def read_dashboard(spark: SparkSession, changelog_path: str):
    """The dashboard's grid and bars over a changelog written by the count
    stream: the newest batch comes from the writer's marker, so a refresh
    reads one batch folder instead of every batch number."""
    from rsvpflow.schemas import CHANGELOG_SCHEMA
    from rsvpflow.sinks import newest_batch_marker

    table = spark.read.schema(CHANGELOG_SCHEMA).parquet(changelog_path)
    newest = newest_batch_marker(spark, changelog_path)
    return changelog.top_groups_grid(table, newest=newest), changelog.top_groups_yes_no(table, newest=newest)
