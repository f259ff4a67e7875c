"""The streaming application: one topic feeding the archive, the console and the count changelog."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from rsvpflow.streaming.archive import BatchWriter, start_archive
from rsvpflow.streaming.counts import start_changelog, start_changelog_and_console, start_console
from rsvpflow.streaming.runner import await_all


@dataclass
class AppPaths:
    archive: str
    changelog: str
    checkpoints: str


def start_app(source: Callable[[], DataFrame], paths: AppPaths, trigger: dict | None = None,
              console: bool = True, share_counts: bool = False, archive_writer: BatchWriter | None = None,
              changelog_writer: BatchWriter | None = None) -> list[StreamingQuery]:
    """Start the archive, changelog and console queries. Each has its own
    checkpoint, offsets and batch numbers, so the archive's and the changelog's
    batch numbers are not comparable. With ``share_counts`` one count query
    feeds both the changelog and the console, parsing the topic and keeping
    the counts once. Writers send the stamped batches of the archive or the
    changelog to another store, such as documents or an SQL table; a changelog
    writer rules out ``share_counts``."""
    if share_counts and changelog_writer:
        raise ValueError("share_counts writes the changelog itself; leave out changelog_writer")
    queries = [start_archive(source(), paths.archive, f"{paths.checkpoints}/archive", trigger, archive_writer)]
    if share_counts:
        queries.append(start_changelog_and_console(source(), paths.changelog, f"{paths.checkpoints}/changelog", trigger))
        return queries
    queries.append(start_changelog(source(), paths.changelog, f"{paths.checkpoints}/changelog", trigger, changelog_writer))
    if console:
        queries.append(start_console(source(), f"{paths.checkpoints}/console", trigger))
    return queries


def run_app(source: Callable[[], DataFrame], paths: AppPaths, trigger: dict | None = None,
            console: bool = True, share_counts: bool = False, archive_writer: BatchWriter | None = None,
            changelog_writer: BatchWriter | None = None) -> None:
    """Run the application until every query ends; a failing query stops the others."""
    await_all(start_app(source, paths, trigger, console, share_counts, archive_writer, changelog_writer))
