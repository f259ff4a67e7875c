"""Drained streams over whole tables against batch recomputation of the same result."""

import collections

import pytest
from pyspark.sql import functions as F

from rsvpflow.operators.changelog import rank_each_batch
from rsvpflow.plans import streams, topic
from rsvpflow.schemas import COUNT_KEYS, GROUP_KEYS
from rsvpflow.sources import read_changelog

from helpers import diff, rows_of, same_multiset

WHICH = ["small", "odd"]


@pytest.fixture(params=WHICH)
def folder(request):
    return request.getfixturevalue(request.param)


def test_changelog_stream_laws(spark, folder):
    log = streams.count_changelog_stream(spark, folder)
    last = log.groupBy(*COUNT_KEYS).agg(F.max_by("response_count", "batch_id").alias("n"))
    assert same_multiset(rows_of(last), rows_of(topic.response_counts(spark, folder)))
    assert rows_of(log.agg(F.min("batch_id"))) == [(0,)]


def test_upsert_holds_one_shot_counts(spark, folder):
    table = streams.current_counts_upsert(spark, folder)
    got = rows_of(table.select(*COUNT_KEYS, "response_count"))
    assert same_multiset(got, rows_of(topic.response_counts(spark, folder)))
    assert rows_of(table.agg(F.min("last_batch_id"))) == [(0,)]


def test_archive_stream_equals_flatten(spark, folder):
    archive = streams.detail_archive_stream(spark, folder)
    assert same_multiset(rows_of(archive.drop("batch_id")), rows_of(topic.flatten_detail(spark, folder)))


def test_hourly_counts_and_leaders(spark, folder):
    wide = topic.flatten_detail_wide(spark, folder).select(*GROUP_KEYS, "response", "timestamp").collect()
    hours = collections.Counter()
    yes = collections.Counter()
    for r in wide:
        h = r["timestamp"].replace(minute=0, second=0, microsecond=0)
        hours[(h, r["response"])] += 1
        if r["response"] == "yes":
            yes[(h, tuple(r[c] for c in GROUP_KEYS))] += 1
    got = streams.hourly_response_counts(spark, folder).select("window_start", "response", "messages")
    want = [(h, resp, n) for (h, resp), n in hours.items()]
    from helpers import norm

    want = [tuple(norm(x) for x in w) for w in want]
    assert same_multiset(rows_of(got), want), diff(rows_of(got), want)

    by_hour = collections.defaultdict(list)
    for (h, key), n in yes.items():
        by_hour[h].append((key, n))
    expected = []
    for h, items in by_hour.items():
        items.sort(key=lambda kv: (-kv[1], *[(v is None, (v or "").encode()) for v in kv[0]]))
        for i, (key, n) in enumerate(items[:10]):
            expected.append(tuple(norm(x) for x in (h, i + 1, *key, n)))
    leaders = streams.hourly_top_groups(spark, folder)
    assert same_multiset(rows_of(leaders), expected), diff(rows_of(leaders), expected)


def test_live_leaderboard_equals_batch_ranking(spark, folder):
    live = streams.live_leaderboard(spark, folder)
    batch = rank_each_batch(read_changelog(spark, folder))
    cols = ["batch_id", "rank", "response_count"] + COUNT_KEYS + ["yes_response_count", "no_response_count"]
    assert same_multiset(rows_of(live.select(*cols)), rows_of(batch.select(*cols)))
    newest = live.agg(F.max("batch_id")).first()[0]
    grid = topic_grid(spark, folder)
    assert rows_of(live.where(F.col("batch_id") == newest).orderBy("rank").drop("rank", "yes_response_count", "no_response_count")) == grid


def topic_grid(spark, folder):
    from rsvpflow.plans import changelog

    return rows_of(changelog.top_groups_grid(spark, folder))


def test_reruns_resume_or_overwrite(spark, small, scratch):
    first = rows_of(streams.changelog_backfill(spark, small, root=f"{scratch}/b"))
    again = rows_of(streams.changelog_backfill(spark, small, root=f"{scratch}/b"))
    assert same_multiset(first, again)
    log1 = rows_of(streams.count_changelog_stream(spark, small, root=f"{scratch}/s"))
    log2 = rows_of(streams.count_changelog_stream(spark, small, root=f"{scratch}/s"))
    assert same_multiset(log1, log2)
