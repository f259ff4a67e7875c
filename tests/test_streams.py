"""Streaming jobs over small multi-file topics: batch numbering, state, restart and replay."""

import collections
import datetime

import pytest

from pyspark.sql import functions as F

from rsvpflow.operators.flatten import flatten_detail
from rsvpflow.schemas import CHANGELOG_SCHEMA, COUNT_KEYS
from rsvpflow.sources import read_topic, stream_changelog, stream_topic
from rsvpflow.streaming import counts, dedup, hourly, leaderboard
from rsvpflow.streaming.app import AppPaths, run_app
from rsvpflow.streaming.runner import DRAIN_TRIGGER, await_all

from helpers import rows_of, same_multiset
from streams import T0, add_changelog_batch, add_topic_batch, message

# Made-up three-batch scenario: groups differ only in name.
BATCH0 = [message("A", "yes")] * 3 + [message("A", "no")] + [message("B", "yes")] * 2
BATCH1 = [message("B", "yes")] * 2 + [message("C"), "not json"]
BATCH2 = [message("A", "no"), message("B", "waitlist"), message("C")]

EXPECTED_CHANGELOG = [
    ("A", "yes", 3, 0), ("A", "no", 1, 0), ("B", "yes", 2, 0),
    ("B", "yes", 4, 1), ("C", None, 0, 1), (None, None, 0, 1),
    ("A", "no", 2, 2), ("B", "waitlist", 1, 2), ("C", None, 0, 2),
]


def stream(spark, folder):
    return stream_topic(spark, folder, max_files_per_trigger=1)


def changelog_rows(spark, path):
    df = spark.read.parquet(path)
    return rows_of(df.select("group_name", "response", "response_count", "batch_id"))


def test_changelog_three_batches_restart_and_replay(spark, scratch):
    topic = f"{scratch}/topic"
    add_topic_batch(spark, topic, BATCH0, 0)
    add_topic_batch(spark, topic, BATCH1, 1, start_offset=100)
    out, ck = f"{scratch}/changelog", f"{scratch}/ck"
    await_all([counts.start_changelog(stream(spark, topic), out, ck, DRAIN_TRIGGER)])
    add_topic_batch(spark, topic, BATCH2, 2, start_offset=200)
    # The restart resumes from the checkpoint: counts and batch numbers continue.
    await_all([counts.start_changelog(stream(spark, topic), out, ck, DRAIN_TRIGGER)])
    assert same_multiset(changelog_rows(spark, out), EXPECTED_CHANGELOG)
    # Partition discovery would narrow batch_id to int; readers give the schema.
    full = spark.read.schema(CHANGELOG_SCHEMA).parquet(out)
    assert full.columns[:7] == COUNT_KEYS and full.count() == len(EXPECTED_CHANGELOG)


def test_replayed_batch_rewrites_only_itself(spark, scratch):
    from rsvpflow.sinks import overwrite_batches

    out = f"{scratch}/t"
    df = spark.createDataFrame([("A", 1, 0), ("B", 2, 1)], "g string, n long, batch_id long")
    overwrite_batches(df, out)
    overwrite_batches(spark.createDataFrame([("B", 2, 1)], "g string, n long, batch_id long"), out)
    assert sorted(rows_of(spark.read.parquet(out).select("g", "n", "batch_id"))) == [("A", 1, 0), ("B", 2, 1)]


def test_version_is_written_where_its_rows_are(spark, scratch):
    from rsvpflow.sinks import write_version

    rows = spark.range(0, 300, 1, 3)
    write_version(rows, scratch, 0)
    write_version(rows, scratch, 1)
    files = spark.read.parquet(scratch).groupBy("version", F.input_file_name()).agg(F.min("id"), F.max("id"))
    assert sorted(tuple(r)[0:1] + tuple(r)[2:] for r in files.collect()) == [
        (v, at, at + 99) for v in (0, 1) for at in (0, 100, 200)]
    write_version(rows.limit(0), scratch, 1)
    assert rows_of(spark.read.parquet(scratch).groupBy("version").count()) == [(0, 300)]


def test_app_feeds_archive_and_changelog(spark, scratch):
    topic = f"{scratch}/topic"
    for i, b in enumerate([BATCH0, BATCH1, BATCH2]):
        add_topic_batch(spark, topic, b, i, start_offset=100 * i)
    paths = AppPaths(f"{scratch}/archive", f"{scratch}/changelog", f"{scratch}/ck")
    run_app(lambda: stream(spark, topic), paths, DRAIN_TRIGGER)
    assert same_multiset(changelog_rows(spark, paths.changelog), EXPECTED_CHANGELOG)
    archive = spark.read.parquet(paths.archive)
    assert archive.count() == 13
    assert sorted(r[0] for r in archive.groupBy("batch_id").count().select("batch_id").collect()) == [0, 1, 2]
    nulls = archive.where(F.col("batch_id") == 1).where(F.col("group_name").isNull() & F.col("response").isNull())
    assert nulls.count() == 1


def test_upsert_table_holds_final_counts(spark, scratch):
    topic = f"{scratch}/topic"
    for i, b in enumerate([BATCH0, BATCH1, BATCH2]):
        add_topic_batch(spark, topic, b, i, start_offset=100 * i)
    table, ck = f"{scratch}/table", f"{scratch}/ck"
    await_all([counts.start_counts_upsert(stream(spark, topic), table, ck, DRAIN_TRIGGER)])
    got = rows_of(counts.read_current_counts(spark, table).select("group_name", "response", "response_count", "last_batch_id"))
    want = [("A", "yes", 3, 0), ("A", "no", 2, 2), ("B", "yes", 4, 1), ("B", "waitlist", 1, 2), ("C", None, 0, 2), (None, None, 0, 1)]
    assert same_multiset(got, want)
    one_shot = rows_of(flatten_detail(read_topic(spark, topic), COUNT_KEYS).groupBy(*COUNT_KEYS).agg(F.count("response")))
    final = rows_of(counts.read_current_counts(spark, table).select(*COUNT_KEYS, "response_count"))
    assert same_multiset(final, one_shot)


def test_dedup_keeps_the_earliest_copy_however_late_it_arrives(spark, scratch):
    topic = f"{scratch}/my topic"
    # Made-up copies of pair (1, 100); the oldest arrives last.
    add_topic_batch(spark, topic, [message("A", "yes", rsvp_id=1, mtime=100)], 0, start=T0)
    later = [message("A2", "yes", rsvp_id=1, mtime=100), message("B", "no", rsvp_id=2, mtime=5), message("X", "no", mtime=7)]
    add_topic_batch(spark, topic, later, 1, start_offset=10, start=T0 + datetime.timedelta(hours=1))
    late = [message("A3", "no", rsvp_id=1, mtime=100), message("B", "yes", rsvp_id=2, mtime=6)]
    add_topic_batch(spark, topic, late, 2, start_offset=20, start=T0 - datetime.timedelta(days=1))
    out, ck = f"{scratch}/out", f"{scratch}/ck"
    for _ in range(2):
        source = stream_topic(spark, topic, max_files_per_trigger=1)
        await_all([dedup.start_dedup(source, out, ck, DRAIN_TRIGGER)])
        got = sorted(rows_of(dedup.read_dedup(spark, out).select("rsvp_id", "mtime", "group_name")))
        assert got == [("1", "100", "A3"), ("2", "5", "B"), ("2", "6", "B")]


def test_streams_with_nothing_to_write_give_empty_tables(spark, scratch):
    from rsvpflow.plans import streams as plans
    from rsvpflow.schemas import FEED_SCHEMA

    add_topic_batch(spark, f"{scratch}/rsvp_messages.parquet", [message("A", "no"), "oops"], 0, start=T0)
    spark.createDataFrame([(1, "not json"), (2, "")], FEED_SCHEMA).write.parquet(f"{scratch}/feed_lines.parquet")
    for job in (plans.hourly_top_groups, plans.json_lines_ingest, plans.feed_detail_ingest, plans.dedup_stream_by_rsvp):
        assert job(spark, scratch).collect() == []


def test_hourly_counts_take_late_records(spark, scratch):
    topic = f"{scratch}/topic"
    add_topic_batch(spark, topic, [message("A", "yes")] * 2, 0, start=T0)
    add_topic_batch(spark, topic, [message("A", "yes"), "oops"], 1, start=T0 + datetime.timedelta(hours=3))
    add_topic_batch(spark, topic, [message("B", "yes")], 2, start=T0 + datetime.timedelta(minutes=5))
    table, ck = f"{scratch}/table", f"{scratch}/ck"
    await_all([hourly.start_hourly_counts(stream(spark, topic), table, ck, DRAIN_TRIGGER)])
    got = sorted(rows_of(hourly.read_hourly_counts(spark, table).select(F.hour("window_start"), "response", "messages")), key=str)
    assert got == sorted([(12, "yes", 3), (15, "yes", 1), (15, None, 1)], key=str)

    lb, ck2 = f"{scratch}/lb", f"{scratch}/ck2"
    await_all([leaderboard.start_hourly_leaderboards(stream(spark, topic), lb, ck2, DRAIN_TRIGGER)])
    got = sorted(rows_of(leaderboard.read_hourly_leaderboards(spark, lb).select(F.hour("window_start"), "rank", "group_name", "yes_messages")))
    assert got == [(12, 1, "A", 2), (12, 2, "B", 1), (15, 1, "A", 1)]


def test_batch_leaderboards_merge_arrivals(spark, scratch):
    folder = f"{scratch}/tables"
    def row(g, r, n, b):
        return (g, None, None, None, None, None, r, n, b)

    add_changelog_batch(spark, folder, [row(f"g{i}", "yes", i, 5) for i in range(8)], 0)
    add_changelog_batch(spark, folder, [row(f"h{i}", "no", 10 + i, 5) for i in range(4)] + [row("z", "yes", 1, 6)], 1)
    table, ck = f"{scratch}/lb", f"{scratch}/ck"
    await_all([leaderboard.start_batch_leaderboards(stream_changelog(spark, folder, 1), table, ck, DRAIN_TRIGGER)])
    got = rows_of(leaderboard.read_batch_leaderboards(spark, table).select("batch_id", "rank", "group_name", "yes_response_count", "no_response_count"))
    want5 = [("h3", 0, 13), ("h2", 0, 12), ("h1", 0, 11), ("h0", 0, 10)] + [(f"g{i}", i, 0) for i in range(7, 1, -1)]
    assert sorted(got) == sorted([(5, i + 1, *w) for i, w in enumerate(want5)] + [(6, 1, "z", 1, 0)])


def test_dedup_stream_equals_batch_first_copies(spark, small):
    from rsvpflow.operators.flatten import flatten_detail_wide
    from rsvpflow.operators.rsvp_state import first_copy_per_pair
    from rsvpflow.plans import streams as stream_plans
    from rsvpflow.schemas import DETAIL_COLUMNS

    streamed = stream_plans.dedup_stream_by_rsvp(spark, small)
    batch = first_copy_per_pair(flatten_detail_wide(read_topic(spark, small)), DETAIL_COLUMNS)
    assert same_multiset(rows_of(streamed), rows_of(batch))


def test_archive_to_documents_keeps_nested_topics(spark, scratch):
    from rsvpflow.sinks import append_documents
    from rsvpflow.streaming.archive import start_archive

    topic = f"{scratch}/topic"
    # Made-up messages with topic lists: empty, with a null element, and filled.
    msgs = [
        '{"group":{"group_name":"A","group_topics":[]},"response":"yes"}',
        '{"group":{"group_name":"B","group_topics":[null]},"response":"no"}',
        '{"group":{"group_name":"C","group_topics":[{"urlkey":"k","topic_name":"K"}]}}',
    ]
    add_topic_batch(spark, topic, msgs, 0)
    docs = f"{scratch}/docs"
    q = start_archive(stream(spark, topic), None, f"{scratch}/ck", DRAIN_TRIGGER,
                      writer=lambda b, i: append_documents(b, i, docs))
    await_all([q])
    from rsvpflow.schemas import DETAIL_SCHEMA

    got = {r["group_name"]: r["group_topics"] for r in spark.read.schema(DETAIL_SCHEMA).json(docs).collect()}
    assert got["A"] == [] and got["B"] == [None] and got["C"][0]["urlkey"] == "k"


def test_compaction_keeps_the_current_view(spark, scratch):
    from rsvpflow.sinks import read_latest, write_version_compacting

    table = f"{scratch}/kv"
    schema = "k string, n long"
    batches = [[("a", 1), (None, 5)], [("a", 2), ("b", 1)], [("c", 3)], [("b", 7)]]
    for v, rows in enumerate(batches):
        write_version_compacting(spark.createDataFrame(rows, schema), table, v, ["k"], every=2)
    # Replaying the snapshot batch leaves the same view.
    write_version_compacting(spark.createDataFrame(batches[2], schema), table, 2, ["k"], every=2)
    view = read_latest(spark, table, ["k"])
    assert sorted(rows_of(view.select("k", "n")), key=repr) == sorted([("a", 2), ("b", 7), ("c", 3), (None, 5)], key=repr)
    assert {r[0] for r in view.select("version").distinct().collect()} <= {2, 3}


def test_a_failing_sink_stops_the_others(spark, scratch):
    import pytest
    from rsvpflow.streaming.runner import start_batches

    topic = f"{scratch}/topic"
    add_topic_batch(spark, topic, BATCH0, 0)

    def broken(batch, batch_id):
        raise RuntimeError("sink unavailable")

    slow = start_batches(stream(spark, topic), lambda b, i: b.count(), f"{scratch}/ck1", "append",
                         {"processingTime": "1 second"})
    bad = start_batches(stream(spark, topic), broken, f"{scratch}/ck2", "append", DRAIN_TRIGGER)
    with pytest.raises(Exception, match="sink unavailable"):
        await_all([slow, bad])
    assert not slow.isActive


def test_changelog_law_for_random_batch_splits(spark, small, scratch):
    import random

    from rsvpflow.plans import topic as topic_plans

    records = read_topic(spark, small).orderBy("partition", "offset").collect()
    one_shot = rows_of(topic_plans.response_counts(spark, small))
    rng = random.Random(20260302)
    for trial in range(2):
        folder = f"{scratch}/split{trial}"
        cuts = sorted(rng.sample(range(1, len(records)), rng.randint(1, 3)))
        for seq, (a, b) in enumerate(zip([0] + cuts, cuts + [len(records)])):
            rows = [tuple(r) for r in records[a:b]]
            from streams import add_batch

            add_batch(spark, folder, "rsvp_messages", rows, seq)
        out = f"{scratch}/log{trial}"
        await_all([counts.start_changelog(stream(spark, folder), out, f"{scratch}/ck{trial}", DRAIN_TRIGGER)])
        log = spark.read.schema(CHANGELOG_SCHEMA).parquet(out)
        last = log.groupBy(*COUNT_KEYS).agg(F.max_by("response_count", "batch_id"))
        assert same_multiset(rows_of(last), one_shot)
        assert rows_of(log.agg(F.countDistinct("batch_id"))) == [(len(cuts) + 1,)]


def test_dashboard_reads_the_newest_batch_marker(spark, scratch):
    from rsvpflow.plans.changelog import read_dashboard
    from rsvpflow.sinks import newest_batch_marker

    topic = f"{scratch}/topic"
    for i, b in enumerate([BATCH0, BATCH1, BATCH2]):
        add_topic_batch(spark, topic, b, i, start_offset=100 * i)
    out = f"{scratch}/changelog"
    await_all([counts.start_changelog(stream(spark, topic), out, f"{scratch}/ck", DRAIN_TRIGGER)])
    assert newest_batch_marker(spark, out) == 2
    grid, bars = read_dashboard(spark, out)
    assert sorted(rows_of(grid.select("group_name", "response", "response_count", "batch_id")), key=repr) == sorted(
        [("A", "no", 2, 2), ("B", "waitlist", 1, 2), ("C", None, 0, 2)], key=repr
    )
    assert rows_of(bars) == [("A", 0, 2), ("B", 0, 0), ("C", 0, 0)]


def test_app_with_shared_count_query(spark, scratch):
    topic = f"{scratch}/topic"
    for i, b in enumerate([BATCH0, BATCH1, BATCH2]):
        add_topic_batch(spark, topic, b, i, start_offset=100 * i)
    paths = AppPaths(f"{scratch}/archive", f"{scratch}/changelog", f"{scratch}/ck")
    run_app(lambda: stream(spark, topic), paths, DRAIN_TRIGGER, share_counts=True)
    assert same_multiset(changelog_rows(spark, paths.changelog), EXPECTED_CHANGELOG)
    assert spark.read.parquet(paths.archive).count() == 13


def test_upsert_with_snapshots_keeps_final_counts(spark, scratch):
    topic = f"{scratch}/topic"
    for i, b in enumerate([BATCH0, BATCH1, BATCH2]):
        add_topic_batch(spark, topic, b, i, start_offset=100 * i)
    table = f"{scratch}/table"
    await_all([counts.start_counts_upsert(stream(spark, topic), table, f"{scratch}/ck", DRAIN_TRIGGER, compact_every=2)])
    view = counts.read_current_counts(spark, table)
    got = rows_of(view.select("group_name", "response", "response_count", "last_batch_id"))
    want = [("A", "yes", 3, 0), ("A", "no", 2, 2), ("B", "yes", 4, 1), ("B", "waitlist", 1, 2), ("C", None, 0, 2), (None, None, 0, 1)]
    assert same_multiset(got, want)
