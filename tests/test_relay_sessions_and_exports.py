"""The endless relay, member sessions, the shared archive and its replay."""

import collections
import datetime
import json
import random

import pytest

from rsvpflow.operators.anonymise import with_member_tokens
from rsvpflow.operators.flatten import flatten_detail
from rsvpflow.plans import streams
from rsvpflow.schemas import DETAIL_COLUMNS, FEED_SCHEMA
from rsvpflow.sources import read_archive

from helpers import diff, norm, rows_of, same_multiset
from streams import T0, add_batch, envelope_rows


def test_relay_resumes_behind_the_last_line(spark, scratch):
    """Made-up feed lines that arrive in three files, with a stop after each."""
    lines = [(i, text) for i, text in enumerate(['{"a": 1}', "", "[2]", "{bad", '{"a": 1}', "null", "3 4", '"x"', "7"])]
    for k in range(3):
        add_batch(spark, f"{scratch}/in", "feed_lines", lines[3 * k : 3 * k + 3], k, FEED_SCHEMA)
        got = sorted(streams.feed_relay_stream(spark, f"{scratch}/in", root=f"{scratch}/out").collect())
    assert [(r["line_id"], r["key"], json.loads(r["value"]), r["batch_id"]) for r in got] == [
        (0, None, {"a": 1}, 0), (2, None, [2], 0), (4, None, {"a": 1}, 1), (5, None, None, 1), (7, None, "x", 2), (8, None, 7, 2)]


@pytest.mark.parametrize("job", [streams.feed_relay, streams.kafka_publish, streams.archive_replay])
def test_publishing_again_repeats_nothing(spark, small, scratch, job):
    first = job(spark, small, root=f"{scratch}/out").count()
    assert job(spark, small, root=f"{scratch}/out").count() == first > 0


def sessions(messages):
    """Visits of each member by going through all messages in order of time."""
    out = []
    for member, at, event in sorted(messages, key=lambda m: m[:2]):
        if not out or out[-1][0] != member or at - out[-1][2] >= datetime.timedelta(minutes=30):
            out.append([member, at, at, 0, set()])
        out[-1][2], out[-1][3] = at, out[-1][3] + 1
        out[-1][4] |= {event} - {None}
    return [(member, norm(start), norm(end), n, len(events)) for member, start, end, n, events in out]


def test_sessions_in_any_order_of_arrival(spark, scratch):
    """Made-up messages in random order over several micro-batches, with a restart after each."""
    dice = random.Random(11)
    messages = [(dice.choice("abc"), T0 + datetime.timedelta(minutes=10 * dice.randrange(400)), dice.choice(["x", "y", None])) for _ in range(300)]
    for k in range(4):
        rows = []
        for i, (member, at, event) in enumerate(messages[75 * k : 75 * k + 75]):
            text = json.dumps({"member": {"member_id": member}, "event": {"event_id": event}})
            rows += envelope_rows([text], start_offset=75 * k + i, start=at)
        add_batch(spark, f"{scratch}/in", "rsvp_messages", rows + envelope_rows(["{}"], start_offset=1000 + k), k)
        got = rows_of(streams.member_sessions(spark, f"{scratch}/in", root=f"{scratch}/out"))
    assert same_multiset(got, sessions(messages)), diff(got, sessions(messages))


def test_sessions_of_the_topic(spark, small):
    from rsvpflow.plans import topic

    rows = topic.flatten_detail_wide(spark, small).where("member_id IS NOT NULL").collect()
    got = rows_of(streams.member_sessions(spark, small))
    assert same_multiset(got, sessions([(r["member_id"], r["timestamp"], r["event_id"]) for r in rows]))


def test_export_links_members_without_naming_them(spark, small, capfd):
    archive, secret = read_archive(spark, small), "made-up secret 4711"
    export = with_member_tokens(archive, secret)
    export.explain("extended")
    assert secret not in capfd.readouterr().out
    assert not {"member_name", "photo", "member_id"} & set(export.columns)
    ids = collections.Counter(r["member_id"] for r in archive.collect())
    tokens = collections.Counter(r["member_token"] for r in export.collect())
    assert sorted(ids.values()) == sorted(tokens.values()) and tokens[None] == ids[None]
    again = {r["member_token"] for r in with_member_tokens(archive, secret).collect()}
    other = {r["member_token"] for r in with_member_tokens(archive, secret + "x").collect()}
    assert again == set(tokens) and not (other & again) - {None}
    with pytest.raises(ValueError):
        with_member_tokens(archive, "")
    assert streams.archive_anonymised_export(spark, small).count() == archive.count()


@pytest.mark.parametrize("which", ["small", "odd"])
def test_replayed_archive_flattens_to_the_same_rows(spark, request, which):
    folder = request.getfixturevalue(which)
    got = rows_of(flatten_detail(streams.archive_replay(spark, folder)))
    want = rows_of(read_archive(spark, folder).select(*DETAIL_COLUMNS))
    assert same_multiset(got, want), diff(got, want)
