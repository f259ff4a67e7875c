"""Counting resumed from a changelog, lines lost by the relay, and surges of groups."""

import collections
import datetime
import json
import random

from rsvpflow.plans import streams, topic
from rsvpflow.schemas import APPENDS_SCHEMA, COUNT_KEYS, ENVELOPE_SCHEMA, FEED_SCHEMA
from rsvpflow.sources import stream_feed, stream_topic
from rsvpflow.streaming import trending
from rsvpflow.streaming.delivery import read_undelivered, start_delivery_check
from rsvpflow.streaming.runner import DRAIN_TRIGGER, await_all

from helpers import diff, rows_of, same_multiset
from streams import T0, add_batch, add_topic_batch, envelope_rows, message


def test_counts_go_on_from_the_changelog(spark, scratch):
    """A made-up changelog of two runs, the second with a repeated append, and new messages in two parts."""
    place = (None, None, None, None, None)
    log = [(1, "a", *place, "yes", 2, 0), (2, "a", *place, "yes", 5, 1), (3, "a", *place, "yes", 1, 0), (4, "a", *place, "yes", 4, 1),
           (5, "a", *place, "yes", 4, 1), (5, "b", *place, None, 0, 1)]
    add_batch(spark, f"{scratch}/in", "count_log_appends", log, 9, APPENDS_SCHEMA)
    want = {("a", "yes"): (9, 9), ("b", None): (0, 0)}
    for k, part in enumerate([["a", "a", "c"], ["a", None]]):
        add_topic_batch(spark, f"{scratch}/in", [message(g, "yes") for g in part], k, start_offset=10 * k)
        got = streams.count_stream_recovery(spark, f"{scratch}/in", root=f"{scratch}/out").collect()
        for g in part:
            seed, now = want.get((g, "yes"), (0, 0))
            want[g, "yes"] = seed, now + 1
        assert {(r["group_name"], r["response"]): (r["seed_count"], r["response_count"]) for r in got} == want and len(got) == len(want)
    new = spark.read.parquet(f"{scratch}/out/changelog").select("batch_id", "group_name", "response_count").collect()
    assert sorted(map(tuple, new), key=str) == sorted([(2, "a", 11), (2, "c", 1), (3, "a", 12), (3, None, 1)], key=str)


def test_recovered_counts_of_the_tables(spark, small):
    got = {tuple(r[k] for k in COUNT_KEYS): (r["seed_count"], r["response_count"]) for r in streams.count_stream_recovery(spark, small).collect()}
    counted = {tuple(r[k] for k in COUNT_KEYS): r["response_count"] for r in topic.response_counts(spark, small).collect()}
    reached = collections.defaultdict(int)
    from rsvpflow.operators.changelog_runs import append_runs
    from rsvpflow.sources import read_appends

    log = read_appends(spark, small)
    runs = {(r["append_id"], r["batch_id"]): r["run"] for r in append_runs(log).collect()}
    highest = collections.defaultdict(int)
    for r in log.collect():
        key = (runs[r["append_id"], r["batch_id"]], *(r[k] for k in COUNT_KEYS))
        highest[key] = max(highest[key], r["response_count"])
    for (_, *key), count in highest.items():
        reached[tuple(key)] += count
    assert got == {k: (reached.get(k, 0), reached.get(k, 0) + counted.get(k, 0)) for k in reached.keys() | counted.keys()}


def test_lost_lines_in_any_order_of_arrival(spark, scratch):
    """Made-up lines and records; some lines share their keys, some records come before their line."""
    dice = random.Random(5)
    lines = [(i, json.dumps({"rsvp_id": dice.randrange(40), "mtime": dice.choice([1, 2, None])})) for i in range(120)] + [(120, "{bad"), (121, "[]"), (122, " ")]
    records = [line for _, line in lines if dice.random() < 0.3]
    dice.shuffle(records)
    for k in range(3):
        add_batch(spark, f"{scratch}/in", "feed_lines", lines[41 * k : 41 * k + 41], k, FEED_SCHEMA)
        add_topic_batch(spark, f"{scratch}/in", records[k::3], 10 + k, start_offset=1000 * k)
        await_all([start_delivery_check(stream_feed(spark, f"{scratch}/in"), stream_topic(spark, f"{scratch}/in"), f"{scratch}/seen", f"{scratch}/check", DRAIN_TRIGGER)])
    arrived = set(records)
    want = [(i, str(m["rsvp_id"]), str(m["mtime"])) for i, m in ((i, json.loads(t)) for i, t in lines[:120]) if m["mtime"] and json.dumps(m) not in arrived]
    got = rows_of(read_undelivered(spark, f"{scratch}/seen"))
    assert same_multiset(got, want), diff(got, want)


def surges(counts):
    """The surges by the definition: each hour against the weighted mean of all hours before it."""
    first = {g: min(h for g2, h in counts if g2 == g) for g, _ in counts}
    for (group, hour), answers in counts.items():
        before = range(first[group], hour)
        if len(before) >= trending.WARM_UP_HOURS and answers >= trending.LEAST_ANSWERS:
            weights = [trending.KEEP ** (hour - 1 - h) for h in before]
            usual = sum(w * counts.get((group, h), 0) for w, h in zip(weights, before)) / sum(weights)
            if answers >= trending.LEAST_RATIO * usual:
                yield group, hour, answers, round(usual, 6)


def test_surges_stand_out_from_steady_groups(spark, scratch):
    """Made-up messages of a busy, a quiet and a surging group over four days, with a stop after each day."""
    dice = random.Random(3)
    counts = {}
    for hour in range(96):
        counts["busy", hour] = dice.randrange(18, 24)
        if hour % 7 == 0:
            counts["quiet", hour] = 1
        counts["surging", hour] = 30 if hour in (50, 80) else dice.randrange(1, 4)
    for day in range(5):
        rows = []
        for (group, hour), n in counts.items():
            if hour // 24 == day:
                text = json.dumps({"response": "yes", "group": {"group_id": group}})
                rows += envelope_rows([text] * n, start_offset=len(rows), start=T0 + datetime.timedelta(hours=hour))
        rows += envelope_rows(["{}"], start_offset=len(rows), start=T0 + datetime.timedelta(hours=24 * day + 23 + 10 * (day == 4)))
        add_batch(spark, f"{scratch}/in", "rsvp_messages", rows, day, ENVELOPE_SCHEMA)
        got = streams.trending_groups_stream(spark, f"{scratch}/in", root=f"{scratch}/out").collect()
    base = T0.replace(tzinfo=datetime.timezone.utc).timestamp()
    found = {(r["group_id"], round((r["window_start"].replace(tzinfo=datetime.timezone.utc).timestamp() - base) / 3600), r["answers"], round(r["usual"], 6)) for r in got}
    assert found == set(surges(counts)) and {f[:2] for f in found} == {("surging", 50), ("surging", 80)} and len(got) == 2
