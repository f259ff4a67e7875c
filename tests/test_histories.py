"""Group versions, venues, double bookings and changelog runs against brute-force recomputation."""

import datetime
import itertools
import math

import pytest

from rsvpflow.operators.changelog_runs import changelog_gaps, repaired_changelog
from rsvpflow.operators.group_versions import VERSION_COLUMNS, group_history
from rsvpflow.operators.venues import EARTH_RADIUS_M, nearby_venues
from rsvpflow.plans import topic
from rsvpflow.schemas import APPENDS_SCHEMA

from helpers import diff, norm, rows_of, same_multiset


def millis(text):
    valid = text is not None and text.isascii() and text.isdigit() and int(text) < 253402300800000
    return int(text) if valid else None


def versions(rows):
    """Stretches of each group's messages that agree, found message by message."""
    valid = [r for r in rows if r["group_id"] is not None and millis(r["mtime"]) is not None]
    valid.sort(key=lambda r: (r["group_id"], millis(r["mtime"]), r["timestamp"], r["partition"], r["offset"]))
    out = []
    for group, messages in itertools.groupby(valid, key=lambda r: r["group_id"]):
        found = [list(same) for _, same in itertools.groupby(messages, key=lambda r: [r[c] for c in VERSION_COLUMNS])]
        starts = [1000 * millis(same[0]["mtime"]) for same in found]
        out += [(group, k, *(same[0][c] for c in VERSION_COLUMNS), start, end, len(same))
                for k, (same, start, end) in enumerate(zip(found, starts, [*starts[1:], None], strict=True), 1)]
    return out


@pytest.fixture(scope="module", params=["small", "odd"])
def wide(request, spark):
    folder = request.getfixturevalue(request.param)
    return folder, [r.asDict() for r in topic.flatten_detail_wide(spark, folder).collect()]


def test_group_history(spark, wide):
    folder, rows = wide
    got = rows_of(topic.group_history(spark, folder))
    assert got and same_multiset(got, versions(rows)), diff(got, versions(rows))


def test_message_sees_the_version_of_its_time(spark, wide):
    folder, rows = wide
    history = {}
    for v in versions(rows):
        history.setdefault(v[0], []).append((v[9], v[1], v[2], v[4]))
    want = []
    for r in rows:
        if r["group_id"] is not None:
            at = norm(r["timestamp"]) if millis(r["mtime"]) is None else 1000 * millis(r["mtime"])
            seen = max((v for v in history.get(r["group_id"], []) if v[0] <= at), default=(None,) * 4)
            want.append((r["partition"], r["offset"], r["group_id"], at, *seen[1:]))
    got = [r[1:] for r in rows_of(topic.rsvp_group_version(spark, folder))]
    assert got and same_multiset(got, want), diff(got, want)


def test_busy_group_is_cut_into_hours(spark):
    """Made-up messages of one group that changes its name back and forth within and across hours."""
    at = datetime.datetime(2026, 3, 2)
    names = ["a"] * 5 + ["b"] * 3 + ["a"] * 4
    rows = [("g", str(900_000 * i), name, *[None] * 6, at, 0, i) for i, name in enumerate(names)]
    schema = "group_id string, mtime string, " + ", ".join(f"{c} string" for c in VERSION_COLUMNS) + ", timestamp timestamp, partition int, offset long"
    got = sorted(group_history(spark.createDataFrame(rows, schema)).select("version", "group_name", "messages").collect())
    assert list(map(tuple, got)) == [(1, "a", 5), (2, "b", 3), (3, "a", 4)]


def great_circle(a, b):
    (la, lo), (lb, mo) = (tuple(map(math.radians, p)) for p in (a, b))
    h = math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((mo - lo) / 2) ** 2
    return 2 * EARTH_RADIUS_M * math.asin(math.sqrt(min(h, 1)))


def close_pairs(places):
    found = {}
    for (a, p), (b, q) in itertools.product(places, repeat=2):
        if a < b and (d := great_circle(p, q)) <= 100:
            found[a, b] = min(d, found.get((a, b), 101))
    return found


def test_nearby_venues(spark, wide):
    folder, rows = wide
    places = set()
    for r in rows:
        try:
            place = float(r["lat"]), float(r["lon"])
        except (TypeError, ValueError):
            continue
        if r["venue_id"] is not None and abs(place[0]) <= 90 and abs(place[1]) <= 180 and place != (0, 0):
            places.add((r["venue_id"], place))
    want = close_pairs(places)
    got = {(a, b): d for a, b, d in rows_of(topic.nearby_venue_duplicates(spark, folder))}
    assert got.keys() == want.keys() and all(abs(got[k] - want[k]) < 0.01 for k in want)


def test_venues_across_the_date_line_and_at_a_pole(spark):
    """Made-up places, among them one venue with two positions."""
    places = [("a", ("10.0", "179.9999")), ("b", ("10.0", "-179.9998")), ("c", ("89.9999", "10")), ("d", ("89.9999", "-170")),
              ("e", ("-45", "7")), ("e", ("10.0005", "180")), ("f", ("-45.0008", "7")), ("g", ("-45.0017", "7"))]
    detail = spark.createDataFrame([(v, *p) for v, p in places] * 3, "venue_id string, lat string, lon string")
    want = close_pairs([(v, tuple(map(float, p))) for v, p in places])
    assert len(want) == 5
    got = {(a, b): d for a, b, d in rows_of(nearby_venues(detail))}
    assert got.keys() == want.keys() and all(abs(got[k] - want[k]) < 1e-3 for k in want)


def test_double_bookings(spark, wide):
    folder, rows = wide
    starts = {}
    for r in sorted((r for r in rows if r["rsvp_id"] is not None and r["event_id"] is not None and millis(r["mtime"]) is not None),
                    key=lambda r: (millis(r["mtime"]), r["timestamp"], r["partition"], r["offset"])):
        if millis(r["time"]) is not None:
            starts[r["event_id"]] = millis(r["time"])
    attended = {}
    for r in topic.latest_rsvp_state(spark, folder).collect():
        if r["response"] == "yes" and r["member_id"] is not None and r["event_id"] in starts:
            attended.setdefault(r["member_id"], set()).add((starts[r["event_id"]], r["event_id"]))
    want = [(member, a[1], b[1], 1000 * a[0], 1000 * b[0]) for member, events in attended.items()
            for a, b in itertools.combinations(sorted(events), 2) if b[0] - a[0] < 3 * 3_600_000]
    got = rows_of(topic.member_double_bookings(spark, folder))
    assert same_multiset(got, want), diff(got, want)


def test_lost_and_repeated_batches(spark):
    """A made-up changelog: a retry that completes a batch, a gap, a restart told by counts only, and one that lost its start."""
    key = lambda name: (name, *[None] * 6)
    log = spark.createDataFrame([
        (1, *key("a"), 5, 0), (2, *key("a"), 7, 1), (4, *key("a"), 7, 1), (4, *key("b"), 2, 1), (5, *key("a"), 9, 4),
        (6, *key("a"), 3, 5), (7, *key("b"), 1, 2), (8, *key("b"), 4, 3)], APPENDS_SCHEMA)
    assert sorted(rows_of(changelog_gaps(log))) == [
        (4, 1, 0, "repeated", None, None), (5, 4, 0, "skipped", 2, 3), (6, 5, 1, "skipped", 0, 4), (7, 2, 2, "skipped", 0, 1)]
    got = sorted((r["run"], r["batch_id"], r["group_name"], r["response_count"], r["total_count"]) for r in repaired_changelog(log).collect())
    assert got == [(0, 0, "a", 5, 5), (0, 1, "a", 7, 7), (0, 1, "b", 2, 2), (0, 4, "a", 9, 9),
                   (1, 5, "a", 3, 12), (2, 2, "b", 1, 3), (2, 3, "b", 4, 6)]
    assert changelog_gaps(log.limit(0)).count() == repaired_changelog(log.limit(0)).count() == 0
