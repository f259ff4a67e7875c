"""Topic queries against brute-force Python recomputation from the parsed detail rows."""

import collections
import math

import pytest

from rsvpflow.plans import topic
from rsvpflow.schemas import COUNT_KEYS, DETAIL_COLUMNS, GROUP_KEYS

from helpers import diff, rows_of, same_multiset


@pytest.fixture(scope="module", params=["small", "odd"])
def wide(request, spark):
    folder = request.getfixturevalue(request.param)
    rows = [r.asDict() for r in topic.flatten_detail_wide(spark, folder).collect()]
    return folder, rows


def key(r, cols):
    return tuple(r[c] for c in cols)


def test_flatten_columns_and_rows(spark, wide):
    folder, rows = wide
    flat = topic.flatten_detail(spark, folder)
    assert flat.columns == DETAIL_COLUMNS
    want = [tuple(r[c] for c in DETAIL_COLUMNS) for r in rows]
    assert same_multiset(rows_of(flat), [tuple(_n(x) for x in w) for w in want])


def _n(x):
    from helpers import norm

    return norm(x)


def test_response_counts(spark, wide):
    folder, rows = wide
    want = collections.Counter()
    for r in rows:
        want[key(r, COUNT_KEYS)] += 1 if r["response"] is not None else 0
    got = rows_of(topic.response_counts(spark, folder))
    assert same_multiset(got, [k + (v,) for k, v in want.items()])


def test_all_time_top_groups(spark, wide):
    folder, rows = wide
    counts = collections.Counter()
    for r in rows:
        counts[key(r, COUNT_KEYS)] += 1 if r["response"] is not None else 0

    def sort_key(item):
        k, n = item
        return (-n, *[(v is None, (v or "").encode()) for v in k])

    want = [k + (n, i + 1) for i, (k, n) in enumerate(sorted(counts.items(), key=sort_key)[:10])]
    assert rows_of(topic.all_time_top_groups(spark, folder).orderBy("rank")) == want


def test_distinct_members_by_group(spark, wide):
    folder, rows = wide
    msgs, members, yes = collections.Counter(), collections.defaultdict(set), collections.defaultdict(set)
    for r in rows:
        g = r["group_id"]
        if g is None:
            continue
        msgs[g] += 1
        if r["member_id"] is not None:
            members[g].add(r["member_id"])
            if r["response"] == "yes":
                yes[g].add(r["member_id"])
    want = [(g, n, len(members[g]), len(yes[g])) for g, n in msgs.items()]
    got = rows_of(topic.distinct_members_by_group(spark, folder))
    assert same_multiset(got, want), diff(got, want)
    approx = dict((g, e) for g, e in rows_of(topic.approx_distinct_members_by_group(spark, folder)))
    assert set(approx) == set(msgs)
    for g in msgs:
        exact = len(members[g])
        assert abs(approx[g] - exact) <= 0.05 * exact


def test_distinct_member_counts(spark, wide):
    folder, rows = wide
    sets = collections.defaultdict(set)
    for r in rows:
        k = key(r, COUNT_KEYS)
        sets[k]
        if r["response"] is not None and r["member_id"] is not None:
            sets[k].add(r["member_id"])
    want = [k + (len(v),) for k, v in sets.items()]
    assert same_multiset(rows_of(topic.distinct_member_counts(spark, folder)), want)


def test_pivot_and_venue_counts(spark, wide):
    folder, rows = wide
    piv = collections.defaultdict(lambda: [0, 0, 0, 0])
    ven = collections.Counter()
    for r in rows:
        resp = r["response"]
        slot = 0 if resp == "yes" else 1 if resp == "no" else 3 if resp is None else 2
        piv[key(r, GROUP_KEYS)][slot] += 1
        ven[key(r, ["venue_id", "venue_name", "lat", "lon", "response"])] += 1 if resp is not None else 0
    assert same_multiset(rows_of(topic.response_pivot_by_group(spark, folder)), [k + tuple(v) for k, v in piv.items()])
    assert same_multiset(rows_of(topic.venue_response_counts(spark, folder)), [k + (v,) for k, v in ven.items()])


def test_topic_rsvp_counts(spark, wide):
    folder, rows = wide
    msgs, yes, groups = collections.Counter(), collections.Counter(), collections.defaultdict(set)
    for r in rows:
        keys = {t["urlkey"] for t in (r["group_topics"] or []) if t is not None and t["urlkey"] is not None}
        for u in keys:
            msgs[u] += 1
            yes[u] += r["response"] == "yes"
            if r["group_id"] is not None:
                groups[u].add(r["group_id"])
    want = [(u, n, yes[u], len(groups[u])) for u, n in msgs.items()]
    assert same_multiset(rows_of(topic.topic_rsvp_counts(spark, folder)), want)


def test_member_activity(spark, wide):
    folder, rows = wide
    acc = collections.defaultdict(lambda: [0, set(), set(), 0])
    for r in rows:
        m = r["member_id"]
        if m is None:
            continue
        a = acc[m]
        a[0] += 1
        if r["group_id"] is not None:
            a[1].add(r["group_id"])
        if r["event_id"] is not None:
            a[2].add(r["event_id"])
        a[3] += r["response"] == "yes"
    want = [(m, a[0], len(a[1]), len(a[2]), a[3]) for m, a in acc.items()]
    assert same_multiset(rows_of(topic.member_activity(spark, folder)), want)


def test_geo_rollup(spark, wide):
    folder, rows = wide
    acc = collections.Counter()
    for r in rows:
        n = 1 if r["response"] is not None else 0
        c, s, ci = r["group_country"], r["group_state"], r["group_city"]
        acc[(0, None, None, None)] += n
        acc[(1, c, None, None)] += n
        acc[(2, c, s, None)] += n
        acc[(3, c, s, ci)] += n
    want = [k + (v,) for k, v in acc.items()]
    assert same_multiset(rows_of(topic.geo_response_rollup(spark, folder)), want)


def test_rename_and_namesake_reports(spark, wide):
    folder, rows = wide
    names, by_id = collections.defaultdict(set), collections.Counter()
    ids, by_key = collections.defaultdict(set), collections.Counter()
    for r in rows:
        if r["group_id"] is None or r["group_name"] is None:
            continue
        names[r["group_id"]].add(r["group_name"])
        by_id[r["group_id"]] += 1
        ids[key(r, GROUP_KEYS)].add(r["group_id"])
        by_key[key(r, GROUP_KEYS)] += 1

    def cp(xs):
        return tuple(sorted(xs, key=lambda s: s.encode("utf-8")))

    want = [(g, cp(n), by_id[g]) for g, n in names.items() if len(n) >= 2]
    assert same_multiset(rows_of(topic.group_rename_report(spark, folder)), want)
    want = [k + (cp(v), by_key[k]) for k, v in ids.items() if len(v) >= 2]
    assert same_multiset(rows_of(topic.namesake_groups_report(spark, folder)), want)


def test_null_and_value_profiles(spark, wide):
    folder, rows = wide
    want = [(c, sum(r[c] is None for r in rows), len(rows)) for c in DETAIL_COLUMNS]
    assert same_multiset(rows_of(topic.detail_null_profile(spark, folder)), want)
    got = {r[0]: (r[1], r[2]) for r in rows_of(topic.response_value_profile(spark, folder))}
    counts = collections.Counter(r["response"] for r in rows)
    assert {k: v[1] for k, v in got.items()} == dict(counts)
    for resp, (normalized, _) in got.items():
        assert normalized == (None if resp is None else resp.strip().lower())


def test_heavy_hitters(spark, wide):
    folder, rows = wide
    counts = collections.Counter(r["group_id"] for r in rows if r["group_id"] is not None)
    total = sum(counts.values())
    got = dict(rows_of(topic.heavy_hitter_groups(spark, folder)))
    for g, n in counts.items():
        share = n / total
        if share >= 0.01:
            assert g in got and abs(got[g] - share) <= 0.1 * share
        if share < 0.009:
            assert g not in got


def _order(r):
    m = r["mtime"]
    isnum = m is not None and m.lstrip("+-").isdigit() and m[:1] in "+-0123456789" and m.strip() == m
    return (1 if isnum else 0, int(m) if isnum else 0, r["timestamp"], r["partition"], r["offset"])


def test_latest_state_and_its_counts(spark, wide):
    folder, rows = wide
    last = {}
    for r in rows:
        if r["rsvp_id"] is None:
            continue
        if r["rsvp_id"] not in last or _order(r) > _order(last[r["rsvp_id"]]):
            last[r["rsvp_id"]] = r
    cols = ["rsvp_id", "mtime", "response", "guests", "member_id", "event_id", "group_id"] + GROUP_KEYS + ["partition", "offset"]
    got = topic.latest_rsvp_state(spark, folder)
    assert got.columns == cols
    assert same_multiset(rows_of(got), [tuple(r[c] for c in cols) for r in last.values()])

    counts = collections.Counter()
    for r in last.values():
        counts[key(r, COUNT_KEYS)] += r["response"] is not None
    assert same_multiset(rows_of(topic.current_response_counts(spark, folder)), [k + (v,) for k, v in counts.items()])

    ev = collections.defaultdict(lambda: [0, 0])
    for r in last.values():
        if r["event_id"] is None:
            continue
        e = ev[r["event_id"]]
        if r["response"] == "yes":
            e[0] += 1
            g = r["guests"]
            e[1] += int(g) if g is not None and g.lstrip("+-").isdigit() and g[:1] in "+-0123456789" else 0
    want = [(k, a, b, a + b) for k, (a, b) in ev.items()]
    assert same_multiset(rows_of(topic.event_headcount(spark, folder)), want)


def test_response_flips(spark, wide):
    folder, rows = wide
    seqs = collections.defaultdict(list)
    for r in rows:
        if r["rsvp_id"] is not None and r["response"] is not None:
            seqs[r["rsvp_id"]].append(r)
    want = []
    for rid, rs in seqs.items():
        rs.sort(key=_order)
        resp = [r["response"] for r in rs]
        if len(set(resp)) >= 2:
            changes = sum(a != b for a, b in zip(resp, resp[1:]))
            want.append((rid, resp[0], resp[-1], len(resp), changes))
    got = rows_of(topic.response_flips(spark, folder))
    assert same_multiset(got, want), diff(got, want)


def test_ingest_lag_quantiles(spark, wide):
    folder, rows = wide
    days = collections.defaultdict(list)
    for r in rows:
        m = r["mtime"]
        if m is None or not (m.lstrip("+-").isdigit() and m[:1] in "+-0123456789"):
            continue
        ts = r["timestamp"]
        ms = math.floor(ts.timestamp() * 1000) if ts.tzinfo else math.floor(ts.replace(tzinfo=__import__("datetime").timezone.utc).timestamp() * 1000)
        days[ts.date().isoformat()].append(ms - int(m))
    got = {r[0]: r[1:] for r in rows_of(topic.ingest_lag_quantiles(spark, folder))}
    assert set(got) == set(days)
    for d, lags in days.items():
        lags.sort()
        n = len(lags)
        assert got[d][0] == n
        for q, v in zip([0.5, 0.9, 0.99], got[d][1:]):
            lo = sum(x < v for x in lags)
            hi = sum(x <= v for x in lags)
            exact = q * n
            assert lo - 0.01 * n - 1 <= exact <= hi + 0.01 * n + 1


def _issue(la, lo):
    import re

    num = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")
    if la is None or lo is None:
        return "missing"
    if not num.match(la) or not num.match(lo) or la.endswith("\n") or lo.endswith("\n"):
        return "not_number"
    a, b = float(la), float(lo)
    if abs(a) > 90 or abs(b) > 180:
        return "out_of_range"
    if a == 0 and b == 0:
        return "zero"
    return None


def test_coordinate_validation(spark, wide):
    folder, rows = wide
    want = []
    for r in rows:
        if all(r[c] is None for c in DETAIL_COLUMNS):
            continue
        i = _issue(r["group_lat"], r["group_lon"])
        if i:
            want.append((r["partition"], r["offset"], "group", i))
        if r["lat"] is not None or r["lon"] is not None:
            i = _issue(r["lat"], r["lon"])
            if i:
                want.append((r["partition"], r["offset"], "venue", i))
    got = rows_of(topic.coordinate_validation_report(spark, folder))
    assert same_multiset(got, want), diff(got, want)


def test_weekly_new_members(spark, small):
    import datetime

    from rsvpflow.plans import topic as plans
    from rsvpflow.sources import read_topic
    from rsvpflow.operators.flatten import with_leaves

    first, weeks = {}, set()
    for r in with_leaves(read_topic(spark, small), ["group_id", "member_id"], keep=["timestamp"]).selectExpr(
            "group_id", "member_id", "CAST(CAST(timestamp AS DATE) AS STRING) AS day").collect():
        day = datetime.date.fromisoformat(r["day"])
        week = day - datetime.timedelta(days=day.weekday())
        if r["group_id"] is not None:
            weeks.add((r["group_id"], week))
            if r["member_id"] is not None:
                key = (r["group_id"], r["member_id"])
                first[key] = min(first.get(key, week), week)
    want = {(g, w): (sum(k[0] == g and v == w for k, v in first.items()), sum(k[0] == g and v <= w for k, v in first.items())) for g, w in weeks}
    got = {(r["group_id"], r["week_start"]): (r["new_members"], r["total_members"]) for r in plans.group_weekly_new_members(spark, small).collect()}
    assert got == want
