"""Graph, sketch and model jobs: brute force where exact, held-out checks where learned."""

import collections
import datetime
import itertools
import json

import pytest
from rsvpflow.plans import topic


def member_sets(spark, folder):
    sets = collections.defaultdict(set)
    for g, m in topic.flatten_detail(spark, folder).select("group_id", "member_id").collect():
        if g is not None and m is not None:
            sets[g].add(m)
    return sets


def code_point(s):
    return s.encode("utf-8")


@pytest.mark.parametrize("which", ["small", "odd"])
def test_similarity_and_components(spark, request, which):
    folder = request.getfixturevalue(which)
    sets = member_sets(spark, folder)
    got = {(a, b): e for a, b, e in topic.group_similarity_by_members(spark, folder).collect()}
    big = sorted((g for g in sets if len(sets[g]) >= 5), key=code_point)
    for a, b in itertools.combinations(big, 2):
        j = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        if j >= 0.6:
            assert (a, b) in got
        if (a, b) in got:
            assert j >= 0.4 and abs(got[(a, b)] - j) <= 0.1
    assert all(a in sets and b in sets and code_point(a) < code_point(b) for a, b in got)

    parent = {g: g for g in sets}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_member = collections.defaultdict(list)
    for g, ms in sets.items():
        for m in ms:
            by_member[m].append(g)
    for gs in by_member.values():
        for g in gs[1:]:
            ra, rb = find(gs[0]), find(g)
            if ra != rb:
                parent[ra] = rb
    comps = collections.defaultdict(list)
    for g in sets:
        comps[find(g)].append(g)
    want = {g: min(v, key=code_point) for v in comps.values() for g in v}
    assert dict(topic.group_member_components(spark, folder).collect()) == want


def test_components_on_a_long_chain(spark):
    # Made-up chain of groups g00-g19 where neighbours share one member, plus a lone pair.
    rows = [(f"g{i:02d}", f"m{i}") for i in range(20)] + [(f"g{i + 1:02d}", f"m{i}") for i in range(19)]
    rows += [("x1", "solo"), ("x2", "solo")]
    detail = spark.createDataFrame(rows, "group_id string, member_id string")
    from rsvpflow.operators.graph import connected_components

    got = dict(connected_components(detail).collect())
    assert got == {**{f"g{i:02d}": "g00" for i in range(20)}, "x1": "x1", "x2": "x1"}


def test_value_runs_split_over_many_tasks(spark):
    from rsvpflow.operators.sequence import value_runs

    # Made-up sequences: one key with many rows spread over all tasks, plus small keys.
    rows = [("hot", i, "yes" if (i // 7) % 3 else "no") for i in range(5000)]
    rows += [("a", 1, "yes"), ("a", 2, "yes"), ("b", 1, "no"), ("b", 3, "yes"), ("b", 2, "no")]
    df = spark.createDataFrame(rows, "k string, o long, v string")
    got = {r["k"]: (r["first_value"], r["last_value"], r["rows"], r["changes"]) for r in value_runs(df, "k", ["o"], "v", 16).collect()}
    seq = [v for _, _, v in sorted(r for r in rows if r[0] == "hot")]
    hot_changes = sum(a != b for a, b in zip(seq, seq[1:]))
    assert got == {"hot": (seq[0], seq[-1], 5000, hot_changes), "a": ("yes", "yes", 2, 0), "b": ("no", "yes", 3, 1)}
