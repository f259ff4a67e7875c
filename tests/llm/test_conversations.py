"""All conversations here are made up for the tests."""

import hashlib
import heapq
import random

from pyspark.sql import functions as F

from rsvpflow.llm.conversations import NO_TURNS, Search, audit, audit_and_digest, repair

SCHEMA = "conv_id long, turn long, role string, text string, cost string"


def cheapest_by_cost(initials, must_go, extra):
    """All edits in order of cost, then of their initials, until one path is sound."""
    waiting, met = [(0, "", 0, "^")], set()
    while True:
        cost, path, at, last = heapq.heappop(waiting)
        if at == len(initials) and last in "^a":
            return cost, path
        if (at, last) in met:
            continue
        met.add((at, last))
        role = "a" if last == "u" else "u"
        heapq.heappush(waiting, (cost + 2, path + "I", at, role))
        if at < len(initials):
            heapq.heappush(waiting, (cost + 3, path + "D", at + 1, last))
            if not must_go[at]:
                heapq.heappush(waiting, (cost + 2 + extra[at], path + "R", at + 1, role))
                if last + initials[at] in ("^s", "^u", "su", "ua", "au"):
                    heapq.heappush(waiting, (cost + extra[at], path + "K", at + 1, initials[at]))


def test_search_finds_the_cheapest_and_first_edits():
    dice = random.Random(3)
    for _ in range(3000):
        initials = dice.choices(["s", "u", "a", "u", "a", ""], k=dice.randrange(9))
        must_go = [dice.random() < 0.2 for _ in initials]
        extra = [int(not gone and dice.random() < 0.3) for gone in must_go]
        assert Search(initials, must_go, extra).cheapest() == cheapest_by_cost(initials, must_go, extra)


def test_very_long_conversation():
    initials = ["u" if i % 50 else "a" for i in range(50_000)]
    cost, edits = Search(initials, [False] * 50_000, [0] * 50_000).cheapest()
    assert cost > 0 and len(edits) >= 50_000


def found(df):
    return {r["conv_id"]: tuple(r)[1:] for r in df.collect()}


def test_faults_edits_and_repaired_turns(spark):
    rows = [
        (1, 0, "user", "Hello there.", "x"), (1, 1, "assistant", "Hi!", "x"),
        (2, 0, "user", "One?", "x"), (2, 1, "assistant", " \t", "x"), (2, 3, "assistant", "Two", "x"),
        (3, 0, "user", "Again.", "x"), (3, 0, "user", "Again.", "x"), (3, 1, "assistant", "Fine. \n", "x"),
        (4, None, "user", None, "x"), (4, None, None, None, "x"),
        (None, 5, "system", "Rules.", "x"), (None, 6, "tool", "Out.", "x"), (None, 8, "assistant", "So.", "x"),
    ]
    conversations = spark.createDataFrame(rows, SCHEMA)
    audits = audit(conversations)
    assert found(audits) == {
        1: (0, 0, 0, 0, 0, 0, "KK"), 2: (1, 1, 0, 1, 1, 4, "KDK"), 3: (0, 0, 1, 0, 1, 3, "KDK"),
        4: (0, 2, 0, 0, 1, 6, "DD"), None: (1, 0, 0, 0, 2, 2, "KRK")}
    turns = {}
    for r in repair(conversations, audits).collect():
        turns.setdefault(r["conv_id"], []).append((r["turn"], r["role"], r["text"], r["edit"]))
    assert turns == {
        1: [(0, "user", "Hello there.", "K"), (1, "assistant", "Hi!", "K")],
        2: [(0, "user", "One?", "K"), (1, "assistant", "Two", "K")],
        3: [(0, "user", "Again.", "K"), (1, "assistant", "Fine. \n", "K")],
        None: [(0, "system", "Rules.", "K"), (1, "user", "Out.", "R"), (2, "assistant", "So.", "K")]}
    digests = found(audit_and_digest(conversations, conversations.union(spark.createDataFrame([(9, 0, "", "", "")], SCHEMA))))
    assert digests[3][-1] == hashlib.sha256(b"user:Again.\nassistant:Fine. \n").hexdigest()
    assert digests[4][-1] == NO_TURNS and digests[9] == (0, 0, 0, 0, 0, 0, "", NO_TURNS)


def test_inserted_turns_and_long_texts(spark):
    long = "word " * 400_000 + "end."
    conversations = spark.createDataFrame([(1, 0, "user", long, "x"), (1, 2, "user", "More.", "x"), (1, 3, "assistant", "Done.", "x")], SCHEMA)
    audits = audit(conversations)
    assert found(audits) == {1: (1, 0, 0, 0, 1, 2, "KIKK")}
    turns = repair(conversations, audits).select("role", F.length("text")).collect()
    assert list(map(tuple, turns)) == [("user", len(long)), ("assistant", 0), ("user", 5), ("assistant", 5)]


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert audit(empty).collect() == [] and audit_and_digest(empty, empty).collect() == []
