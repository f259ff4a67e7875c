"""Repairing conversations whose turns were lost, doubled, emptied or cut off.

A conversation is sound if its roles read: at most one system turn, then user and
assistant in turn, the assistant last. Four edits lead there, each at a cost: keep a
turn, delete it, insert an empty one, or give it another role. Blank and repeated
turns must go.

The cheapest edits are found by iterative-deepening A*: a depth-first search that
tries edits in the order of their initials and gives up a path as soon as its cost
and a lower bound of the rest exceed the allowance, which starts at the bound and
rises by the least excess seen. States that failed keep the cost they proved
necessary, so none is searched again in vain. The first path that reaches the end is
the cheapest, and the least in alphabetical order among those.

Tasks see the turns of a conversation one after another, sorted by Spark. The search
needs a few bytes of each turn, and texts stream past, so neither an executor nor a
row ever holds the text of a whole conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from rsvpflow.session import materialize

#: White space: blank, tab, line feed, vertical tab, form feed, carriage return.
SPACES = " \t\n\v\f\r"

#: Characters that end a complete turn.
ENDS = ".!?"

#: Costs of the edits, and of keeping a turn that was cut off.
DELETE, INSERT, REROLE, CUT_OFF = 3, 2, 2, 1

#: Neighbours in a sound conversation, by initials of roles; ^ stands for its start and $ for its end.
#: A role with another initial has none and never fits.
SOUND = {"^s", "^u", "su", "ua", "au", "a$", "^$"}

#: Rows built at a time.
BATCH_ROWS = 1024


class Search:
    """The cheapest edits for turns given by their role's initial, whether they must go, and the extra cost of keeping them."""

    def __init__(self, initials: list[str], must_go: list[bool], extra: list[int]):
        self.initials, self.must_go, self.extra = initials, must_go, extra
        self._bound()
        self.proven: dict[tuple[int, str], int] = {}

    def _bound(self) -> None:
        """Costs that no edits of the last turns can avoid.

        Among turns that may stay, an edit mends at most two neighbouring unsound
        pairs and costs at least two, so an unbroken run of n such pairs costs at
        least n, or n + 1 if n is odd. Forced deletions and cut-off turns add theirs.
        """
        n = len(self.initials)
        self.next_kept, self.run, self.after, self.fixed = (["$"] * (n + 1), [0] * (n + 1), [0] * (n + 1), [0] * (n + 1))
        for i in range(n - 1, -1, -1):
            role, run, after = self.next_kept[i + 1], self.run[i + 1], self.after[i + 1]
            if self.must_go[i]:
                self.next_kept[i], self.run[i], self.after[i] = role, run, after
                self.fixed[i] = self.fixed[i + 1] + DELETE
                continue
            self.next_kept[i], self.fixed[i] = self.initials[i], self.fixed[i + 1] + self.extra[i]
            if self.initials[i] + role in SOUND:
                self.run[i], self.after[i] = 0, after + run + run % 2
            else:
                self.run[i], self.after[i] = run + 1, after

    def least(self, at: int, last: str) -> int:
        """A cost that the turns from ``at`` on need at least, after a turn with initial ``last``."""
        if (at, last) in self.proven:
            return self.proven[at, last]
        run, after = self.run[at], self.fixed[at] + self.after[at]
        if last + self.next_kept[at] in SOUND:
            return after + run + run % 2
        return after + run + 1 + (run + 1) % 2

    def edits(self, at: int, last: str) -> Iterator[tuple[str, int, int, str]]:
        """Possible edits in alphabetical order: initial, cost, next turn, initial of the last role."""
        role = "a" if last == "u" else "u"
        more = at < len(self.initials)
        if more:
            yield "D", DELETE, at + 1, last
        yield "I", INSERT, at, role
        if more and not self.must_go[at]:
            if last + self.initials[at] in SOUND:
                yield "K", self.extra[at], at + 1, self.initials[at]
            if role != self.initials[at]:
                yield "R", REROLE + self.extra[at], at + 1, role

    def cheapest(self) -> tuple[int, str]:
        """The least cost and the initials of its edits, the first in alphabetical order."""
        while True:
            allowance = self.least(0, "^")
            found = self._within(allowance)
            if found is not None:
                return allowance, found

    def _within(self, allowance: int) -> str | None:
        """Depth-first search for edits that cost no more than ``allowance``."""
        path: list[str] = []
        # Turn, last role, what may still be spent, untried edits, least cost of those that failed.
        stack = [[0, "^", allowance, self.edits(0, "^"), float("inf")]]
        while stack:
            at, last, left, untried, failed = frame = stack[-1]
            if at == len(self.initials) and last + "$" in SOUND:
                return "".join(path)
            for edit, cost, then, role in untried:
                needed = cost + self.least(then, role)
                if needed <= left:
                    path.append(edit)
                    stack.append([then, role, left - cost, self.edits(then, role), float("inf")])
                    break
                frame[4] = min(frame[4], needed)
            else:
                self.proven[at, last] = frame[4]
                stack.pop()
                if stack:
                    path.pop()
                    above = stack[-1]
                    above[4] = min(above[4], above[2] - left + frame[4])
        return None


def _stream(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for at in range(0, len(batch), BATCH_ROWS):
            yield from zip(*(c.to_pylist() for c in batch.slice(at, BATCH_ROWS).columns), strict=True)


def _batches(rows: Iterator[tuple], kinds: pa.Schema, least_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Rows in batches of a bounded number and size."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += sum(len(v) for v in row if isinstance(v, str))
        if len(held) == BATCH_ROWS or size > least_bytes:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held, strict=True), kinds.types, strict=True)], schema=kinds)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held, strict=True), kinds.types, strict=True)], schema=kinds)


def _turns(conversations: DataFrame) -> DataFrame:
    """The turns with what decides their order: conversation, turn, role, digest of the text."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return conversations.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce(F.col("role"), F.lit("")).alias("role"),
                                F.md5(text.cast("binary")).alias("digest"), text.alias("text"))


def _in_order(rows: DataFrame, *order: str | Column) -> DataFrame:
    """All rows of a conversation one after another in one task."""
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", *order)


def audit(conversations: DataFrame) -> DataFrame:
    """Faults of every conversation, and the cheapest edits that repair it.

    Reads ``conv_id``, ``turn``, ``role`` and ``text``. Turns are taken by number,
    those without one first; rows of one turn by role, then by a digest of the text.
    One row per conversation: ``conv_id``; ``gaps``, the missing numbers between its
    first and last turn; ``blank``, ``duplicate`` and ``truncated``, the turns whose
    first fault is to have no visible character, to repeat an earlier role and text,
    or not to end in ``.``, ``!`` or ``?``; ``illegal``, the neighbours whose roles
    don't follow each other; ``cost`` and ``audit``, the initials of the edits keep,
    delete, insert and rerole. A null role or text counts as empty. Rows without a
    ``conv_id`` are one conversation. No rows give no rows.
    """
    rows = _turns(conversations)
    visible = F.rtrim(F.col("text"), F.lit(SPACES))
    ended = F.when(visible == "", F.lit(None)).otherwise(F.right(visible, F.lit(1)).isin(*ENDS))
    initial = F.regexp_extract("role", "^[sua]", 0)
    small = _in_order(rows.select("conv_id", "turn", "role", "digest", initial.alias("initial"), ended.alias("ended")),
                      F.col("turn").asc_nulls_first(), "role", "digest")

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for conv_id, turns in groupby(_stream(batches), key=lambda row: row[0]):
            initials, must_go, extra, seen = [], [], [], set()
            blank = duplicate = truncated = distinct = 0
            first = last = None
            for _, turn, role, digest, initial, ended in turns:
                if turn is not None:
                    first = turn if first is None else first
                    distinct += turn != last
                    last = turn
                repeated = ended is not None and (role, digest) in seen
                seen.add((role, digest))
                initials.append(initial)
                must_go.append(ended is None or repeated)
                extra.append(CUT_OFF if ended is False and not repeated else 0)
                blank, duplicate, truncated = blank + (ended is None), duplicate + repeated, truncated + extra[-1]
            illegal = sum(a + b not in SOUND for a, b in zip(initials, initials[1:]))
            gaps = last - first + 1 - distinct if distinct else 0
            yield conv_id, gaps, blank, duplicate, truncated, illegal, *Search(initials, must_go, extra).cheapest()

    counts = [StructField(name, LongType()) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    schema = StructType([rows.schema["conv_id"], *counts, StructField("audit", StringType())])
    kinds = to_arrow_schema(schema)
    return small.mapInArrow(lambda batches: _batches(judged(batches), kinds), schema)


def repair(conversations: DataFrame, audits: DataFrame) -> DataFrame:
    """The repaired turns: ``conv_id``, ``turn`` from 0, ``role``, ``text`` and the ``edit`` that gave them.

    ``audits`` is what ``audit`` found for the same table. A conversation's turns
    follow each other in order. Inserted turns have an empty text; a conversation of
    which all turns must go has none.
    """
    rows = _turns(conversations)
    plans = audits.select("conv_id", F.lit(None).cast("long").alias("turn"), F.col("audit").alias("role"), F.lit("").alias("digest"),
                          F.lit("").alias("text"), F.lit(0).alias("kind"))
    both = _in_order(rows.withColumn("kind", F.lit(1)).unionByName(plans), "kind", F.col("turn").asc_nulls_first(), "role", "digest")

    def edited(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for conv_id, turns in groupby(_stream(batches), key=lambda row: row[0]):
            last, number = "", 0
            for edit in next(turns)[1]:
                role, text = next(turns)[1:] if edit != "I" else ("", "")
                if edit == "D":
                    continue
                if edit != "K":
                    role = "assistant" if last == "u" else "user"
                yield conv_id, number, role, text, edit
                last, number = role[0], number + 1

    schema = StructType([rows.schema["conv_id"], StructField("turn", IntegerType()), StructField("role", StringType()),
                         StructField("text", StringType()), StructField("edit", StringType())])
    kinds = to_arrow_schema(schema)
    return both.select("conv_id", "role", "text").mapInArrow(lambda batches: _batches(edited(batches), kinds), schema)


def digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of every conversation that ``repair`` returned, as lines ``role:text``; texts are read once and not kept."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for conv_id, turns in groupby(_stream(batches), key=lambda row: row[0]):
            digest, between = hashlib.sha256(), ""
            for _, role, text in turns:
                digest.update(f"{between}{role}:{text}".encode())
                between = "\n"
            yield conv_id, digest.hexdigest()

    schema = StructType([repaired.schema["conv_id"], StructField("repaired_sha256", StringType())])
    kinds = to_arrow_schema(schema)
    return repaired.select("conv_id", "role", "text").mapInArrow(lambda batches: _batches(hashed(batches), kinds), schema)


#: Digest of a conversation without turns.
NO_TURNS = hashlib.sha256(b"").hexdigest()


def audit_and_digest(conversations: DataFrame, ids: DataFrame) -> DataFrame:
    """What ``audit`` finds, and the digest of the repaired turns, for every ``conv_id`` in ``ids``.

    Conversations without rows have zeros, no edits and the digest of nothing.
    """
    audits = materialize(audit(conversations), "conversations")
    found = digests(repair(conversations, audits)).withColumnRenamed("conv_id", "_repaired")
    audits = audits.withColumnRenamed("conv_id", "_audited")
    ids = ids.select("conv_id").distinct()
    joined = ids.join(audits, F.col("conv_id").eqNullSafe(F.col("_audited")), "left").join(
        found, F.col("conv_id").eqNullSafe(F.col("_repaired")), "left")
    zeros = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    return joined.select("conv_id", *zeros, F.coalesce("audit", F.lit("")).alias("audit"),
                         F.coalesce("repaired_sha256", F.lit(NO_TURNS)).alias("repaired_sha256"))
