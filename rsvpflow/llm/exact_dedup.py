"""Exact deduplication by composable polynomial fingerprints.

A text's fingerprint is a polynomial in its bytes, taken chunk by chunk: chunk
values are independent of each other and join by shifting the left one by the
length of the right, so a text of any length needs memory for one chunk only.
Texts with equal fingerprints and lengths are then compared for real, again
chunk by chunk. The comparison is an aggregate of least and greatest chunk, so
each task reduces the copies it holds to one row and a text repeated in a third
of all rows loads no task more than another.
"""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField

from rsvpflow.llm.texts import ROW, map_texts, numbered, utf8
from rsvpflow.session import materialize

#: Bytes hashed, and compared, at a time.
CHUNK_BYTES = 1 << 20

#: The prime modulus; a product of a byte and a residue, summed over a chunk, fits 64 bits.
PRIME = (1 << 31) - 1

#: Two bases, for 62 bits of fingerprint.
BASES = (1_103_515_245, 1_597_334_677)

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: The same result over a table ``documents``, for comparison.
EXACT_DEDUP_SQL = """
WITH texts AS (
  SELECT doc_id, sha256(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'))
         AS text_sha256
  FROM documents)
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, text_sha256
FROM texts WINDOW same AS (PARTITION BY text_sha256)
"""


class Fingerprint:
    """Polynomial fingerprints modulo ``prime``; the powers of each base are kept for one chunk."""

    def __init__(self, prime: int = PRIME, chunk: int = CHUNK_BYTES):
        self.prime, self.chunk = prime, chunk
        self.powers = []
        for base in BASES:
            falling = np.ones(1, dtype=np.uint64)
            while len(falling) < chunk:
                shift = np.uint64(pow(base, len(falling), prime))
                falling = np.concatenate([falling * shift % np.uint64(prime), falling])
            self.powers.append(falling[-chunk:])

    def of_chunk(self, piece: bytes) -> tuple[int, ...]:
        values = np.frombuffer(piece, dtype=np.uint8).astype(np.uint64) + np.uint64(1)
        return tuple(int(values @ powers[self.chunk - len(values):]) % self.prime for powers in self.powers)

    def joined(self, left: tuple[int, ...], right: tuple[int, ...], right_length: int) -> tuple[int, ...]:
        """The fingerprint of two adjacent pieces from theirs and the length of the right one."""
        return tuple((a * pow(base, right_length, self.prime) + b) % self.prime
                     for a, b, base in zip(left, right, BASES, strict=True))

    def of(self, text: bytes) -> int:
        total = (0,) * len(BASES)
        for at in range(0, len(text), self.chunk):
            piece = text[at : at + self.chunk]
            total = self.joined(total, self.of_chunk(piece), len(piece))
        return total[0] << 31 | total[1]


def lower_ascii(column: Column) -> Column:
    """A to Z in lower case; every other character stays."""
    return F.translate(column, UPPER, LOWER)


def fingerprints(docs: DataFrame, id_col: str, text_col: str, prime: int = PRIME) -> DataFrame:
    """``fingerprint``, ``length`` in bytes and ``text_sha256`` of each text with A to Z lower-cased."""
    held: list[Fingerprint] = []

    def of(texts: list[bytes]) -> list[tuple]:
        if not held:
            held.append(Fingerprint(prime))
        lowered = map(bytes.lower, texts)
        return [(held[0].of(t), len(t), hashlib.sha256(t).hexdigest()) for t in lowered]

    fields = [StructField("fingerprint", LongType()), StructField("length", LongType()),
              StructField("text_sha256", StringType())]
    return map_texts(docs, id_col, text_col, of, fields)


def unequal_groups(docs: DataFrame, repeated: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``fingerprint`` and ``length`` of groups whose texts differ after all.

    ``repeated`` has the id, fingerprint and length of every row that shares both
    with another. Only those texts are compared.
    """
    texts = docs.select(F.col(id_col).alias("_id"), utf8(lower_ascii(F.col(text_col))).alias("_text"))
    members = repeated.withColumnRenamed(id_col, "_member")
    starts = F.sequence(F.lit(0).cast("long"), F.col("length"), F.lit(CHUNK_BYTES).cast("long"))
    chunks = (
        texts.join(members, F.col("_id").eqNullSafe(F.col("_member")))
        .select("fingerprint", "length", "_text", F.explode(starts).alias("at"))
        .select("fingerprint", "length", "at",
                F.expr(f"substring(_text, cast(at + 1 as int), {CHUNK_BYTES})").alias("chunk"))
    )
    return (
        chunks.groupBy("fingerprint", "length", "at")
        .agg(F.min("chunk").alias("least"), F.max("chunk").alias("greatest"))
        .where("least <> greatest").select("fingerprint", "length").distinct()
    )


def exact_dedup(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", prime: int = PRIME) -> DataFrame:
    """Groups of texts that are equal when A to Z are lower-cased.

    One row per row of ``docs``: its id, ``keep_id`` (the largest id of the
    group), ``group_size``, ``kept`` (it is that row) and ``text_sha256``. Null
    and empty texts are equal to each other. A row without an id is never kept
    unless its whole group has none; then ``keep_id`` is null. Repeated rows with
    one id each count in ``group_size`` and share ``kept``.
    """
    prints = materialize(fingerprints(docs, id_col, text_col, prime), "exact-dedup")
    key = ["fingerprint", "length"]
    repeated = prints.groupBy(*key).agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    repeated = prints.where("length > 0").join(repeated, key).select(id_col, *key)
    unequal = materialize(unequal_groups(docs, repeated, id_col, text_col), "exact-dedup")
    if unequal.isEmpty():
        prints = prints.withColumn("differs", F.lit(""))
    else:
        prints = prints.join(unequal.withColumn("differs", F.lit(True)), key, "left").withColumn(
            "differs", F.when(F.col("differs"), F.col("text_sha256")).otherwise(""))
    key = [*key, "differs"]
    groups = prints.groupBy(*key).agg(F.max(id_col).alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    return prints.join(groups, key).select(
        id_col, "keep_id", "group_size", F.col(id_col).eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of ``docs`` for each text, with its own columns: that with the largest id, and any one of several with that id."""
    rows = numbered(docs, "exact-dedup")
    keyed = rows.select(F.struct(F.col(id_col).alias("id"), ROW).alias("key"), F.col(text_col).alias("text"))
    dropped = exact_dedup(keyed, "key", "text").where("not kept").select(f"key.{ROW}")
    return rows.join(dropped, ROW, "left_anti").drop(ROW)
