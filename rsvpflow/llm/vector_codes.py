"""Compressing vectors to a few bytes: one codebook entry for each part of a vector.

Vectors are cut into equal consecutive parts. Every part position has a codebook,
fitted by alternating two steps over the whole table: each part goes to its nearest
entry, then each entry moves to the mean of its parts. Tasks send back sums and
counts only, so a pass over any number of rows returns a few numbers per entry.

The nearest entry is found by an equal-average search. Entries are sorted by the
sum of their components. From the place of a part's own sum the search goes outward
and ends once the squared gap between the sums, divided by the number of
components, exceeds the best distance so far: no entry further out can be nearer.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from rsvpflow.llm.vectors import usable, whole_components
from rsvpflow.session import materialize

#: Parts of a vector, each with a codebook of its own.
PARTS = 8

#: Entries of a codebook, at most 256 as a code has two hex digits per part.
ENTRIES = 16

#: Times that all vectors are assigned and the entries moved.
ROUNDS = 6

#: Components are multiplied by this and rounded down, so that results don't depend on the order of sums.
SCALE = 4096


def nearest_entries(parts: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest entry for each row of ``parts``, the lowest at equal distance, and the squared distance."""
    count, size = len(parts), parts.shape[1]
    by_sum = np.argsort(book.sum(axis=1), kind="stable")
    sums, own = book.sum(axis=1)[by_sum], parts.sum(axis=1)
    above = np.searchsorted(sums, own)
    below = above - 1
    best = np.full(count, np.iinfo(np.int64).max)
    entry = np.full(count, len(book))
    fence = np.concatenate([sums.astype(np.float64), [np.inf, -np.inf]])
    searching = np.arange(count)
    while len(searching):
        up, down = above[searching], below[searching]
        gap_up, gap_down = fence[up] - own[searching], own[searching] - fence[np.where(down < 0, len(sums) + 1, down)]
        gap = np.minimum(gap_up, gap_down)
        # A hair less than the exact bound, as it is worked out in floating point.
        near = np.isfinite(gap) & (gap * gap * (1 - 1e-12) <= best[searching] * float(size))
        searching, up, down, upward = searching[near], up[near], down[near], (gap_up <= gap_down)[near]
        tried = by_sum[np.where(upward, up, down)]
        apart = parts[searching] - book[tried]
        distance = np.einsum("ij,ij->i", apart, apart)
        better = (distance < best[searching]) | ((distance == best[searching]) & (tried < entry[searching]))
        best[searching[better]], entry[searching[better]] = distance[better], tried[better]
        above[searching] += upward
        below[searching] -= ~upward
    return entry, best


def _cut(table: np.ndarray, parts: int) -> np.ndarray:
    """Part position, row, component."""
    return table.reshape(len(table), parts, table.shape[1] // parts).transpose(1, 0, 2)


def _width(vectors: DataFrame, vector_col: str, parts: int) -> int:
    """Length of the longest vector, rounded up to equal parts."""
    longest = vectors.agg(F.max(F.size(vector_col))).first()[0] or 0
    return -(-longest // parts) * parts


def fit_codebooks(vectors: DataFrame, id_col: str, vector_col: str, width: int, parts: int = PARTS,
                  entries: int = ENTRIES, rounds: int = ROUNDS, scale: int = SCALE) -> np.ndarray:
    """Codebooks as part position, entry, component, fitted to all ``vectors``.

    They start as the parts of the vectors with the least ids; entries without any
    part stay where they are.
    """
    first = vectors.orderBy(F.col(id_col).asc_nulls_last(), vector_col).limit(entries).select(vector_col).toArrow()
    books = _cut(whole_components(first.column(0).combine_chunks(), scale, width), parts).copy()
    for _ in range(rounds):

        def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            totals, members = np.zeros_like(books), np.zeros(books.shape[:2], dtype=np.int64)
            for batch in batches:
                for p, own in enumerate(_cut(whole_components(batch.column(0), scale, width), parts)):
                    entry, _ = nearest_entries(own, books[p])
                    np.add.at(totals[p], entry, own)
                    members[p] += np.bincount(entry, minlength=books.shape[1])
            place = np.indices(totals.shape).reshape(3, -1)
            columns = [*place, totals.ravel(), np.repeat(members.ravel(), totals.shape[2])]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["part", "entry", "at", "total", "members"])

        found = vectors.select(vector_col).mapInArrow(sums, "part long, entry long, at long, total long, members long")
        found = found.where("members > 0").groupBy("part", "entry", "at").agg(F.sum("total"), F.sum("members")).toArrow()
        part, entry, at, total, members = (c.to_numpy() for c in found.columns)
        books[part, entry, at] = total // np.maximum(members, 1)
    return books


def compress(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", group_col: str = "label",
             parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS, scale: int = SCALE) -> DataFrame:
    """The code of every usable vector and what it loses.

    One row per vector that is not null and has finite components only: its id,
    ``code`` (two hex digits per part), ``error`` (squared distance to the entries
    of its code, in scaled components), ``<group>_error`` (the errors of all rows
    with an equal group value summed, nulls being equal) and ``codebooks_sha256``.
    Vectors of unequal length are filled with zeros at their end. Repeated rows
    stay; an empty table gives an empty result; with fewer vectors than entries the
    codebooks are smaller. Scaled components are held to 2^26 in size.
    """
    columns = [F.col(id_col).alias("id"), F.col(group_col).alias("group"), F.col(vector_col).alias("vector")]
    rows = materialize(vectors.where(usable(F.col(vector_col))).select(*columns), "vector-codes")
    width = _width(rows, "vector", parts)
    books = fit_codebooks(rows, "id", "vector", width, parts, entries, rounds, scale)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = _cut(whole_components(batch.column("vector"), scale, width), parts)
            found = [nearest_entries(own, book) for own, book in zip(table, books, strict=True)]
            codes = np.stack([entry for entry, _ in found], axis=1).astype(np.uint8)
            errors = np.sum([distance for _, distance in found], axis=0, dtype=np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("group"), pa.array([row.tobytes().hex() for row in codes], pa.string()),
                 pa.array(errors, pa.int64())], ["id", "group", "code", "error"])

    schema = StructType([rows.schema["id"], rows.schema["group"], StructField("code", StringType()), StructField("error", LongType())])
    coded = materialize(rows.mapInArrow(code, schema), "vector-codes")
    losses = coded.groupBy(F.col("group").alias("same")).agg(F.sum("error").alias("loss"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return coded.join(losses, F.col("group").eqNullSafe(F.col("same"))).select(
        F.col("id").alias(id_col), "code", "error", F.col("loss").alias(f"{group_col}_error"), F.lit(digest).alias("codebooks_sha256"))
