"""Exact search for the vectors with the greatest inner product, in M-trees.

A tree holds up to ``TREE_ROWS`` vectors. Its pages have at most ``PAGE`` vectors or
``PAGE`` child pages each; a page knows its centre, the covering radius around it
and the distance to its parent's centre, a vector the distance to its page's
centre. Every task turns the rows that it reads into trees, so building them moves
no data and no key can crowd a tree.

Queries are searched for in blocks. The page that promises most to a query of the
block is opened next. By the triangle inequality the stored distances bound every
inner product from above, and what cannot reach a query's worst hit so far is
passed over without computing it. Bounds decide only what is skipped, so results
are exact.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rsvpflow.llm.vectors import usable, whole_components
from rsvpflow.session import materialize

#: Most vectors or child pages of a page.
PAGE = 256

#: Most vectors of a tree.
TREE_ROWS = 32_768

#: Queries that are searched for together in a tree.
BLOCK = 1024

#: Queries sent to the tasks at a time, in bytes. More queries take more passes over the trees.
QUERY_BYTES = 32 << 20

#: Below this, sums of products of whole numbers are exact in floating point.
EXACT = float(1 << 53)

#: Stands for "no hit yet".
NOTHING = -(1 << 62)


@dataclass
class Tree:
    """Vectors in the order of their pages, and the pages with the range of vectors that each covers.

    The children of a page are neighbours in the list of pages; a page without any
    is a leaf. A leaf's vectors are sorted by ``reach``, their distance to its
    centre, from far to near.
    """

    points: np.ndarray
    rows: np.ndarray
    reach: np.ndarray
    start: np.ndarray
    end: np.ndarray
    child: np.ndarray
    children: np.ndarray
    radius: np.ndarray
    to_parent: np.ndarray
    longest: np.ndarray
    centre: np.ndarray


#: How the arrays of a tree are stored.
KINDS = {"points": np.int32, "rows": np.int64, "reach": np.float64, "start": np.int64, "end": np.int64, "child": np.int64,
         "children": np.int64, "radius": np.float64, "to_parent": np.float64, "longest": np.float64, "centre": np.int32}


def build(points: np.ndarray, page: int = PAGE) -> Tree:
    """The tree of the given vectors, top page first."""
    points = points.astype(np.float64)
    order, reach = np.arange(len(points)), np.zeros(len(points))
    pages = [[0, len(points), 0, 0, 0.0, 0.0, 0.0, points[0]]]
    for entry in pages:
        start, end, _, _, _, _, _, centre = entry
        own = order[start:end]
        away = np.linalg.norm(points[own] - centre, axis=1)
        entry[4], entry[6] = away.max(), np.linalg.norm(points[own], axis=1).max()
        if end - start <= page:
            far = np.argsort(-away, kind="stable")
            order[start:end], reach[start:end] = own[far], away[far]
            continue
        number = min(-(-(end - start) // (page // 2)), page)
        heads = points[own[np.linspace(0, len(own) - 1, number).astype(int)]]
        nearest = np.argmin((heads**2).sum(axis=1) - 2 * (points[own] @ heads.T), axis=1)
        if (nearest == nearest[0]).all():
            nearest = np.arange(len(own)) * number // len(own)
        order[start:end] = own[np.argsort(nearest, kind="stable")]
        sizes = np.bincount(nearest, minlength=number)
        filled = np.flatnonzero(sizes)
        entry[2], entry[3] = len(pages), len(filled)
        for k in filled:
            pages.append([start, start + sizes[k], 0, 0, 0.0, np.linalg.norm(heads[k] - centre), 0.0, heads[k]])
            start += sizes[k]
    columns = [np.array(c) for c in zip(*pages, strict=True)]
    start, end, child, children, radius, to_parent, longest, centre = columns
    return Tree(points[order], order, reach, start, end, child, children, radius, to_parent, longest, centre)


def products(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Exact inner products of whole-numbered vectors."""
    if not points.size or np.abs(queries).max() * np.abs(points).max() * queries.shape[1] < EXACT:
        return (queries @ points.T).astype(np.int64)
    return queries.astype(np.int64) @ points.astype(np.int64).T


class Hits:
    """The best hits so far of every query: greatest score first, then least id."""

    def __init__(self, queries: int, k: int):
        self.score = np.full((queries, k), NOTHING, dtype=np.int64)
        self.name = np.full((queries, k), np.iinfo(np.int64).max)

    def worst(self) -> np.ndarray:
        return self.score[:, -1]

    def add(self, query: np.ndarray, score: np.ndarray, name: np.ndarray) -> None:
        """Take in candidates, each for the query of its position."""
        k = self.score.shape[1]
        met = np.unique(query)
        query = np.concatenate([np.repeat(met, k), query])
        score = np.concatenate([self.score[met].ravel(), score])
        name = np.concatenate([self.name[met].ravel(), name])
        order = np.lexsort((name, -score, query))
        first = np.searchsorted(query[order], met)
        best = order[(first[:, None] + np.arange(k)).ravel()]
        self.score[met], self.name[met] = score[best].reshape(-1, k), name[best].reshape(-1, k)


def search(tree: Tree, names: np.ndarray, queries: np.ndarray, own: np.ndarray, hits: Hits) -> int:
    """Bring ``hits`` up to date with the vectors of ``tree``; returns how many inner products of vectors it took.

    ``names`` has the id of each row that the tree was built from, ``own`` the row
    that a query is itself, or -1.
    """
    length = np.linalg.norm(queries, axis=1)
    slack = 1e-6 * (1 + length * tree.longest[0])
    taken, everyone = 0, np.arange(len(queries))
    waiting = [(0.0, 0, everyone, np.full(len(queries), np.inf))]
    while waiting:
        _, page, query, bound = heapq.heappop(waiting)
        query = query[bound >= hits.worst()[query]]
        if not len(query):
            continue
        q, size, worst, spare = queries[query], length[query], hits.worst()[query], slack[query]
        middle = q @ tree.centre[page]
        if not tree.children[page]:
            start, end = tree.start[page], tree.end[page]
            needed = ((worst - middle - spare) / np.maximum(size, 1e-9)).min()
            end = start + np.searchsorted(-tree.reach[start:end], -needed, side="right")
            score = products(q, tree.points[start:end])
            taken += score.size
            found, at = np.nonzero((score >= worst[:, None]) & (tree.rows[start:end] != own[query][:, None]))
            if len(found):
                hits.add(query[found], score[found, at], names[tree.rows[start:end][at]])
            continue
        below = np.arange(tree.child[page], tree.child[page] + tree.children[page])
        reach = tree.to_parent[below] + tree.radius[below]
        below = below[(middle + size * reach[:, None] + spare >= worst).any(axis=1)]
        to = q @ tree.centre[below].T
        apart = np.sqrt(np.maximum(size[:, None] ** 2 + (tree.centre[below] ** 2).sum(axis=1) - 2 * to, 0))
        outside = np.maximum(apart - tree.radius[below], 0)
        limit = np.minimum(to + size[:, None] * tree.radius[below], (size[:, None] ** 2 + tree.longest[below] ** 2 - outside**2) / 2)
        limit += spare[:, None]
        for column, child in enumerate(below.tolist()):
            live = limit[:, column] >= worst
            if live.any():
                heapq.heappush(waiting, (-limit[live, column].max(), child, query[live], limit[live, column]))
    return taken


def store_trees(vectors: DataFrame, id_col: str, vector_col: str, asks: Column, scale: int, tree_rows: int = TREE_ROWS) -> DataFrame:
    """One row per tree, with its arrays as bytes, and beside it the ids of its rows and which of them are queries."""
    from pyspark import TaskContext

    def trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, held, size = TaskContext.get().partitionId() << 32, [], 0

        def packed() -> pa.RecordBatch:
            table = pa.Table.from_batches(held).combine_chunks()
            points = whole_components(table.column("vector").combine_chunks(), scale)
            tree = build(points)
            arrays = [getattr(tree, name).astype(kind).tobytes() for name, kind in KINDS.items()]
            names, asking = (table.column(c).to_numpy().astype(np.int64).tobytes() for c in ("id", "asks"))
            return pa.RecordBatch.from_arrays([pa.array([v]) for v in (number, points.shape[1], names, asking, *arrays)],
                                              ["tree", "width", "names", "asks", *KINDS])

        for batch in batches:
            for at in range(0, len(batch), tree_rows):
                piece = batch.slice(at, tree_rows)
                if held and size + len(piece) > tree_rows:
                    yield packed()
                    number, held, size = number + 1, [], 0
                held.append(piece)
                size += len(piece)
        if size:
            yield packed()

    usable_rows = vectors.where(F.col(id_col).isNotNull() & usable(F.col(vector_col)))
    columns = [F.col(id_col).cast("long").alias("id"), F.coalesce(asks, F.lit(False)).alias("asks"), F.col(vector_col).alias("vector")]
    schema = ", ".join(["tree long", "width long", "names binary", "asks binary", *(f"{name} binary" for name in KINDS)])
    return materialize(usable_rows.select(*columns).mapInArrow(trees, schema), "metric-trees")


def _array(row: dict, name: str) -> np.ndarray:
    values = np.frombuffer(row[name], dtype=KINDS.get(name, np.int64))
    if name in ("points", "centre"):
        return values.reshape(-1, row["width"]).astype(np.float64) if row["width"] else np.zeros((len(row["rows" if name == "points" else "start"]) // 8, 0))
    return values


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for at in range(len(batch)):
            yield batch.slice(at, 1).to_pylist()[0]


def _queries(trees: DataFrame) -> DataFrame:
    """Every query with its tree, its row there and its vector."""

    def chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            asks, rows = _array(row, "asks"), _array(row, "rows")
            at = np.flatnonzero(asks[rows])
            own, points = rows[at], np.frombuffer(row["points"], dtype=np.int32).reshape(len(rows), row["width"])[at]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(at), row["tree"])), pa.array(own), pa.array(_array(row, "names")[own]),
                 pa.array([p.tobytes() for p in points], pa.binary())], ["tree", "row", "query_id", "vector"])

    return trees.select("tree", "width", "names", "asks", "rows", "points").mapInArrow(chosen, "tree long, row long, query_id long, vector binary")


def _fitted(table: np.ndarray, width: int) -> np.ndarray:
    """The columns of ``table`` cut, or filled with zeros, to ``width``."""
    return np.pad(table[:, :width], ((0, 0), (0, max(width - table.shape[1], 0))))


def top_matches(vectors: DataFrame, asks: Column, id_col: str = "vec_id", vector_col: str = "embedding", k: int = 5,
                scale: int = 256, tree_rows: int = TREE_ROWS, query_bytes: int = QUERY_BYTES) -> DataFrame:
    """For every row where ``asks`` holds, the ``k`` other rows with the greatest inner product.

    One row per query and hit: ``query_id``, ``rank`` from 1, ``vec_id`` and
    ``score``, the inner product of components times ``scale``, rounded down. Equal
    scores go by the smaller id. Rows without an id, with a null vector or with a
    component that is null or not finite take no part. Repeated rows are searched
    for, and found, one by one. Vectors of unequal length count as ending in zeros,
    and scaled components are held to 2^26 in size. An empty table has no hits.
    """
    trees = store_trees(vectors, id_col, vector_col, asks, scale, tree_rows)
    queries = materialize(_queries(trees), "metric-trees")
    size = queries.agg(F.sum(F.length("vector") + 24)).first()[0] or 0
    passes, found = -(-size // query_bytes), []
    for turn in range(passes):
        part = queries.where(F.pmod(F.xxhash64("tree", "row"), F.lit(passes)) == turn) if passes > 1 else queries
        found.append(materialize(_searched(trees, part.toArrow(), k), "metric-trees"))
    if not found:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    hits = found[0]
    for more in found[1:]:
        hits = hits.union(more)
    best = Window.partitionBy("tree", "row").orderBy(F.desc("score"), "vec_id")
    ranked = hits.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def _searched(trees: DataFrame, queries: pa.Table, k: int) -> DataFrame:
    """The ``k`` best hits of every query among the trees of each task."""
    home, own, asking = (queries.column(c).to_numpy() for c in ("tree", "row", "query_id"))
    vectors = [np.frombuffer(v.as_py(), dtype=np.int32) for v in queries.column("vector")]
    width = max(map(len, vectors), default=0)
    table = np.zeros((len(vectors), width), dtype=np.int32)
    for i, vector in enumerate(vectors):
        table[i, : len(vector)] = vector
    shared = trees.sparkSession.sparkContext.broadcast((home, own, asking, table))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        home, own, asking, table = shared.value
        blocks = [slice(at, at + BLOCK) for at in range(0, len(asking), BLOCK)]
        hits = [Hits(len(asking[block]), k) for block in blocks]
        for row in _rows(batches):
            tree = Tree(**{name: _array(row, name) for name in KINDS})
            for block, best in zip(blocks, hits, strict=True):
                itself = np.where(home[block] == row["tree"], own[block], -1)
                search(tree, _array(row, "names"), _fitted(table[block], row["width"]).astype(np.float64), itself, best)
        for block, best in zip(blocks, hits, strict=True):
            query, at = np.nonzero(best.score > NOTHING)
            columns = [home[block][query], own[block][query], asking[block][query], best.name[query, at], best.score[query, at]]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["tree", "row", "query_id", "vec_id", "score"])

    return trees.mapInArrow(run, "tree long, row long, query_id long, vec_id long, score long")
