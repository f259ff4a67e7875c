import random

import numpy as np
from pyspark.sql import functions as F

from rsvpflow.llm.metric_tree import NOTHING, Hits, build, search, top_matches

SCHEMA = "vec_id long, embedding array<float>, score string"


def test_pages_cover_their_vectors():
    points = np.random.default_rng(3).integers(-20, 21, (500, 3))
    tree = build(points, page=8)
    assert sorted(tree.rows) == list(range(500))
    for page in range(len(tree.start)):
        inside = tree.points[tree.start[page] : tree.end[page]]
        assert np.linalg.norm(inside - tree.centre[page], axis=1).max() <= tree.radius[page] + 1e-9
        assert tree.children[page] or len(inside) <= 8


def test_bounds_skip_work_but_no_hit():
    """Vectors in tight clusters: most pages are never opened, and hits equal those of a full comparison."""
    dice = np.random.default_rng(4)
    heads = dice.integers(-1000, 1001, (40, 8))
    points = (heads[dice.integers(0, 40, 4000)] + dice.integers(-5, 6, (4000, 8))).astype(np.int64)
    own = np.arange(0, 4000, 100)
    hits, taken = Hits(len(own), 5), 0
    tree = build(points, page=32)
    for k in range(len(own)):
        one = Hits(1, 5)
        taken += search(tree, np.arange(4000), points[own[k : k + 1]].astype(float), own[k : k + 1], one)
        hits.name[k] = one.name[0]
    scores = points[own] @ points.T
    scores[np.arange(len(own)), own] = NOTHING
    names = np.broadcast_to(np.arange(4000), scores.shape)
    assert (hits.name == np.lexsort((names, -scores), axis=1)[:, :5]).all()
    assert taken < 0.3 * scores.size


def brute_force(rows, k):
    kept = [(i, [int(np.floor(256 * np.float64(np.float32(x)))) for x in v]) for i, v, _ in rows
            if i is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)]
    found = []
    for at, (query, vector) in enumerate(kept):
        if query % 3 == 0:
            others = [(-sum(a * b for a, b in zip(vector, v)), i) for j, (i, v) in enumerate(kept) if j != at]
            found += [(query, rank, i, -s) for rank, (s, i) in enumerate(sorted(others)[:k], 1)]
    return sorted(found)


def test_matches_brute_force(spark):
    """Ties, repeated rows and ids, one vector in a third of the rows, unequal lengths and unusable vectors; several trees and passes."""
    dice = random.Random(6)
    rows = [(i, [dice.choice([-1.5, 0.0, 0.1, 2.0]) for _ in range(4)], "x") for i in range(120)]
    rows += [(200 + i, [1.0, 1.0, 0.0, 0.0], "x") for i in range(60)] + rows[:5]
    rows += [(300, None, "x"), (303, [1.0, None], "x"), (306, [float("nan")], "x"), (309, [2.0], "x"), (312, [], "x"),
             (None, [1.0], "x"), (315, [3e38, 1.0, 1.0, 1.0, 1.0], "x")]
    want = brute_force([r for r in rows if r[0] != 315], k=4)
    asks = F.col("vec_id") % 3 == 0
    plain = spark.createDataFrame([r for r in rows if r[0] != 315], SCHEMA)
    for options in ({}, {"tree_rows": 16, "query_bytes": 1000}):
        assert sorted(map(tuple, top_matches(plain, asks, k=4, **options).collect())) == want
    assert top_matches(spark.createDataFrame(rows, SCHEMA), asks, k=4).count() == len(want) + 4


def test_few_or_no_rows(spark):
    asks = F.col("vec_id") % 3 == 0
    assert top_matches(spark.createDataFrame([], SCHEMA), asks).collect() == []
    assert top_matches(spark.createDataFrame([(3, [1.0], "x")], SCHEMA), asks).collect() == []
    assert top_matches(spark.createDataFrame([(1, [1.0], "x")], SCHEMA), asks).collect() == []
    assert list(map(tuple, top_matches(spark.createDataFrame([(3, [1.0], "x"), (4, [0.5], "x")], SCHEMA), asks).collect())) == [(3, 1, 4, 32768)]
