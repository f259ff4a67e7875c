import hashlib
import random

import numpy as np

from rsvpflow.llm.vector_codes import compress, nearest_entries

SCHEMA = "vec_id long, embedding array<float>, label int, id string"


def test_nearest_entry_is_that_of_a_full_comparison():
    dice = np.random.default_rng(2)
    for _ in range(200):
        parts = dice.integers(-5, 6, (dice.integers(1, 60), dice.integers(1, 5)))
        book = dice.integers(-5, 6, (dice.integers(1, 17), parts.shape[1]))
        entry, distance = nearest_entries(parts, book)
        apart = ((parts[:, None] - book) ** 2).sum(axis=2)
        assert (entry == apart.argmin(axis=1)).all() and (distance == apart.min(axis=1)).all()


def brute_force(rows, parts, entries, rounds):
    """Codes, errors and codebooks by plain loops over the kept rows in order of their ids."""
    size = len(rows[0][1]) // parts
    whole = [[int(np.floor(4096 * np.float64(np.float32(x)))) for x in r[1]] for r in rows]
    cut = [[v[p * size : (p + 1) * size] for p in range(parts)] for v in whole]
    books = [[list(v[p]) for v in cut[:entries]] for p in range(parts)]
    gap = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b, strict=True))
    nearest = lambda part, book: min((gap(part, e), k) for k, e in enumerate(book))
    for _ in range(rounds):
        for p in range(parts):
            taken = [nearest(v[p], books[p])[1] for v in cut]
            for k in range(len(books[p])):
                own = [v[p] for v, t in zip(cut, taken, strict=True) if t == k]
                if own:
                    books[p][k] = [sum(c) // len(own) for c in zip(*own, strict=True)]
    found = [[nearest(v[p], books[p]) for p in range(parts)] for v in cut]
    digest = hashlib.sha256(",".join(str(c) for book in books for entry in book for c in entry).encode()).hexdigest()
    return {r[0]: ("".join(f"{k:02x}" for _, k in f), sum(d for d, _ in f)) for r, f in zip(rows, found, strict=True)}, digest


def test_codes_errors_and_codebooks(spark):
    dice = random.Random(5)
    rows = [(i, [dice.gauss(i % 3, 0.3) for _ in range(8)], dice.choice([1, 2, None]), "x") for i in range(90)]
    rows += [(100 + i, list(rows[0][1]), 1, "x") for i in range(60)]
    odd = [(900, None, 1, "x"), (901, [1.0, None, *[0.0] * 6], 1, "x"), (902, [float("nan")] * 8, 1, "x"), (903, [float("inf")] * 8, 1, "x")]
    want, digest = brute_force(rows, parts=4, entries=5, rounds=3)
    shuffled = rows + odd
    dice.shuffle(shuffled)
    found = compress(spark.createDataFrame(shuffled, SCHEMA), parts=4, entries=5, rounds=3).collect()
    assert {r["vec_id"]: (r["code"], r["error"]) for r in found} == want
    assert {r["codebooks_sha256"] for r in found} == {digest}
    group = {r[0]: r[2] for r in rows}
    for r in found:
        assert r["label_error"] == sum(e for i, (_, e) in want.items() if group[i] == group[r["vec_id"]])


def test_unequal_lengths_repeated_rows_and_few_vectors(spark):
    rows = [(1, [1.0], 1, "x"), (1, [1.0], 1, "x"), (None, [1.0] * 9, None, "x"), (2, [], 1, "x"), (3, [3e38], 1, "x")]
    found = compress(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == 5 and all(len(r["code"]) == 16 and r["error"] == 0 for r in found)


def test_empty_table(spark):
    assert compress(spark.createDataFrame([], SCHEMA)).collect() == []
