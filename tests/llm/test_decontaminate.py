import hashlib
import random
import re

from rsvpflow.llm.decontaminate import contamination, drop_contaminated

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def split(text):
    return WORDS.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def brute_force(docs, items, window=10):
    out = {}
    for doc_id, text in docs:
        own, hit, found = split(text), set(), set()
        for item_id, item in items:
            words = split(item)
            size = min(window, len(words))
            for pattern in {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} if words else ():
                for at in range(len(own) - size + 1):
                    if tuple(own[at : at + size]) == pattern:
                        hit.update(range(at, at + size))
                        found.add(str(item_id))
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        out[doc_id] = (len(own), len(hit), len(found), digest, bool(hit))
    return out


def made_rows():
    dice = random.Random(5)
    few = ["a", "b", "the", "É", "x1"]
    items = [(i, " ".join(dice.choices(few, k=dice.choice([1, 2, 3, 9, 10, 11, 14])))) for i in range(2, 14)]
    items += [(20, None), (21, "..."), (22, "A,B the-b")]
    docs = [(i, "! ".join(dice.choices(few + ["y", "z"], k=dice.choice([0, 1, 5, 30, 80])))) for i in range(60)]
    docs += [(100 + i, f"y {item} z") for i, item in items] + [(200, None), (201, "")]
    return docs, items


def results(df):
    return {r["doc_id"]: (r["n_words"], r["n_hit"], r["n_items"], r["items_sha256"], r["contaminated"]) for r in df.collect()}


def test_matches_brute_force(spark):
    docs, items = made_rows()
    table = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "'x' AS spans")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    want = brute_force(docs, items)
    assert results(contamination(table, benchmark)) == want
    assert results(contamination(table, benchmark, block_bytes=60)) == want
    for options in ({}, {"block_bytes": 60}):
        kept = drop_contaminated(table, benchmark, **options)
        assert kept.columns == ["doc_id", "text", "spans"]
        assert {r["doc_id"] for r in kept.collect()} == {i for i, r in want.items() if not r[-1]}


def test_repeated_rows_stay_with_any_size_of_blocks(spark):
    """Rows with one id or none keep a result each, however many blocks the items take."""
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "c d"), (None, "e f")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, "a b"), (2, "c d"), (3, "x y")], "item_id long, text string")
    for size in (1 << 20, 4):
        found = contamination(docs, benchmark, block_bytes=size).select("doc_id", "n_hit").collect()
        assert sorted(map(tuple, found), key=str) == [(1, 2), (1, 2), (None, 0), (None, 2)]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert results(contamination(docs, none)) == {1: (2, 0, 0, hashlib.sha256(b"").hexdigest(), False)}
    assert contamination(docs.limit(0), none).collect() == []
