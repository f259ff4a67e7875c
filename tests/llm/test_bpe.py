import hashlib
import os
import random

import pytest
import tiktoken

from rsvpflow.llm.bpe import SPLIT_PATTERN, PerfectHash, Vocabulary, decode, encode, round_trip

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
ODD = [None, "", " ", "a" * 20_000, "\n\n  x\t", "It's 12 o'clock, don't", "naïve Ж 漢字 🎉🎉 ½²", "\x1c\x85 z",
       "<|endoftext|>", "zqxjkvb wvtrplm", "é", "\x00\x01"]


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load(PATH)


@pytest.fixture(scope="module")
def library(vocabulary):
    return tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=vocabulary.ranks, special_tokens={})


def test_every_key_has_its_own_slot():
    keys = [str(i).encode() for i in range(5000)]
    found = PerfectHash(keys)
    assert [found.find(k) for k in keys] == list(range(5000))
    assert sorted(found.slots) == list(range(5000))


def test_ids_match_the_library(vocabulary, library):
    dice = random.Random(3)
    near, far = [chr(c) for c in range(0x250)], [chr(c) for c in range(0x250, 0xD800)]
    made = ["".join(dice.choices(near + dice.sample(far, 5) * (i % 2), k=200)) for i in range(300)]
    for text in [t for t in ODD if t] + made:
        assert vocabulary.encode(text.encode()).tolist() == library.encode_ordinary(text)


def test_round_trip(spark, library):
    docs = spark.createDataFrame(list(enumerate(ODD)), "doc_id long, text string").selectExpr("*", "1 AS n_tokens")
    rows = {r["doc_id"]: r for r in round_trip(docs, PATH).collect()}
    for i, text in enumerate(ODD):
        ids = library.encode_ordinary(text or "")
        assert rows[i]["n_tokens"] == len(ids)
        assert rows[i]["ids_sha256"] == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert rows[i]["decoded_sha256"] == hashlib.sha256((text or "").encode()).hexdigest()


def test_encode_then_decode(spark):
    docs = spark.createDataFrame(list(enumerate(ODD)), "doc_id long, text string")
    back = {r["doc_id"]: bytes(r["text_bytes"]) for r in decode(encode(docs, PATH), PATH).collect()}
    assert back == {i: (t or "").encode() for i, t in enumerate(ODD)}
    assert encode(docs.limit(0), PATH).collect() == []
