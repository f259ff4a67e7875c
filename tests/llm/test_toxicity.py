import itertools
import random
import tracemalloc

import numpy as np

from rsvpflow.llm.toxicity import Field, drop_toxic, fit, score_documents, tag_documents, token_tags


def test_marginals_match_enumeration():
    model = Field(moves=np.log(np.array([[0.9, 0.2], [0.3, 1.4]])))
    dice = np.random.default_rng(1)
    emissions = [dice.normal(size=n) for n in (6, 1, 0, 4, 6)]
    for scores, got in zip(emissions, model.marginals(emissions), strict=True):
        total, toxic = 0.0, np.zeros(len(scores))
        for tags in itertools.product((0, 1), repeat=len(scores)):
            weight = np.exp(sum(s * t for s, t in zip(scores, tags, strict=True)) + sum(model.moves[a, b] for a, b in zip(tags, tags[1:], strict=False)))
            total += weight
            toxic += weight * np.array(tags)
        assert np.allclose(got, toxic / total)


def made_tables(spark, n=1500):
    """Invented words; texts with a word that begins with ``grumb`` are labelled toxic."""
    dice = random.Random(2)
    words = ["".join(dice.choices("aeioulnrst", k=6)) for _ in range(300)]
    docs, labels = [], []
    for i in range(n):
        text = dice.choices(words, k=dice.choice([5, 40, 200]))
        if bad := i % 8 == 0:
            text[dice.randrange(len(text))] = "Grumb" + "".join(dice.choices("aeiou", k=3))
        docs.append((i, " ".join(text), 1.0))
        labels.append((i, int(bad)))
    docs += [(9000, None, 1.0), (9001, "", 1.0), (9002, "x" * 100_000, None)]
    return spark.createDataFrame(docs, "doc_id long, text string, score double"), spark.createDataFrame(labels, "doc_id long, toxic int")


def test_held_out_accuracy(spark):
    docs, labels = made_tables(spark)
    truth = {r["doc_id"]: r["toxic"] for r in labels.collect()}
    rows = {r["doc_id"]: r for r in score_documents(docs, labels).collect()}
    assert len(rows) == docs.count() and all(0 <= r["score"] <= 1 for r in rows.values())
    held = [i for i, r in rows.items() if r["held_out"] and i in truth]
    assert len(held) > 200
    assert np.mean([rows[i]["predicted"] == truth[i] for i in held]) > 0.97
    assert not any(rows[i]["predicted"] or rows[i]["spans"] for i in (9000, 9001, 9002))
    kept = drop_toxic(docs, labels)
    assert kept.columns == docs.columns
    assert kept.count() == sum(not r["predicted"] for r in rows.values())


def test_spans_are_the_offending_words(spark):
    docs, labels = made_tables(spark, 600)
    truth = {r["doc_id"]: r["toxic"] for r in labels.collect()}
    texts = [r for r in docs.collect() if r["text"] and r["doc_id"] in truth]
    model = fit([r["text"].encode() for r in texts], [truth[r["doc_id"]] == 1 for r in texts])
    [row] = tag_documents(spark.createDataFrame([(1, "é one, Grumbaoe two")], "doc_id long, text string"), model).collect()
    assert [(s["start"], s["end"]) for s in row["spans"]] == [(8, 16)]


def test_without_labels(spark):
    docs, labels = made_tables(spark, 20)
    assert {r["predicted"] for r in score_documents(docs, labels.limit(0)).collect()} == {0}
    assert score_documents(docs.limit(0), labels).collect() == []


def test_a_word_of_copied_documents_does_not_mark_them_toxic():
    """Made-up texts: copies share a rare word, and only the insult stands in texts of their own."""
    copied = b"a notice that was copied many times with the word zzyzx in it".split()
    texts = [[*copied, b"%d" % i] for i in range(40)] + [[b"text%d" % i, b"you", b"idiot", b"number%d" % i] for i in range(40)]
    texts += [[b"plain%d" % i, b"you", b"reader", b"line%d" % i] for i in range(80)]
    tags = token_tags(texts, [True] * 80 + [False] * 80)
    assert not any(tag.any() for tag in tags[:40])
    assert all(tag[2] for tag in tags[40:80])


def test_learns_from_long_texts(spark):
    """Made-up texts of more than the sample takes of each; half of them repeat an invented insult here and there."""
    dice = random.Random(8)
    words = ["".join(dice.choices("aeioulnrst", k=6)) for _ in range(300)]
    docs = [(i, " ".join("grumbaoe" if i % 2 and dice.random() < 0.02 else dice.choice(words) for _ in range(3300))) for i in range(160)]
    labels = spark.createDataFrame([(i, i % 2) for i, _ in docs], "doc_id long, toxic int")
    found = score_documents(spark.createDataFrame(docs, "doc_id long, text string"), labels).collect()
    assert all(r["predicted"] == r["doc_id"] % 2 for r in found)


def test_one_very_long_text_among_short_ones():
    model = Field(moves=np.log(np.array([[0.9, 0.2], [0.3, 1.4]])))
    emissions = [np.zeros(5)] * 300 + [np.zeros(2_000_000)]
    found = model.marginals(emissions)
    assert [len(own) for own in found] == [5] * 300 + [2_000_000]
    assert np.allclose(found[0], model.marginals(emissions[:1])[0])


def test_fitting_holds_few_bytes_a_word():
    # Made-up texts: every tenth has a word that marks it as toxic.
    texts = [b" ".join(b"word%d" % (i * k % 997) for k in range(100)) + (b" vile" if i % 10 == 0 else b"") for i in range(1000)]
    toxic = [i % 10 == 0 for i in range(1000)]
    tracemalloc.start()
    try:
        model = fit(texts, toxic, rounds=1)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert model.weights and peak < 40 * 100 * 1000
