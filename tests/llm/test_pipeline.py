import corpus_pipeline
from rsvpflow.llm.bpe import decode
from rsvpflow.llm.queries import ranks_path


def test_stages_keep_columns_and_drop_rows(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    left = corpus_pipeline.run(spark, small)
    texts = {r["doc_id"]: r["text"].encode() for r in docs.collect()}
    back = {r["doc_id"]: bytes(r["text_bytes"]) for r in decode(left, ranks_path()).collect()}
    assert 0 < len(back) < len(texts)
    assert all(texts[i] == t for i, t in back.items())
    assert len({t.lower() for t in back.values()}) == len(back)


def test_four_fifths_of_common_wording_are_a_near_copy(spark):
    words = [f"w{i}" for i in range(104)]
    near = ["x" if i in (30, 60) else w for i, w in enumerate(words)]
    far = ["y" if i in (20, 40, 60) else w for i, w in enumerate(words)]
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(near)), (3, " ".join(far))], "doc_id long, text string")
    assert {r["doc_id"] for r in corpus_pipeline.distinct_wording(spark, docs, "").collect()} == {1, 3}
