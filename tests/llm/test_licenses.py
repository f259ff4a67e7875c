import duckdb
from pyspark.sql import functions as F

from rsvpflow.llm.licenses import PHRASES_SQL, scan_licenses

BASE = ["n_words", "n_base", "first_word", "last_word", "base_labels"]
TEXTS = [
    (1, "Code: CC-BY! cc by cc by. All rights reserved"), (2, None), (3, ""), (4, "cc"), (5, "the General Public\nLicense, general public"),
    (6, "x " * 3000 + "Permission is hereby granted, free of charge, to ANY person getting hold of a copy of this software"),
    (7, "rights reserved all cc éby by"), (8, "licensed under the apache public license"),
]


def test_phrases_and_notices(spark):
    docs = spark.createDataFrame(TEXTS, "doc_id long, text string").selectExpr("*", "'x' AS label", "1 AS id", "2 AS words")
    got = {r["doc_id"]: tuple(r[c] for c in [*BASE, "labels"]) for r in scan_licenses(docs).collect()}
    assert got == {
        1: (10, 4, 1, 7, "cc-by,reserved", "cc-by,reserved"), 2: (0, 0, None, None, "", ""), 3: (0, 0, None, None, "", ""),
        4: (1, 0, None, None, "", ""), 5: (6, 1, 1, 1, "gpl", "gpl"), 6: (3018, 0, None, None, "", "mit"),
        7: (6, 0, None, None, "", ""), 8: (6, 0, None, None, "", ""),
    }
    assert scan_licenses(docs.limit(0)).collect() == []


def test_table_matches_sql(spark, small):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM '{small}/documents.parquet'")
    want = {r[0]: tuple(r[1:]) for r in con.execute(PHRASES_SQL).fetchall()}
    got = {r["doc_id"]: tuple(r[c] for c in BASE) for r in scan_licenses(spark.read.parquet(f"{small}/documents.parquet")).collect()}
    assert got == want


def test_texts_are_cut_into_words_once(spark):
    docs = spark.createDataFrame([*TEXTS, (8, "two words"), (None, "cc by")], "doc_id long, text string")
    cut = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counting(text):
        cut.add(1)
        return text

    got = scan_licenses(docs.withColumn("text", counting.asNondeterministic()("text"))).collect()
    assert len(got) == docs.count() == cut.value
    assert sorted(r["n_words"] for r in got if r["doc_id"] == 8) == [2, 6]
    assert [(r["n_words"], r["labels"]) for r in got if r["doc_id"] is None] == [(2, "cc-by")]
