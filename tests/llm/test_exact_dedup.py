import hashlib

import duckdb

from rsvpflow.llm.exact_dedup import CHUNK_BYTES, EXACT_DEDUP_SQL, Fingerprint, drop_copies, exact_dedup

SCHEMA = "doc_id long, text string, fingerprint string"


def groups(df):
    return {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"], r["text_sha256"]) for r in df.collect()}


def expected(rows):
    lowered = {i: "".join(c.lower() if c.isascii() else c for c in t or "") for i, t, _ in rows}
    out = {}
    for i, text in lowered.items():
        same = [j for j, other in lowered.items() if other == text]
        out[i] = (max(same), len(same), max(same) == i, hashlib.sha256(text.encode()).hexdigest())
    return out


def odd_rows():
    long = "Ab c" * (CHUNK_BYTES // 3)
    return [(1, "Same Text", "x"), (2, "same text", None), (3, None, "x"), (4, "", "x"), (5, "É", "x"), (6, "é", "x"),
            (7, long, "x"), (8, long.upper(), "x"), (9, long + "d", "x"), (10, " same text", "x")]


def test_matches_brute_force(spark):
    rows = odd_rows()
    assert groups(exact_dedup(spark.createDataFrame(rows, SCHEMA))) == expected(rows)


def test_equal_fingerprints_of_different_texts_are_told_apart(spark):
    rows = [(i, f"text {i % 7}", None) for i in range(60)]
    assert groups(exact_dedup(spark.createDataFrame(rows, SCHEMA), prime=3)) == expected(rows)


def test_empty_table(spark):
    assert exact_dedup(spark.createDataFrame([], SCHEMA)).collect() == []


def test_drop_copies_keeps_the_columns(spark):
    kept = drop_copies(spark.createDataFrame([*odd_rows(), (None, "alone", "x")], SCHEMA))
    assert kept.columns == ["doc_id", "text", "fingerprint"]
    assert {r["doc_id"] for r in kept.collect()} == {2, 4, 5, 6, 8, 9, 10, None}


def test_chunk_values_join(spark):
    small, whole = Fingerprint(chunk=8), Fingerprint(chunk=64)
    text = bytes(range(60))
    assert small.of(text) == whole.of(text)


def test_table_matches_sql(spark, small):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM '{small}/documents.parquet'")
    want = {r[0]: tuple(r[1:]) for r in con.execute(EXACT_DEDUP_SQL).fetchall()}
    assert groups(exact_dedup(spark.read.parquet(f"{small}/documents.parquet"))) == want
