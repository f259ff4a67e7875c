from rsvpflow.llm.warc import archive_round_trip, digest, read_archives, write_archives
from rsvpflow.session import run_dir

SCHEMA = "page_id long, url string, html string, file string"

#: Made up: payloads that imitate the start and end of a record.
FAKE = "x\r\n\r\nWARC/1.0\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\nWARC/1.0\r\n"
PAGES = [(1, "http://a.b/", "<p>é</p>", "x"), (2, None, "<p>é</p>", "x"), (3, "u\r\nX: 1", None, "x"), (4, "", "", "x"), (5, "u", FAKE, "x"),
         (6, "u", FAKE + "WARC/1.0\r\nContent-Length: 99999\r\n\r\n", None), (7, "u", "\r\n\r\n" * 3, "x"), (8, "u", FAKE, "x")]


def expected(rows):
    first = {}
    for i, _, html, _ in rows:
        first.setdefault(html or "", i)
    return {i: (len((h or "").encode()), digest((h or "").encode()), "response" if first[h or ""] == i else "revisit",
                None if first[h or ""] == i else first[h or ""]) for i, _, h, _ in rows}


def results(df):
    return {r["page_id"]: (r["payload_bytes"], r["payload_digest"], r["record_type"], r["refers_to"]) for r in df.collect()}


def test_round_trip(spark):
    rows = PAGES + [(100 + i, "u", f"page {i % 150} " * 20, "x") for i in range(300)]
    assert results(archive_round_trip(spark.createDataFrame(rows, SCHEMA))) == expected(rows)


def test_archives_split_into_blocks(spark):
    rows = PAGES + [(100 + i, "u", f"page {i} " * 40 + FAKE, "x") for i in range(200)]
    path = run_dir(spark, "test-archives")
    write_archives(spark.createDataFrame(rows, SCHEMA).coalesce(1), path, compression="none")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        got = {r["fields"]["warc-record-id"]: bytes(r["payload"]).decode() for r in read_archives(spark, path).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    kinds = {i: k[2] for i, k in expected(rows).items()}
    assert got == {f"<urn:page:{i}>": (h or "") * (kinds[i] == "response") for i, _, h, _ in rows}


def test_empty_table(spark):
    assert archive_round_trip(spark.createDataFrame([], SCHEMA)).collect() == []


def test_every_row_makes_one_record(spark):
    rows = [(1, "u", "old", "x"), (1, "u", "a longer, newer page", "x"), (None, "u", "old", "x"), (None, "u", "alone", "x"), (None, "u", "alone", "x"), (2, "u", "last", "x")]
    got = archive_round_trip(spark.createDataFrame(rows, SCHEMA).coalesce(1)).collect()
    want = [(i, len(h), digest(h.encode()), "revisit" if (i, h) == (None, "old") else "response", 1 if (i, h) == (None, "old") else None) for i, _, h, _ in rows]
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))
