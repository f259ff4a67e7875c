"""WARC archives: writing pages with revisit records, and reading archives in parallel.

Writing. Pages with equal payloads share a digest. The one with the least id
becomes a response record, the others revisit it and carry no payload. Archives
are written by Spark's text writer, whose line separator is the blank line that
ends a WARC record, so they may lie in any store that Spark can write to.

Reading. An archive is cut at every occurrence of the version line that begins a
record. That line may stand inside a payload too, so a piece is only a candidate.
Tasks emit, for each candidate, its offset and that of its successor, which
follows from its content length. Pointer jumping from the start of each file then
keeps what the chain of records reaches. Pieces between two true records are part
of the first one's payload.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rsvpflow.llm.texts import utf8
from rsvpflow.session import materialize, run_dir

#: Begins every record.
VERSION = "WARC/1.0\r\n"

#: Ends every record.
BLANK = "\r\n\r\n"


def digest(payload: bytes) -> str:
    """Upper-case base32 SHA-1."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _digest(payload: F.Column) -> F.Column:
    """``digest`` as a column: five hexadecimal digits make four of base32."""
    parts = (F.lpad(F.conv(F.substring(F.sha1(payload), at, 5), 16, 32), 4, "0") for at in range(1, 41, 5))
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def plan_records(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", least_bytes: int = 0) -> DataFrame:
    """``id``, ``url``, ``html``, ``payload_digest``, ``payload_bytes`` and, for revisits, ``refers_to`` of every page.

    One row per row of ``pages``, whose ids may repeat or be null. Payloads under
    ``least_bytes`` are always written out.
    """
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url"), utf8(F.col(html_col)).alias("html"))
    rows = rows.withColumn("payload_digest", _digest(F.col("html"))).withColumn("payload_bytes", F.length("html").cast("long"))
    first = rows.where(F.col("payload_bytes") >= least_bytes).groupBy("payload_digest").agg(
        F.min("id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    later = (F.col("payload_bytes") >= least_bytes) & (F.col("id").isNull() | (F.col("first") < F.col("id")))
    return rows.join(first, "payload_digest", "left").withColumn("refers_to", F.when(later, F.col("first"))).drop("first")


def _line(name: str, value) -> F.Column:
    return F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                   least_bytes: int = 0, compression: str = "gzip") -> None:
    """Write one record per page to archives in the folder ``path``, which must not exist.

    A null payload counts as empty, a null URL is left out. Line breaks in a URL
    are written as blanks, since they would end its header line. Every row makes one
    record; one without an id gets a random record id.
    """
    uri = lambda page: F.concat(F.lit("<urn:page:"), page.cast("string"), F.lit(">"))
    rows = plan_records(pages, id_col, url_col, html_col, least_bytes)
    record = F.coalesce(uri(F.col("id")), F.concat(F.lit("<urn:uuid:"), F.uuid(), F.lit(">")))
    revisit = F.col("refers_to").isNotNull()
    body = F.when(revisit, F.lit("")).otherwise(F.col("html").cast("string"))
    header = F.concat(
        F.lit(VERSION), _line("WARC-Type", F.when(revisit, "revisit").otherwise("response")), _line("WARC-Record-ID", record),
        F.coalesce(_line("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]", " ")), F.lit("")),
        F.coalesce(_line("WARC-Refers-To", uri(F.col("refers_to"))), F.lit("")),
        _line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("payload_digest"))),
        _line("WARC-Payload-Length", F.col("payload_bytes").cast("string")),
        _line("Content-Length", F.when(revisit, F.lit("0")).otherwise(F.col("payload_bytes").cast("string"))), F.lit("\r\n"))
    rows.select(F.concat(header, body).alias("value")).write.option("lineSep", BLANK).option("compression", compression).text(path)


def headers(piece: bytes) -> tuple[dict[str, str], int] | None:
    """Header fields, names in lower case, and where the content begins; None if this can't be a record."""
    end = piece.find(BLANK.encode())
    if end < 0:
        return None
    lines = [line.partition(":") for line in piece[:end].decode("utf-8", "replace").split("\r\n")]
    found = {name.strip().lower(): value.strip() for name, colon, value in lines if colon}
    return (found, end + len(BLANK)) if found.get("content-length", "").isdecimal() else None


def _pieces(spark: SparkSession, path: str) -> DataFrame:
    """What stands between version lines: file, offset in the file and bytes.

    Spark may read a file in several blocks. Offsets count from the start of the
    block at first, and are then moved by the length of all blocks before it.
    """
    lines = spark.read.option("lineSep", VERSION).text(path)
    raw = lines.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
                       F.col("value").cast("binary").alias("piece"))

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, where = 0, None
        for batch in batches:
            files, blocks, pieces = (c.to_pylist() for c in batch.columns)
            offsets, nexts = [], []
            for file, block, piece in zip(files, blocks, pieces, strict=True):
                if (file, block) != where:
                    at, where = 0, (file, block)
                offsets.append(at)
                head = headers(piece)
                nexts.append(head and len(VERSION) + head[1] + int(head[0]["content-length"]) + len(BLANK))
                at += len(piece) + len(VERSION)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(offsets, pa.int64()), pa.array(nexts, pa.int64())], ["file", "block", "piece", "at", "size"])

    cut = materialize(raw.mapInArrow(placed, "file string, block long, piece binary, at long, size long"), "warc")
    lengths = cut.groupBy("file", "block").agg(F.max(F.col("at") + F.length("piece") + len(VERSION)).alias("length"))
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    base = lengths.select(F.col("file"), F.col("block"), F.coalesce(F.sum("length").over(earlier), F.lit(0)).alias("base"))
    # A version line follows each piece but begins the next record, so offsets of records lie before it.
    moved = cut.join(F.broadcast(base), ["file", "block"])
    return moved.select("file", (F.col("base") + F.col("at") - len(VERSION)).alias("offset"), "size", "piece")


def reachable(candidates: DataFrame) -> DataFrame:
    """``file`` and ``offset`` of the candidates that the chain from each file's start passes.

    ``candidates`` has ``file``, ``offset`` and ``next``. Each round doubles the
    distance that a pointer spans, so the rounds grow with the logarithm of the
    records in a file.
    """
    jumps = candidates.select("file", "offset", "next").where("next IS NOT NULL")
    reached = candidates.where("offset = 0").select("file", "offset")
    while True:
        ahead = reached.join(jumps, ["file", "offset"]).select("file", F.col("next").alias("offset"))
        reached = materialize(reached.union(ahead).distinct(), "warc")
        further = jumps.select("file", F.col("offset").alias("next"), F.col("next").alias("then"))
        jumps = materialize(jumps.join(further, ["file", "next"]).select("file", "offset", F.col("then").alias("next")), "warc")
        if jumps.isEmpty():
            return reached.join(candidates.select("file", "offset"), ["file", "offset"], "left_semi")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the archives in ``path``: ``file``, ``offset``, header fields as a map, and ``payload``.

    Version lines inside payloads do not split records. What follows a broken
    record in its file is not reached and left out.
    """
    pieces = _pieces(spark, path).where("offset >= 0")
    candidates = pieces.select("file", "offset", (F.col("offset") + F.col("size")).alias("next"))
    # Hardly any candidate is false, so these tables stay small and payloads need no shuffle.
    false = materialize(candidates.join(reachable(candidates), ["file", "offset"], "left_anti").select("file", "offset"), "warc")
    true = pieces.join(false, ["file", "offset"], "left_anti")
    inside = pieces.join(false, ["file", "offset"], "left_semi").select("file", F.col("offset").alias("at"), F.col("piece").alias("more"))
    spans = true.where(F.length("piece") + len(VERSION) < F.col("size")).select("file", "offset", "size")
    tails = materialize(inside.join(spans, "file").where("at > offset AND at < offset + size").groupBy("file", "offset").agg(
        F.array_sort(F.collect_list(F.struct("at", "more"))).alias("tail")), "warc")
    whole = true.join(tails, ["file", "offset"], "left").select("file", "offset", "piece", "tail")

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.map_(pa.string(), pa.string())
        for batch in batches:
            fields, payloads = [], []
            for piece, tail in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True):
                joined = VERSION.encode().join([piece, *(t["more"] for t in tail or [])])
                found, begin = headers(piece)
                fields.append(list(found.items()))
                payloads.append(joined[begin : begin + int(found["content-length"])])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(fields, kind), pa.array(payloads, pa.binary())], ["file", "offset", "fields", "payload"])

    return whole.mapInArrow(parsed, "file string, offset long, fields map<string,string>, payload binary")


def archive_round_trip(pages: DataFrame) -> DataFrame:
    """Write all pages to archives, read those and report every record.

    ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type`` (response
    or revisit) and ``refers_to``. Sizes and digests of responses are taken from
    the payload read back, those of revisits from their headers.
    """
    path = run_dir(pages.sparkSession, "archives")
    write_archives(pages, path)
    records = read_archives(pages.sparkSession, path)
    page = lambda name: F.when(F.col("fields")[name].startswith("<urn:page:"), F.regexp_extract(
        F.col("fields")[name], r"<urn:page:(.*)>", 1)).cast(pages.schema["page_id"].dataType)

    sha1 = F.pandas_udf(lambda payloads: payloads.map(digest), "string")
    kind = F.col("fields")["warc-type"]
    response = kind == "response"
    return records.select(
        page("warc-record-id").alias("page_id"),
        F.when(response, F.length("payload").cast("long")).otherwise(F.col("fields")["warc-payload-length"].cast("long")).alias("payload_bytes"),
        F.when(response, sha1("payload")).otherwise(F.substring_index(F.col("fields")["warc-payload-digest"], ":", -1)).alias("payload_digest"),
        kind.alias("record_type"), F.when(~response, page("warc-refers-to")).alias("refers_to"))
