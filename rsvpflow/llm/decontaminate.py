"""Benchmark decontamination: find passages of test items in documents.

A Wu-Manber search over words. Every pattern is a run of words; the searcher
looks at the last two words of a position. A shift table says how far it may
move on without missing a pattern, so most words are never looked at. Where the
shift is zero, the bucket of those two words holds the patterns to compare.

Items are searched for in blocks of bounded size, each broadcast in turn and then
released, so the number of items has no limit. With one block, documents are never
shuffled.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable
from functools import reduce

from pyspark.core.broadcast import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, LongType, StringType, StructField, StructType

from rsvpflow.llm.texts import ROW, keep_texts, map_texts, numbered, utf8
from rsvpflow.session import materialize

#: Words of a window; an item with fewer words is one window.
WINDOW_WORDS = 10

#: Words whose last occurrence in a pattern decides the shift.
BLOCK_WORDS = 2

#: Bytes of item texts that are broadcast at once.
BLOCK_BYTES = 4 << 20

#: Runs of letters and digits; every character beyond ASCII counts as a letter.
WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text: bytes) -> list[bytes]:
    """Words of a UTF-8 text, A to Z lower-cased."""
    return WORD.findall(text.lower())


class Search:
    """Patterns of one length."""

    def __init__(self, length: int):
        self.length, self.block = length, min(BLOCK_WORDS, length)
        self.shift: dict[tuple[bytes, ...], int] = {}
        self.buckets: dict[tuple[bytes, ...], dict[tuple[bytes, ...], set]] = {}

    def add(self, pattern: tuple[bytes, ...], item: object) -> None:
        for end in range(self.block, self.length + 1):
            block = pattern[end - self.block : end]
            self.shift[block] = min(self.shift.get(block, self.length), self.length - end)
        self.buckets.setdefault(pattern[-self.block :], {}).setdefault(pattern, set()).add(item)

    def occurrences(self, text: list[bytes]) -> Iterable[tuple[int, set]]:
        """Start and items of every occurrence."""
        length, block, farthest = self.length, self.block, self.length - self.block + 1
        shift, end, stop = self.shift.get, self.length, len(text)
        while end <= stop:
            last = tuple(text[end - block : end])
            move = shift(last, farthest)
            if move:
                end += move
                continue
            if items := self.buckets[last].get(tuple(text[end - length : end])):
                yield end - length, items
            end += 1


def searches(items: Iterable[tuple[object, bytes]], window: int = WINDOW_WORDS) -> list[Search]:
    """One search per pattern length over all windows of the items."""
    found: dict[int, Search] = {}
    for item, text in items:
        own = words(text)
        length = min(window, len(own))
        for at in range(len(own) - length + 1 if own else 0):
            found.setdefault(length, Search(length)).add(tuple(own[at : at + length]), item)
    return list(found.values())


def _blocks(benchmark: DataFrame, item_col: str, text_col: str, block_bytes: int) -> list[DataFrame]:
    """The items in parts of about ``block_bytes``."""
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), utf8(F.col(text_col)).alias("body"))
    total = items.agg(F.sum(F.length("body"))).first()[0] or 0
    parts = 1 + total // block_bytes
    return [items.where(F.pmod(F.xxhash64("item", "body"), F.lit(parts)) == part) for part in range(parts)]


def _tables(docs: DataFrame, items: DataFrame, window: int) -> Broadcast[list[Search]]:
    """The search tables of one block of items, sent to the tasks."""
    return docs.sparkSession.sparkContext.broadcast(searches([(r["item"], bytes(r["body"])) for r in items.collect()], window))


def find_items(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    item_col: str = "item_id", item_text_col: str = "text", window: int = WINDOW_WORDS, block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Where windows of the items occur in each document.

    One row per row of ``docs``: its id, ``n_words`` and ``spans`` (start, end and
    items of each occurrence, in words). A null or empty text has no words, an item
    without words no window. With several blocks of items, each is searched for and
    its tables released before the next is read.
    """
    spans = ArrayType(StructType([StructField("start", IntegerType()), StructField("end", IntegerType()),
                                  StructField("items", ArrayType(StringType()))]))
    fields = [StructField("n_words", LongType()), StructField("spans", spans)]

    def found(rows: DataFrame, key: str, text: str, tables: Broadcast[list[Search]]) -> DataFrame:
        def search(texts: list[bytes]) -> list[tuple]:
            result = []
            for own in map(words, texts):
                result.append((len(own), [
                    {"start": at, "end": at + s.length, "items": [i for i in hit if i is not None]}
                    for s in tables.value for at, hit in s.occurrences(own)]))
            return result

        return map_texts(rows, key, text, search, fields)

    blocks = _blocks(benchmark, item_col, item_text_col, block_bytes)
    if len(blocks) == 1:
        return found(docs, id_col, text_col, _tables(docs, blocks[0], window))
    rows = numbered(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), "decontamination")
    rows = rows.select(F.struct("id", ROW).alias("key"), "text")
    parts = []
    for items in blocks:
        tables = _tables(docs, items, window)
        parts.append(materialize(found(rows, "key", "text", tables), "decontamination"))
        tables.unpersist()
    whole = reduce(DataFrame.union, parts).groupBy("key", "n_words").agg(F.flatten(F.collect_list("spans")).alias("spans"))
    return whole.select(F.col("key.id").alias(id_col), "n_words", "spans")


@F.pandas_udf(StructType([StructField("n_hit", LongType()), StructField("n_items", LongType()),
                          StructField("items_sha256", StringType()), StructField("contaminated", BooleanType())]))
def _summary(spans):
    import pandas as pd

    rows = []
    for found in spans:
        hit, items = set(), set()
        for span in found:
            hit.update(range(span["start"], span["end"]))
            items.update(span["items"])
        digest = hashlib.sha256(",".join(sorted(items)).encode()).hexdigest()
        rows.append((len(hit), len(items), digest, bool(hit)))
    return pd.DataFrame(rows, columns=["n_hit", "n_items", "items_sha256", "contaminated"])


def contamination(docs: DataFrame, benchmark: DataFrame, **columns) -> DataFrame:
    """How much of each document stands in test items.

    One row per row of ``docs``: its id, ``n_words``, ``n_hit`` (words inside any
    occurrence), ``n_items``, ``items_sha256`` (their ids, sorted as text and
    joined by commas) and ``contaminated``. Items without an id count as hits but
    not as items. Takes the column names of ``find_items``.
    """
    found = find_items(docs, benchmark, **columns)
    return found.withColumn("s", _summary("spans")).select(found.columns[0], "n_words", "s.*")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id",
                      item_text_col: str = "text", window: int = WINDOW_WORDS, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The rows of ``docs`` in which no window of a test item occurs, with their own columns.

    Each text is judged where it is read, so no rows are moved or joined.
    """
    blocks = _blocks(benchmark, item_col, item_text_col, block_bytes)
    for number, items in enumerate(blocks, 1):
        tables = _tables(docs, items, window)

        def clean(texts: list[bytes], tables: Broadcast[list[Search]] = tables) -> list[bool]:
            return [not any(True for s in tables.value for _ in s.occurrences(own)) for own in map(words, texts)]

        docs = keep_texts(docs, text_col, clean)
        if number < len(blocks):
            docs = materialize(docs, "decontamination")
            tables.unpersist()
    return docs
