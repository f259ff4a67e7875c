"""Near-duplicate documents by one-permutation MinHash.

A document is the set of its runs of five words. Documents whose sets overlap
enough are linked, and linked documents form groups.

1. One hash per shingle deals the set into bins, each keeping its least value.
   An empty bin borrows from a bin that a hash of its number and of the attempt
   picks, so that two documents borrow alike (optimal densification). After 64
   attempts it borrows from the filled bin that a hash of both ranks first.
2. Bands of bins are bucket keys. Each bin agrees with the probability of the
   overlap, for small sets too, as their empty bins borrow independently.
3. In a bucket, documents are compared with its first one only: a star, not all
   pairs. Buckets that still hold several groups get a second round of stars.
4. Documents of buckets that hold several groups even then are joined exactly:
   linked sets share one of their rarest shingles, so those are the join key.
5. Each candidate pair is confirmed on the full sets.

Documents with equal sets are one class from the start, so copies cost nothing.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StringType, StructField, StructType

from rsvpflow.llm.texts import ROW, map_texts, numbered
from rsvpflow.operators.components import connected_components
from rsvpflow.session import materialize

#: Words of a shingle.
SHINGLE_WORDS = 5

#: Least share of common shingles, in percent of the union, that links two documents.
PERCENT = 85

#: Bands and bins of a band. Sets with 85 % in common miss all bands in about 3 of a million cases.
BANDS, ROWS = 40, 8

#: Slots in which shingles are counted to tell rare ones. Fewer slots cost time, never links.
SLOTS = 1 << 20

#: 64-bit words of the parity bitmap that bounds how much two sets have in common.
PARITY_WORDS = 16

#: Sets whose rarest shingles are worked out at a time.
SETS_AT_ONCE = 256

_MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
_WORD_STEP = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """A one-to-one scramble of 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * _MIX[0]
    x = (x ^ (x >> np.uint64(27))) * _MIX[1]
    return x ^ (x >> np.uint64(31))


class _WordHashes(dict):
    """64-bit hashes of the words met so far, a bounded number of them."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= 300_000:
            self.clear()
        value = xxhash.xxh3_64_intdigest(word)
        if len(word) <= 40:
            self[word] = value
        return value


def shingles(text: bytes, hashes: dict[bytes, int]) -> np.ndarray:
    """Sorted distinct hashes of the text's runs of five words, or of all its words if they are fewer."""
    words = text.lower().split()
    if not words:
        return np.empty(0, dtype=np.uint64)
    values = np.fromiter(map(hashes.__getitem__, words), dtype=np.uint64, count=len(words))
    size = min(SHINGLE_WORDS, len(values))
    runs = np.full(len(values) - size + 1, size, dtype=np.uint64)
    for k in range(size):
        runs = mixed(runs * _WORD_STEP + values[k : len(values) - size + 1 + k])
    return np.unique(runs)


def _borrowed(bins: int) -> np.ndarray:
    """For every bin, the bins to borrow from, in the order in which they are tried."""
    tries = np.arange(bins * 64, dtype=np.uint64).reshape(bins, 64)
    return (mixed(tries + np.uint64(1)) % np.uint64(bins)).astype(np.int64)


class Index:
    """Bucket keys of shingle sets."""

    def __init__(self, bands: int = BANDS, rows: int = ROWS):
        self.bands, self.rows = bands, rows
        self.donors = _borrowed(bands * rows)

    def signature(self, values: np.ndarray) -> np.ndarray:
        bins = self.bands * self.rows
        scrambled = mixed(values)
        where = (scrambled >> np.uint64(32)) * np.uint64(bins) >> np.uint64(32)
        least = np.full(bins, np.iinfo(np.uint64).max, dtype=np.uint64)
        np.minimum.at(least, where.astype(np.int64), scrambled)
        filled = np.zeros(bins, dtype=bool)
        filled[where.astype(np.int64)] = True
        if filled.all():
            return least
        usable = filled[self.donors]
        donor = self.donors[np.arange(bins), usable.argmax(axis=1)]
        if len(unlucky := np.flatnonzero(~usable.any(axis=1))):
            rest = np.flatnonzero(filled)
            drawn = mixed(unlucky.astype(np.uint64)[:, None] * _WORD_STEP + rest.astype(np.uint64))
            donor[unlucky] = rest[drawn.argmin(axis=1)]
        return np.where(filled, least, least[donor])

    def keys(self, values: np.ndarray) -> list[int]:
        """One bucket per band; none for an empty set."""
        if not len(values):
            return []
        bands = self.signature(values).reshape(self.bands, self.rows)
        key = np.arange(1, self.bands + 1, dtype=np.uint64)
        for row in range(self.rows):
            key = mixed(key * _WORD_STEP + bands[:, row])
        return key.astype(np.int64).tolist()


def _features(docs: DataFrame, id_col: str, text_col: str, index: Index) -> DataFrame:
    hashes = _WordHashes()

    def of(texts: list[bytes]) -> list[tuple]:
        rows = []
        for text in texts:
            values = shingles(text, hashes)
            rows.append((len(values), xxhash.xxh3_128_hexdigest(values.tobytes()), index.keys(values)))
        return rows

    fields = [StructField("n_shingles", LongType()), StructField("class", StringType()),
              StructField("buckets", ArrayType(LongType()))]
    return map_texts(docs, id_col, text_col, of, fields)


def _sets(docs: DataFrame, wanted: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``rep`` and its full set for the ids in ``wanted``; sets are rebuilt from the texts, as few documents need theirs."""
    hashes = _WordHashes()
    chosen = docs.select(id_col, text_col).join(wanted, F.col(id_col) == F.col("rep"), "left_semi")
    packed = map_texts(chosen, id_col, text_col, lambda texts: [(shingles(t, hashes).tobytes(),) for t in texts],
                       [StructField("shingles", BinaryType())])
    return packed.withColumnRenamed(id_col, "rep")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets overlap enough."""

    @F.pandas_udf("boolean")
    def linked(left, right):
        import pandas as pd

        out = []
        for x, y in zip(left, right, strict=True):
            x, y = np.frombuffer(x, dtype=np.uint64), np.frombuffer(y, dtype=np.uint64)
            common = len(np.intersect1d(x, y, assume_unique=True))
            out.append(100 * common >= percent * (len(x) + len(y) - common))
        return pd.Series(out, dtype=bool)

    # Only sets that occur in a pair are moved; written out, the pairs have a known size and small ones are broadcast.
    pairs = materialize(pairs, "near-dedup")
    side = lambda c: sets.join(pairs.select(F.col(c).alias("rep")).distinct(), "rep", "left_semi").select(F.col("rep").alias(c), F.col("shingles").alias(f"s{c}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").where(linked("sa", "sb")).select("a", "b")


def _near_in_size(percent: int):
    return (F.least("na", "nb") * 100 >= F.greatest("na", "nb") * percent)


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = PERCENT, index: Index | None = None
) -> DataFrame:
    """Groups of documents linked by common shingles.

    One row per row of ``docs``: its id, ``n_shingles``, ``component_id`` (the
    least id of the group) and ``kept`` (it is that row). Null, empty and blank
    texts have no shingles and form no group; each is its own component. Rows
    without an id belong to the group of their text but never lead one. Repeated
    rows with one id share ``kept``.
    """
    index = index or Index()
    features = materialize(_features(docs, id_col, text_col, index), "near-dedup")
    known = features.where("n_shingles > 0")
    classes = known.where(F.col(id_col).isNotNull()).groupBy("class").agg(F.min(id_col).alias("rep"))
    leaders = known.join(classes, (F.col(id_col) == F.col("rep")) & (known["class"] == classes["class"]), "left_semi")
    entries = leaders.select(F.explode("buckets").alias("bucket"), F.col(id_col).alias("rep"), F.col("n_shingles").alias("n"))
    heads = entries.groupBy("bucket").agg(F.min("rep").alias("head"), F.min_by("n", "rep").alias("head_n"), F.count(F.lit(1)).alias("size")).where("size > 1")
    entry, head = F.struct("rep", "n").alias("e"), F.struct(F.col("head").alias("rep"), F.col("head_n").alias("n")).alias("head")
    shared = materialize(entries.join(heads, "bucket").select("bucket", entry, head), "near-dedup")
    sets = materialize(_sets(docs, shared.select("e.rep").distinct(), id_col, text_col), "near-dedup")

    first = shared.where("e.rep <> head.rep").select(
        F.col("head.rep").alias("a"), F.col("e.rep").alias("b"), F.col("head.n").alias("na"), F.col("e.n").alias("nb"))
    first = first.where(_near_in_size(percent)).select("a", "b").distinct()
    links = materialize(_confirmed(first, sets, percent), "near-dedup")
    groups = connected_components(links)

    more = materialize(_confirmed(_left_over(shared, groups, percent), sets, percent), "near-dedup")
    if not more.isEmpty():
        links = links.union(more)
        groups = connected_components(links)
    rest = materialize(_confirmed(_across_groups(shared, groups, sets, percent), sets, percent), "near-dedup")
    if not rest.isEmpty():
        groups = connected_components(links.union(rest))
    found = classes.join(groups, classes["rep"] == groups["node"], "left").select(
        "class", F.coalesce("component", "rep").alias("component"))
    out = features.select(id_col, "n_shingles", "class").join(found, "class", "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col(id_col))
    return out.select(id_col, "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col(id_col)).alias("kept"))


def _grouped(shared: DataFrame, groups: DataFrame) -> DataFrame:
    """The entries of all buckets, each with its group ``g``."""
    return shared.join(groups, F.col("e.rep") == F.col("node"), "left").select(
        "bucket", F.struct(F.col("e.rep").alias("rep"), F.col("e.n").alias("n"), F.coalesce("component", "e.rep").alias("g")).alias("e"))


def _mixed(entries: DataFrame, key: str) -> DataFrame:
    """The entries whose ``key`` is shared by several groups, with the largest of those as ``main``."""
    sizes = entries.groupBy(key, "e.g").agg(F.count(F.lit(1)).alias("members"))
    largest = sizes.groupBy(key).agg(F.max(F.struct("members", "g")).alias("top"), F.count(F.lit(1)).alias("groups"))
    return entries.join(largest.where("groups > 1").select(key, F.col("top.g").alias("main")), key)


def _left_over(shared: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Second stars for buckets that still hold several groups.

    What stands outside the bucket's largest group meets three members of that
    group and one from outside, drawn by a hash that differs from bucket to
    bucket. This joins most groups that belong together at little cost, and
    leaves few pairs to the exact join.
    """
    entries = materialize(_mixed(_grouped(shared, groups), "bucket"), "near-dedup")
    inside = F.col("e.g") == F.col("main")
    draw = lambda seed, chosen: F.min(F.when(chosen, F.struct(F.xxhash64(F.lit(seed), "bucket", "e.rep"), "e")))["e"]
    drawn = entries.groupBy("bucket").agg(F.array(*(draw(i, inside) for i in range(3)), draw(3, ~inside)).alias("drawn"))
    pairs = entries.where(~inside).join(drawn, "bucket").select("e", F.explode("drawn").alias("d")).where("e.g <> d.g")
    pairs = pairs.select(F.least("e.rep", "d.rep").alias("a"), F.greatest("e.rep", "d.rep").alias("b"), F.col("e.n").alias("na"), F.col("d.n").alias("nb"))
    return pairs.where(_near_in_size(percent)).select("a", "b").distinct()


def _slot(values: np.ndarray) -> np.ndarray:
    return (values % np.uint64(SLOTS)).astype(np.int64)


def _slot_counts(sets: DataFrame) -> np.ndarray:
    """How many shingles of all sets fall into each slot: at least as many as there are sets with the shingle."""

    def count(batches):
        total = np.zeros(SLOTS, dtype=np.int64)
        for batch in batches:
            for packed in batch.column(0):
                np.add.at(total, _slot(np.frombuffer(packed.as_py(), dtype=np.uint64)), 1)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["slot", "n"])

    found = sets.select("shingles").mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).where("n > 1").toArrow()
    counts = np.ones(SLOTS, dtype=np.int64)
    counts[found.column(0).to_numpy()] = found.column(1).to_numpy()
    return counts


def rarest(values: np.ndarray, counts: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Shingles, of which a linked set has at least one, and how many of the set's follow from there on.

    All sets rank their shingles alike, rare ones first. A linked set has
    ``percent`` of this one's, so their first common one has that many from there
    on. Shingles that no other set has are left out.
    """
    own = counts[_slot(values)]
    order = np.lexsort((values, own))[: len(values) * (100 - percent) // 100 + 1]
    at = np.flatnonzero(own[order] > 1)
    return values[order[at]].view(np.int64), len(values) - at


def parity(values: np.ndarray) -> list[int]:
    """A bitmap of which shingles flip one bit each: two sets differ in at least as many shingles as their bitmaps in bits."""
    odd = np.bincount((mixed(values) % np.uint64(64 * PARITY_WORDS)).astype(np.int64), minlength=64 * PARITY_WORDS) % 2
    return np.packbits(odd.astype(np.uint8)).view(np.int64).tolist()


def _across_groups(shared: DataFrame, groups: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Every pair of different groups that may be linked, among the documents of buckets that hold several groups.

    Both share a shingle that is among the rarest of each. Pairs are left out only
    if sizes, ranks or bitmaps prove that they have too little in common.
    """
    mixed_up = _mixed(_grouped(shared, groups), "bucket").select("e.rep", "e.g").distinct()
    own = materialize(sets.join(mixed_up, "rep"), "near-dedup")
    counts = sets.sparkSession.sparkContext.broadcast(_slot_counts(own))

    def keys(batches):
        for batch in batches:
            for at in range(0, len(batch), SETS_AT_ONCE):
                part = batch.slice(at, SETS_AT_ONCE)
                values = [np.frombuffer(packed.as_py(), dtype=np.uint64) for packed in part.column("shingles")]
                found = [rarest(v, counts.value, percent) for v in values]
                owner = pa.array(np.repeat(np.arange(len(part)), [len(shingle) for shingle, _ in found]))
                own = [part.column("rep"), part.column("g"), pa.array(map(len, values), pa.int64()), pa.array(map(parity, values), pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays(
                    [*(column.take(owner) for column in own), *(pa.array(np.concatenate(column)) for column in zip(*found, strict=True))],
                    ["rep", "g", "n", "bits", "shingle", "left"])

    fields = [own.schema["rep"], own.schema["g"], StructField("n", LongType()), StructField("bits", ArrayType(LongType())),
              StructField("shingle", LongType()), StructField("left", LongType())]
    found = own.select("rep", "g", "shingles").mapInArrow(keys, StructType(fields))
    entries = found.select("shingle", F.struct("rep", "g", "n", "bits", "left").alias("e"))
    entries = materialize(_mixed(materialize(entries, "near-dedup"), "shingle"), "near-dedup")

    outside = entries.where("e.g <> main").select("shingle", F.col("e").alias("x"))
    both = F.col("x.n") + F.col("y.n")
    apart = sum((F.bit_count(F.col("x.bits")[i].bitwiseXOR(F.col("y.bits")[i])) for i in range(PARITY_WORDS)), F.lit(0))
    possible = (
        (F.col("x.g") != F.col("y.g")) & (F.least("x.n", "y.n") * 100 >= F.greatest("x.n", "y.n") * percent)
        & (F.least("x.left", "y.left") * (100 + percent) >= both * percent) & (apart * (100 + percent) <= both * (100 - percent)))
    everyone = entries.select(F.col("shingle").alias("_shingle"), F.col("e").alias("y"))
    pairs = outside.join(everyone, (F.col("shingle") == F.col("_shingle")) & possible)
    return pairs.select(F.least("x.rep", "y.rep").alias("a"), F.greatest("x.rep", "y.rep").alias("b")).distinct()


def drop_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = PERCENT, index: Index | None = None
) -> DataFrame:
    """One row of ``docs`` for each group, with its own columns: that with the least id, and any one of several with that id.

    A row without an id stays only if its whole group has none.
    """
    rows = numbered(docs, "near-dedup")
    found = materialize(near_duplicates(rows, ROW, text_col, percent, index).select(ROW, "component_id"), "near-dedup")
    several = found.groupBy("component_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("component_id")
    members = rows.select(ROW, F.col(id_col).alias("id")).join(found.join(several, "component_id"), ROW)
    first = F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", ROW))[ROW]
    leaders = members.groupBy("component_id").agg(first.alias("leader"))
    dropped = members.join(leaders, "component_id").where(F.col(ROW) != F.col("leader")).select(ROW)
    return rows.join(dropped, ROW, "left_anti").drop(ROW)
