"""Byte-level BPE encoding and decoding.

A text is split into pre-tokens, each encoded on its own. Most pre-tokens are
tokens themselves: a minimal perfect hash over the vocabulary resolves them with
one probe and one comparison. The others are built up from single bytes: the
parts form a linked list, and a heap yields the pair with the lowest rank until
no neighbours form a token. That takes n log n steps, so one pre-token of
megabytes does no harm.

The vocabulary travels to the executors as a broadcast; its size is that of the
rank file, whatever the input holds.
"""

from __future__ import annotations

import base64
import hashlib
import re
import unicodedata
from heapq import heapify, heappop, heappush

import numpy as np
import regex
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StringType, StructField

from rsvpflow.llm.texts import map_texts

#: How texts are split before encoding; it belongs to the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Unicode's white space; Python's own \s also has the separators U+001C to U+001F.
WHITE_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

#: Encoded pre-tokens that a worker remembers before it starts afresh.
REMEMBERED = 400_000

#: Code points below this are split with the standard library's faster engine.
_NEAR = 0x250


def _near_pattern() -> re.Pattern[str]:
    """``SPLIT_PATTERN`` with its classes written out for code points under ``_NEAR``."""
    letters, numbers = (
        "".join(re.escape(chr(c)) for c in range(_NEAR) if unicodedata.category(chr(c))[0] == kind) for kind in "LN"
    )
    pattern = SPLIT_PATTERN.replace(r"[^\s\p{L}\p{N}]", f"[^{WHITE_SPACE}{letters}{numbers}]")
    pattern = pattern.replace(r"\p{L}", f"[{letters}]").replace(r"\p{N}", f"[{numbers}]")
    return re.compile(pattern.replace(r"\S", f"[^{WHITE_SPACE}]").replace(r"\s", f"[{WHITE_SPACE}]"))


_NEAR_SPLIT = _near_pattern()
_FAR = re.compile(f"[^\\x00-{chr(_NEAR - 1)}]")
_FULL_SPLIT = regex.compile(
    SPLIT_PATTERN.replace(r"[^\s", f"[^{WHITE_SPACE}").replace(r"\S", f"[^{WHITE_SPACE}]").replace(r"\s", f"[{WHITE_SPACE}]")
)


def pre_tokens(text: str) -> list[str]:
    """The matches of the split pattern; together they are the whole text."""
    return (_FULL_SPLIT if _FAR.search(text) else _NEAR_SPLIT).findall(text)


class PerfectHash:
    """Minimal perfect hash of distinct keys: n keys fill n slots, one probe each.

    Keys are dealt into buckets. The largest buckets choose first: each looks for
    a seed that sends all its keys to free slots. Buckets of one key take what is
    left and store the slot itself, as a negative number.
    """

    def __init__(self, keys: list[bytes]):
        self.size = max(len(keys), 1)
        buckets: dict[int, list[int]] = {}
        hashes = [xxhash.xxh3_64_intdigest(k) for k in keys]
        for i, h in enumerate(hashes):
            buckets.setdefault(h % self.size, []).append(i)
        self.seeds = [0] * self.size
        self.slots: list[int] = [-1] * self.size
        free = set(range(self.size))
        for bucket, members in sorted(buckets.items(), key=lambda x: -len(x[1])):
            if len(members) == 1:
                slot = free.pop()
                self.seeds[bucket], self.slots[slot] = -slot - 1, members[0]
                continue
            seed = 1
            while not (len(at := {self._slot(hashes[i], seed) for i in members}) == len(members) and at <= free):
                seed += 1
            for i in members:
                self.slots[self._slot(hashes[i], seed)] = i
            free -= at
            self.seeds[bucket] = seed

    def _slot(self, h: int, seed: int) -> int:
        return ((h >> 17) * (2 * seed + 1) + (h >> 40) * seed * seed) % 0xFFFFFFFFFFFFFFC5 % self.size

    def find(self, key: bytes) -> int:
        """The position of ``key`` among the keys, or that of another key if it is none."""
        h = xxhash.xxh3_64_intdigest(key)
        seed = self.seeds[h % self.size]
        return self.slots[-seed - 1 if seed < 0 else self._slot(h, seed)]


class Vocabulary:
    """Tokens with their ranks, which are also their ids."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.keys = list(ranks)
        self.hash = PerfectHash(self.keys)
        self.tokens = [b""] * (max(ranks.values(), default=-1) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.decimals = [str(i) for i in range(len(self.tokens))]
        self.known = _Encoded(self)

    def __reduce__(self):
        return Vocabulary, (self.ranks,)

    @staticmethod
    def load(path: str) -> Vocabulary:
        """Read a rank file: a base64 token and its rank on each line."""
        with open(path, "rb") as lines:
            return Vocabulary({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})

    def encode_piece(self, piece: bytes) -> list[int]:
        """Ids of one pre-token."""
        if self.keys:
            token = self.keys[self.hash.find(piece)]
            if token == piece:
                return [self.ranks[token]]
        return self._merge(piece)

    def _merge(self, piece: bytes) -> list[int]:
        """Join neighbours by lowest rank, leftmost first.

        ``end[i]`` is where the part that begins at ``i`` ends, 0 once it has been
        joined to the part before it; ``before[i]`` is where that part begins. A
        heap entry is out of date unless two neighbours still span it.
        """
        rank, n = self.ranks.get, len(piece)
        end, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(r, i, i + 2) for i in range(n - 1) if (r := rank(piece[i : i + 2])) is not None]
        heapify(heap)
        while heap:
            _, i, stop = heappop(heap)
            middle = end[i]
            if not middle or middle >= n or end[middle] != stop:
                continue
            end[i], end[middle] = stop, 0
            if stop < n:
                before[stop] = i
                if (r := rank(piece[i : end[stop]])) is not None:
                    heappush(heap, (r, i, end[stop]))
            if (left := before[i]) >= 0 and (r := rank(piece[left:stop])) is not None:
                heappush(heap, (r, left, stop))
        ids, i = [], 0
        while i < n:
            ids.append(self.ranks[piece[i : end[i]]])
            i = end[i]
        return ids

    def encode(self, text: bytes) -> np.ndarray:
        """Ids of a whole UTF-8 text; bytes that are not UTF-8 count as U+FFFD."""
        pieces = pre_tokens(text.decode("utf-8", "replace"))
        return np.frombuffer(b"".join(map(self.known.__getitem__, pieces)), dtype=np.int32)

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


class _Encoded(dict):
    """Packed ids of the pre-tokens met so far, a bounded number of them."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.vocabulary = vocabulary

    def __missing__(self, piece: str) -> bytes:
        packed = np.array(self.vocabulary.encode_piece(piece.encode()), dtype=np.int32).tobytes()
        if len(piece) <= 64:
            if len(self) >= REMEMBERED:
                self.clear()
            self[piece] = packed
        return packed


def encode(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Id and ``token_ids`` of every row. A null or empty text has no tokens."""
    vocabulary = docs.sparkSession.sparkContext.broadcast(Vocabulary.load(ranks_path))

    def ids(texts: list[bytes]) -> list[tuple]:
        return [(vocabulary.value.encode(t),) for t in texts]

    return map_texts(docs, id_col, text_col, ids, [StructField("token_ids", ArrayType(IntegerType(), False))])


def decode(tokens: DataFrame, ranks_path: str, id_col: str = "doc_id", ids_col: str = "token_ids") -> DataFrame:
    """Id and ``text_bytes`` of every row, the joined bytes of its tokens; null ids give no bytes.

    A cut-off id list may end within a character, so the result is binary.
    """
    vocabulary = tokens.sparkSession.sparkContext.broadcast(Vocabulary.load(ranks_path))

    @F.pandas_udf(BinaryType())
    def joined(ids):
        return ids.map(lambda x: b"" if x is None else vocabulary.value.decode(x.tolist()))

    return tokens.select(id_col, joined(F.col(ids_col)).alias("text_bytes"))


def round_trip(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text, decode the ids again and report both as digests.

    ``n_tokens``, ``ids_sha256`` (decimal ids joined by one space) and
    ``decoded_sha256`` (decoded bytes), both in lowercase hex. Null counts as
    empty. Ids never leave the worker, so only digests are moved.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(Vocabulary.load(ranks_path))

    def digests(texts: list[bytes]) -> list[tuple]:
        words, rows = vocabulary.value, []
        for text in texts:
            ids = words.encode(text).tolist()
            shown = " ".join(map(words.decimals.__getitem__, ids)).encode()
            rows.append((len(ids), hashlib.sha256(shown).hexdigest(), hashlib.sha256(words.decode(ids)).hexdigest()))
        return rows

    fields = [StructField("n_tokens", LongType()), StructField("ids_sha256", StringType()),
              StructField("decoded_sha256", StringType())]
    return map_texts(docs, id_col, text_col, digests, fields)
