"""Toxic spans by a linear-chain conditional random field.

Every word of a text is tagged clean or toxic. A word's score for the toxic tag
comes from the word itself and its beginnings, so inflected and unseen forms of a
known stem count; a transition score ties neighbours together. Forward and
backward sums give each word's marginal probability, and a text's score follows
from the marginals of its words.

Training starts from labelled documents. A stem that stands in toxic documents
far more often than in clean ones marks the tokens of toxic documents that begin
with it, and the field is fitted to those tags. Fitting uses a bounded sample of
labelled rows; scoring reads every whole text.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StructField, StructType

from rsvpflow.llm.decontaminate import WORD
from rsvpflow.llm.texts import keep_texts, map_texts, utf8

#: Labelled rows of either label that the model is fitted on, at most.
SAMPLE_ROWS = 3000

#: Of a longer text, fitting sees this many bytes in passages spread over the whole of it, so the sample's size is bounded.
#: Scoring reads every text whole.
SAMPLE_TEXT_BYTES = 20_000

#: Passages that are taken of a long text.
PASSAGES = 10

#: Words times texts whose marginals are worked out together; longer texts go alone.
CELLS = 1 << 20

#: Texts whose marginals are held together while fitting.
FITTED_TEXTS = 256

#: Lengths of the word beginnings that serve as features, beside the whole word.
STEM_BYTES = (4, 5, 6)

#: How much likelier than chance the documents with a telling stem must be toxic.
LEAST_LIFT = 4.0

#: Marginal from which a word belongs to a reported span.
SPAN_MARGINAL = 0.5


def features(word: bytes) -> list[bytes]:
    """The whole word, marked by its end, and its beginnings."""
    return [word + b"\n", *(word[:n] for n in STEM_BYTES if len(word) >= n)]


def surprise(inside: int, outside: int, odds: float) -> float:
    """Log-likelihood ratio of a stem's counts in toxic and clean documents against ``odds`` of a toxic one."""
    total, share = inside + outside, odds / (1 + odds)
    return sum(n * math.log(n / (total * p)) for n, p in ((inside, share), (outside, 1 - share)) if n)


def least_run(words: list[bytes]) -> int:
    """Least hash of five words in a row; copies and near copies mostly share it, so they count as one document."""
    return min((zlib.crc32(b" ".join(words[i : i + 5])) for i in range(max(len(words) - 4, 1))), default=0)


def token_tags(texts: list[list[bytes]], toxic: list[bool]) -> list[np.ndarray]:
    """Tags of all words from the labels of their documents: 1 for words with a feature that marks toxic documents."""
    met: dict[bytes, bytes] = {}
    inside, outside = Counter(), Counter()
    distinct = {(least_run(words), bad): words for words, bad in zip(texts, toxic, strict=True)}
    for (_, bad), words in distinct.items():
        (inside if bad else outside).update({met.setdefault(f, f) for w in set(words) for f in features(w)})
    n_bad = sum(bad for _, bad in distinct)
    bad_share = max(n_bad, 1) / max(len(distinct) - n_bad, 1)
    # With this many stems, some stand in toxic documents only by chance; the bound leaves about one of those.
    by_chance = math.log(max(len(met), 2))
    del met
    telling = {f for f, n in inside.items()
               if n > LEAST_LIFT * bad_share * (outside[f] + 0.5) and surprise(n, outside[f], bad_share) > by_chance}
    marked = {w: any(f in telling for f in features(w)) for words in texts for w in set(words)}
    return [np.array([bad and marked[w] for w in words], dtype=bool) for words, bad in zip(texts, toxic, strict=True)]


@dataclass
class Field:
    """Weights of the toxic tag's features and log odds of tag changes; the clean tag scores 0."""

    weights: dict[bytes, float] = field(default_factory=dict)
    bias: float = -6.0
    moves: np.ndarray = field(default_factory=lambda: np.zeros((2, 2)))
    slope: float = 1.0
    offset: float = 0.0

    def emission(self, word: bytes) -> float:
        get = self.weights.get
        return self.bias + sum(get(f, 0.0) for f in features(word))

    def marginals(self, emissions: list[np.ndarray]) -> list[np.ndarray]:
        """Probability of the toxic tag for every word; all texts advance together, longest first."""
        order = sorted(range(len(emissions)), key=lambda i: -len(emissions[i]))
        lengths = np.array([len(emissions[i]) for i in order])
        result: list[np.ndarray] = [np.empty(0)] * len(emissions)
        at = 0
        while at < len(order) and lengths[at]:
            together = max(min(CELLS // lengths[at], 256), 1)
            part, own = order[at : at + together], lengths[at : at + together]
            at += together
            table = np.zeros((own[0], len(part)))
            for column, i in enumerate(part):
                table[: own[column], column] = emissions[i]
            active = len(part) - np.searchsorted(own[::-1], np.arange(own[0]), side="right")
            toxic = self._sums(table, active, own)
            for column, i in enumerate(part):
                result[i] = toxic[: own[column], column]
        return result

    def _sums(self, table: np.ndarray, active: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Marginals from forward and backward odds of the toxic against the clean tag."""
        stay, enter, leave, remain = np.exp(self.moves).ravel()
        odds = np.exp(np.clip(table, -60, 60))
        forward = np.empty_like(odds)
        forward[0] = odds[0]
        for t in range(1, len(odds)):
            n = active[t]
            f = forward[t - 1, :n]
            forward[t, :n] = odds[t, :n] * (enter + f * remain) / (stay + f * leave)
        backward = np.ones(odds.shape[1])
        toxic = np.zeros_like(odds)
        for t in range(len(odds) - 1, -1, -1):
            n = active[t]
            if t + 1 < len(odds) and (m := active[t + 1]):
                b = odds[t + 1, :m] * backward[:m]
                backward[:m] = (leave + b * remain) / (stay + b * enter)
            both = forward[t, :n] * backward[:n]
            toxic[t, :n] = both / (1 + both)
        return toxic

    def evidence(self, marginals: np.ndarray) -> float:
        """Log odds that some word is toxic, were the words independent."""
        none = float(np.log1p(-np.minimum(marginals, 1 - 1e-12)).sum())
        return math.log(max(-math.expm1(none), 1e-12)) - none

    def score(self, marginals: np.ndarray) -> float:
        x = self.slope * min(max(self.evidence(marginals), -30.0), 30.0) + self.offset
        return 1 / (1 + math.exp(-x))


def fit(texts: list[bytes], toxic: list[bool], rounds: int = 60) -> Field:
    """Fit the field by gradient ascent on the tags' likelihood, then the document score on the labels.

    With labels of one kind only, or none, every text scores about the share of toxic rows.
    """
    model = Field()
    if not any(toxic) or all(toxic):
        model.slope, model.offset = 0.0, 4.0 if toxic and toxic[0] else -4.0
        return model
    # A word that occurs often is held once, and texts only until their words are numbered.
    met: dict[bytes, bytes] = {}
    words = [[met.setdefault(w, w) for w in WORD.findall(t.lower())] for t in texts]
    del texts, met
    tags = token_tags(words, toxic)
    inside = Counter(w for own, tag in zip(words, tags, strict=True) for w, bad in zip(own, tag, strict=True) if bad)
    names = {f: i for i, f in enumerate(sorted({f for w in inside for f in features(w)}))}
    vocabulary: dict[bytes, int] = {}
    ids = []
    for i, own in enumerate(words):
        ids.append(np.array([vocabulary.setdefault(w, len(vocabulary)) for w in own], dtype=np.int32))
        words[i] = []
    rows = [[names[f] for f in features(w) if f in names] for w in vocabulary]
    word_at = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    feature_at = np.array([f for r in rows for f in r], dtype=np.int64)
    used = sorted((i for i, tag in enumerate(tags) if len(tag)), key=lambda i: -len(tags[i]))
    parts = [used[at : at + FITTED_TEXTS] for at in range(0, len(used), FITTED_TEXTS)]
    wanted = np.zeros(len(rows))
    pairs = np.zeros((2, 2))
    for i in used:
        tag = tags[i].astype(int)
        np.add.at(wanted, ids[i][tags[i]], 1)
        np.add.at(pairs, (tag[:-1], tag[1:]), 1)
    model.moves = np.log((pairs + 1) / (pairs + 1).sum(axis=1, keepdims=True))
    model.moves -= np.log((pairs + 1).sum(axis=0) / (pairs + 1).sum())

    weights, size = np.zeros(len(names) + 1), np.full(len(names) + 1, 1e-8)
    weights[-1] = model.bias
    for _ in range(rounds):
        score = weights[-1] + np.bincount(word_at, weights=weights[feature_at], minlength=len(rows))
        error = wanted.copy()
        for part in parts:
            marginals = model.marginals([score[ids[i]] for i in part])
            error -= np.bincount(np.concatenate([ids[i] for i in part]), weights=np.concatenate(marginals), minlength=len(rows))
        slope = np.append(np.bincount(feature_at, weights=error[word_at], minlength=len(names)), error.sum())
        slope[:-1] -= 0.02 * weights[:-1]
        size += slope**2
        weights += 1.0 * slope / np.sqrt(size)
    model.bias = float(weights[-1])
    model.weights = {f: float(weights[i]) for f, i in names.items() if abs(weights[i]) > 1e-3}

    evidence = np.full(len(ids), -30.0)
    emissions = np.array([model.emission(w) for w in vocabulary])
    for part in parts:
        for i, own in zip(part, model.marginals([emissions[ids[i]] for i in part]), strict=True):
            evidence[i] = min(max(model.evidence(own), -30.0), 30.0)
    _fit_score(model, evidence, np.array(toxic, dtype=float))
    return model


def _fit_score(model: Field, evidence: np.ndarray, toxic: np.ndarray) -> None:
    """Logistic curve from evidence to label, by Newton steps with a weak pull to zero."""
    x = np.stack([evidence, np.ones_like(evidence)])
    w = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(w @ x, -30, 30)))
        curve = (x * (p * (1 - p))) @ x.T + 1e-3 * np.eye(2)
        w += np.clip(np.linalg.solve(curve, x @ (toxic - p) - 1e-3 * w), -1, 1)
    model.slope, model.offset = float(max(w[0], 0)), float(w[1])


def passages(text: Column, most: int = SAMPLE_TEXT_BYTES, pieces: int = PASSAGES) -> Column:
    """The text, or evenly spread passages of it with ``most`` bytes together if it is longer."""
    size, length = most // pieces, F.length(text)
    start = lambda i: (F.lit(i) * (length - size) / F.lit(pieces - 1)).cast("int") + 1
    parts = [part for i in range(pieces) for part in (F.substring(text, start(i), F.lit(size)), F.lit(b"\n"))]
    return F.when(length <= most, text).otherwise(F.concat(*parts))


def training_rows(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS, may_learn: Column | None = None) -> tuple[list, list]:
    """Texts and labels of at most ``rows`` rows per label, drawn by a hash of the id; rows without a label are passed over."""
    known = labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", (F.col("toxic") == 1).alias("bad"))
    known = known.where(may_learn) if may_learn is not None else known
    order = F.xxhash64(F.lit(17), "doc_id")
    drawn = known.where("bad").orderBy(order).limit(rows).union(known.where("not bad").orderBy(order).limit(rows))
    texts = docs.select("doc_id", passages(utf8(F.col("text"))).alias("body"))
    found = texts.join(F.broadcast(drawn), "doc_id").select("body", "bad").collect()
    found.sort(reverse=True)
    bodies, bad = [], []
    while found:
        # Rows go as their texts are copied, so the sample is not held twice.
        row = found.pop()
        bodies.append(bytes(row["body"]))
        bad.append(row["bad"])
    return bodies, bad


def _tagger(docs: DataFrame, model: Field) -> Callable[[list[bytes]], Iterator[tuple[Field, bytes, np.ndarray]]]:
    """A function for tasks over ``docs`` that gives the marginals of every word of some texts."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    known: dict[bytes, float] = {}

    def marginals(texts: list[bytes]) -> Iterator[tuple[Field, bytes, np.ndarray]]:
        field_, emissions = shared.value, []
        if len(known) > 300_000:
            known.clear()
        for text in texts:
            words = WORD.findall(text.lower())
            for w in set(words).difference(known):
                known[w] = field_.emission(w)
            emissions.append(np.fromiter(map(known.__getitem__, words), dtype=float, count=len(words)))
        for text, own in zip(texts, field_.marginals(emissions), strict=True):
            yield field_, text, own

    return marginals


def tag_documents(docs: DataFrame, model: Field, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``score`` of every text and its toxic ``spans``, as start and end byte with the greatest marginal inside.

    Null and empty texts have no spans and the score of a text without evidence.
    """
    marginals = _tagger(docs, model)

    def tag(texts: list[bytes]) -> list[tuple]:
        return [(model_.score(own), _spans(text, own)) for model_, text, own in marginals(texts)]

    span = StructType([StructField("start", IntegerType()), StructField("end", IntegerType()), StructField("marginal", DoubleType())])
    return map_texts(docs, id_col, text_col, tag, [StructField("score", DoubleType()), StructField("spans", ArrayType(span))])


def _spans(text: bytes, marginals: np.ndarray) -> list[dict]:
    """Runs of adjacent words whose marginal reaches ``SPAN_MARGINAL``."""
    hit = marginals >= SPAN_MARGINAL
    if not hit.any():
        return []
    spans: list[dict] = []
    for k, found in enumerate(WORD.finditer(text.lower())):
        if hit[k]:
            if k and hit[k - 1]:
                spans[-1]["end"] = found.end()
                spans[-1]["marginal"] = max(spans[-1]["marginal"], float(marginals[k]))
            else:
                spans.append({"start": found.start(), "end": found.end(), "marginal": float(marginals[k])})
    return spans


def held_out(id_col: str = "doc_id", folds: int = 5, fold: int = 0) -> Column:
    """Whether a row belongs to the fold that no model learns from."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds == fold


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Toxicity of every document, learnt from labels outside the held-out fold.

    One row per row of ``docs``: ``doc_id``, ``held_out``, ``score`` (0 to 1),
    ``predicted`` (1 from a score of 0.5) and ``spans``. Labels only enter the
    fit; a score depends on the text alone.
    """
    scored = tag_documents(docs, fit(*training_rows(docs, labels, may_learn=~held_out())))
    return scored.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"), "spans")


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that score under 0.5, with their own columns."""
    marginals = _tagger(docs, fit(*training_rows(docs, labels, may_learn=~held_out())))
    return keep_texts(docs, "text", lambda part: [model.score(own) < 0.5 for model, _, own in marginals(part)])
