"""License notices in documents, found by diagonal voting.

Documents and templates are cut into rolling pairs of words. A hash join finds
every place where a pair of a document stands in a template. A shared passage
gives matches on one diagonal: document position minus template position stays
the same. So matches are counted per diagonal, neighbouring diagonals are merged
(an inserted or missing word moves to the next one), and a span counts as a notice
if enough of the template's pairs were found in it, word for word.

Only DataFrame functions are used. Templates are a fixed list of a few hundred
words, which Spark broadcasts; documents are not shuffled, only their matches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rsvpflow.session import materialize

#: Runs of letters and digits; every character beyond ASCII counts as a letter.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Phrases that must stand word for word, with their labels.
PHRASES = [("cc by", "cc-by"), ("general public license", "gpl"), ("all rights reserved", "reserved")]

#: Longer notices that may differ in a few words, with their labels.
NOTICES = [
    ("permission is hereby granted free of charge to any person obtaining a copy of this software", "mit"),
    ("licensed under the apache license version 2 0", "apache-2.0"),
    ("redistribution and use in source and binary forms with or without modification are permitted", "bsd"),
    ("this program is free software you can redistribute it and or modify it under the terms of the gnu", "gpl"),
    ("this work is licensed under a creative commons attribution", "cc-by"),
    ("this is free and unencumbered software released into the public domain", "unlicense"),
    ("this source code form is subject to the terms of the mozilla public license", "mpl"),
]

#: Share of a notice's pairs that must be found.
LEAST_SHARE = 0.6

#: Diagonals this close to each other are merged.
GAP = 2

#: Exact phrases over a table ``documents``, for comparison.
PHRASES_SQL = r"""
WITH words AS (
  SELECT doc_id, regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS w
  FROM documents),
places AS (
  SELECT doc_id, unnest(range(len(w))) AS pos, w FROM words),
found AS (
  SELECT doc_id, pos, CASE WHEN w[pos + 1] = 'cc' AND w[pos + 2] = 'by' THEN 'cc-by'
    WHEN w[pos + 1] = 'general' AND w[pos + 2] = 'public' AND w[pos + 3] = 'license' THEN 'gpl'
    WHEN w[pos + 1] = 'all' AND w[pos + 2] = 'rights' AND w[pos + 3] = 'reserved' THEN 'reserved' END AS label
  FROM places)
SELECT w.doc_id, len(any_value(w.w)) AS n_words, count(label) AS n_base, min(pos) FILTER (label IS NOT NULL) AS first_word,
       max(pos) FILTER (label IS NOT NULL) AS last_word, coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM words w LEFT JOIN found USING (doc_id) GROUP BY w.doc_id
"""


def lowered(text: Column) -> Column:
    return F.translate(F.coalesce(text.cast("string"), F.lit("")), UPPER, LOWER)


def word_pairs(words: Column) -> Column:
    """Each word with the one after it as an array of (first, second); the last has null."""
    return F.arrays_zip(words.alias("first"), F.slice(words, 2, F.size(words)).alias("second"))


def template_pairs() -> list[tuple]:
    """Every word pair of every phrase and notice with its position."""
    rows = []
    for exact, entries in ((True, PHRASES), (False, NOTICES)):
        for phrase, label in entries:
            words = phrase.split()
            rows += [(phrase, label, exact, len(words) - 1, at, *pair)
                     for at, pair in enumerate(zip(words, words[1:], strict=False))]
    return rows


def known_pairs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Places of word pairs that some template has, and the last word of every text.

    Columns ``id``, ``at`` (in words), ``first`` and ``second``. ``second`` is null
    in exactly one row per row of ``docs``, which tells how many words it has;
    without words ``at`` is null too. Texts are cut into words once, here.
    """
    words = F.regexp_extract_all(lowered(F.col(text_col)), F.lit(WORD), F.lit(0))
    pairs = docs.select(F.col(id_col).alias("id"), words.alias("words")).select("id", F.posexplode_outer(word_pairs(F.col("words"))).alias("at", "pair"))
    first, second = F.col("pair.first"), F.col("pair.second")
    hashes = [F.xxhash64(F.lit(a), F.lit(b)) for a, b in sorted({row[-2:] for row in template_pairs()})]
    found = pairs.where(second.isNull() | F.xxhash64(first, second).isin(hashes))
    return materialize(found.select("id", "at", first.alias("first"), second.alias("second")), "license-pairs")


def find_notices(pairs: DataFrame) -> DataFrame:
    """Spans of documents that hold a phrase or notice, from their ``known_pairs``.

    Columns ``id``, ``label``, ``exact``, ``start`` and ``end`` (in words) and
    ``share`` of the template's pairs found.
    """
    known = pairs.sparkSession.createDataFrame(
        template_pairs(), "template string, label string, exact boolean, pairs int, t_at int, first string, second string")
    votes = pairs.join(F.broadcast(known), ["first", "second"])
    template = ["id", "template", "label", "exact", "pairs"]
    diagonals = votes.groupBy(*template, (F.col("at") - F.col("t_at")).alias("diagonal")).agg(
        F.collect_set("t_at").alias("seen"), F.min("at").alias("start"), F.max("at").alias("end"))

    whole = diagonals.where("exact AND size(seen) = pairs")
    along = Window.partitionBy("id", "template").orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(along) > GAP, F.lit(True)).cast("int")
    merged = (
        diagonals.where("not exact").withColumn("apart", apart).withColumn("run", F.sum("apart").over(along))
        .groupBy(*template, "run").agg(F.array_distinct(F.flatten(F.collect_list("seen"))).alias("seen"),
                                       F.min("start").alias("start"), F.max("end").alias("end"))
        .where(F.size("seen") >= LEAST_SHARE * F.col("pairs"))
    )
    columns = ["id", "label", "exact", "start", (F.col("end") + 2).alias("end"), (F.size("seen") / F.col("pairs")).alias("share")]
    return whole.select(*columns).union(merged.select(*columns))


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Which license notices each document holds.

    One row per row of ``docs``: its id, ``n_words``, ``n_base`` (places of exact
    phrases), ``first_word`` and ``last_word`` (least and greatest start of
    those), ``base_labels``, ``labels`` (with those of longer notices) and
    ``score``, the best share of a template that was found. Null and empty texts
    have no words and no labels; labels are then empty, places null. Repeated rows
    with one id are counted together.
    """
    base = F.col("exact")
    joined = lambda labels: F.array_join(F.array_sort(labels), ",")
    pairs = known_pairs(docs, id_col, text_col)
    found = find_notices(pairs).groupBy("id").agg(
        F.count(F.when(base, 1)).alias("n_base"), F.min(F.when(base, F.col("start"))).cast("long").alias("first_word"),
        F.max(F.when(base, F.col("start"))).cast("long").alias("last_word"),
        joined(F.collect_set(F.when(base, F.col("label")))).alias("base_labels"),
        joined(F.collect_set("label")).alias("labels"), F.max("share").alias("score"))
    counted = pairs.where("second IS NULL").select(F.col("id").alias(id_col), F.coalesce(F.col("at") + 1, F.lit(0)).cast("long").alias("n_words"))
    found = found.withColumnRenamed("id", "_id")
    return counted.join(found, F.col(id_col).eqNullSafe(F.col("_id")), "left").select(
        id_col, "n_words", F.coalesce("n_base", F.lit(0).cast("long")).alias("n_base"), "first_word", "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"), F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"))
