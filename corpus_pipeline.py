"""From raw documents to token ids: filter, deduplicate, decontaminate, encode.

Each stage gets the documents that the one before it kept and returns those it
keeps, with their own columns; the last returns token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rsvpflow.llm import bpe, decontaminate, exact_dedup, near_dedup, toxicity
from rsvpflow.llm.queries import ranks_path, table
from rsvpflow.session import materialize


#: Least share of common wording, in percent, of which only one document stays.
NEAR_PERCENT = 80

#: Bands and bins of a band: documents with that share in common miss all bands in about 8 of a million cases.
NEAR_BANDS = (50, 7)


def clean_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents."""
    return toxicity.drop_toxic(docs, table(spark, sf_dir, "labels"))


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_dedup.drop_copies(docs)


def distinct_wording(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group with nearly the same wording."""
    return near_dedup.drop_near_duplicates(docs, percent=NEAR_PERCENT, index=near_dedup.Index(*NEAR_BANDS))


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with passages of benchmark items."""
    return decontaminate.drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id`` and ``token_ids`` of every document."""
    return bpe.encode(docs, ranks_path())


STAGES = [
    ("toxicity", clean_language),
    ("exact dedup", distinct_texts),
    ("near dedup", distinct_wording),
    ("decontamination", without_benchmarks),
    ("encoding", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``, each written before the next begins."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
