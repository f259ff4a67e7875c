"""The operators over the tables of a folder, each over the whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rsvpflow.llm import (
    bpe, decontaminate, exact_dedup, licenses, metric_tree, near_dedup, pii, toxicity, url_rules, vector_codes, warc)
from rsvpflow.sources.tables import table_path


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def ranks_path(tokenizer_dir: str | None = None) -> str:
    """The rank file in a folder of tokenizers, by default the one TOKENIZER_DIR names."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    return bpe.round_trip(table(spark, folder, "documents"), ranks_path())


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document the one that stays of all with the same text."""
    return exact_dedup.exact_dedup(table(spark, folder, "documents"))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document stand in passages of benchmark items."""
    return decontaminate.contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document the group of documents it shares most of its wording with."""
    return near_dedup.near_duplicates(table(spark, folder, "documents"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The standard rules' verdict on every page's URL."""
    pages = table(spark, folder, "pages")
    return url_rules.judge_urls(pages, url_rules.standard_rules(pages))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score and toxic spans of every document."""
    return toxicity.score_documents(table(spark, folder, "documents"), table(spark, folder, "labels"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices in every document."""
    return licenses.scan_licenses(table(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to WARC archives and read back."""
    return warc.archive_round_trip(table(spark, folder, "pages"))


def surrogate_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its personal data replaced by surrogates."""
    return pii.replace_entities(table(spark, folder, "documents"), key=os.environ.get("SURROGATE_KEY", "public"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    return metric_tree.top_matches(table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's code under codebooks fitted to all vectors."""
    return vector_codes.compress(table(spark, folder, "embeddings"))
