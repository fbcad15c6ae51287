"""The corpus pipeline: from raw documents to the tokens of a clean training set.

Each stage takes the documents that the stage before it kept (doc_id, text, lang, source,
n_chars) and the folder of the tables, and is written as Parquet before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxcast.llm import bpe, decontaminate, line_dedup, minhash, quality
from rxcast.llm.common import read, store
from rxcast.llm.queries import vocabulary


def _only(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose id is in ``kept`` (doc_id), and those without an id."""
    return docs.join(kept.select("doc_id").distinct(), "doc_id", "left_semi").select(*docs.columns).union(docs.where("doc_id is null"))


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    scored = quality.classify(docs, read(spark, sf_dir, "labels"))
    return _only(docs, scored.where("predicted = 1"))


def new_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out lines that repeat, or nearly repeat, a line of an earlier document."""
    kept = line_dedup.remove_repeated_lines(docs)
    return kept.withColumn("n_chars", F.length("text").cast("long"))


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return _only(docs, minhash.near_duplicates(docs).where("kept"))


def unseen_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which one word in twenty or more repeats a benchmark passage; cut the passages out of others."""
    kept = decontaminate.without_items(docs, read(spark, sf_dir, "benchmark"))
    return kept.withColumn("n_chars", F.length("text").cast("long"))


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the remaining documents, and decode them again to show what a model sees."""
    return bpe.encode_and_decode(docs, vocabulary())


STAGES = [
    ("quality classifier", good_documents),
    ("line dedup", new_lines),
    ("near-duplicates", distinct_documents),
    ("benchmark decontamination", unseen_documents),
    ("byte-pair encoding", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), f"pipeline/{name.replace(' ', '-')}")
    return docs
