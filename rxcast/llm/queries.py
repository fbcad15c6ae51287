"""Corpus operators over the delivered tables, one function (spark, tables folder) each."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxcast.llm import bpe, decontaminate, divergence_rules, language_id, line_dedup, minhash, pii, quality, ranked_search, secret_scans, warc
from rxcast.llm.common import crc_bucket, read
from rxcast.session import work_dir

VOCABULARY = "word_bpe_49k.json"


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality scores of all documents; a third of the labels is held out to measure them."""
    docs, labels = read(spark, base_dir, "documents"), read(spark, base_dir, "labels")
    fold = crc_bucket("doc_id", 3)
    scored = quality.classify(docs, labels, usable=fold != 1)
    return scored.select("doc_id", (fold == 1).alias("held_out"), "score", "predicted")


def divergence_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and a keep-or-drop verdict by distribution divergence for all documents."""
    return divergence_rules.judge(read(spark, base_dir, "documents"))


def personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data spans of all documents, with a digest of the exact matches."""
    found = pii.find(read(spark, base_dir, "documents"))
    return found.select("doc_id", *[f"n_{k}" for k in pii.KINDS], F.sha2("base", 256).alias("base_sha256"), "spans")


def languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of all documents; a quarter of them is held out from learning."""
    docs, fold = read(spark, base_dir, "documents"), crc_bucket("doc_id", 4)
    found = language_id.learn_and_identify(docs, usable=fold != 2)
    return found.select("doc_id", (fold == 2).alias("held_out"), "lang_pred", "score")


def archive_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all pages as deduplicated web archives and read the records back."""
    path = work_dir(spark, "archives")
    warc.write(read(spark, base_dir, "pages"), path)
    return warc.read(spark, path)


def vocabulary(folder: str | None = None) -> str:
    """The content of the vocabulary file in ``folder``, by default that of TOKENIZER_DIR."""
    return Path(folder or os.environ["TOKENIZER_DIR"], VOCABULARY).read_text()


def encode_and_decode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token counts and round-trip digests of all documents."""
    return bpe.digest_round_trip(read(spark, base_dir, "documents"), vocabulary())


def benchmark_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of every document repeats passages of benchmark items."""
    found = decontaminate.find_items(read(spark, base_dir, "documents"), read(spark, base_dir, "benchmark"))
    return found.drop("spans").withColumn("contaminated", decontaminate.contaminated())


def secret_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Candidate credentials of all documents, with a digest of the base matches."""
    found = secret_scans.find(read(spark, base_dir, "documents"))
    return found.select(
        "doc_id", "n_assign", "n_access", "n_hex", F.sha2("base", 256).alias("base_sha256"), "spans", "n_copied", "n_live")


def repeated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """The lines of every document that repeat or nearly repeat an earlier line."""
    docs = read(spark, base_dir, "documents")
    found = docs.select("doc_id").join(line_dedup.repeated_lines(docs), "doc_id", "left")
    removed = F.coalesce("removed", F.array().cast("array<int>"))
    return found.select("doc_id", F.coalesce("n_lines", F.lit(0)).alias("n_lines"), F.size(removed).alias("n_removed"), removed.alias("removed"))


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group of near-duplicates of every document."""
    return minhash.near_duplicates(read(spark, base_dir, "documents"))


def ranked_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return ranked_search.search(read(spark, base_dir, "documents"), read(spark, base_dir, "benchmark"), k=20)
