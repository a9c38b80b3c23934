"""Jobs over a corpus folder: each takes a session and the folder and returns a DataFrame.

The folder holds ``documents``, ``labels``, ``pages``, ``benchmark`` and ``embeddings`` as Parquet. Jobs that learn
hold out a fixed part of the labelled rows, by the hash of the id, and flag it as ``held_out``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from provmesh.llm import (decontamination, embedding_dedup, fingerprints, language_id, line_dedup,
                          near_dedup, packing, quality, search, secrets, toxicity)
from provmesh.llm.common import remainder_of_id, table

TOKENIZER = "word_bpe_49k.json"


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "documents")


def quality_model(spark: SparkSession, data_dir: str) -> quality.Ranking:
    """The quality ranking learned from three quarters of the labelled documents."""
    labels = table(spark, data_dir, "labels").where(remainder_of_id("doc_id", 4) != 2)
    return quality.train(_documents(spark, data_dir), labels)


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How good each document is, from 0 to 1, and whether it would be kept."""
    scored = quality.score(_documents(spark, data_dir).select("doc_id", "text"), quality_model(spark, data_dir))
    return (scored.select("doc_id", (remainder_of_id("doc_id", 4) == 2).alias("held_out"),
                          F.col("quality_score").alias("score"))
            .withColumn("predicted", (F.col("score") >= quality.KEEP_FROM).cast("int")))


def remove_boilerplate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the lines that their source repeats on many of its documents."""
    return line_dedup.drop_boilerplate(_documents(spark, data_dir)).select("doc_id", "source", "text", "dropped_lines")


def pack_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents as token pieces packed into sequences of 4096 tokens."""
    return packing.pack_documents(_documents(spark, data_dir), os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic, from 0 to 1."""
    labels = table(spark, data_dir, "labels").where(remainder_of_id("doc_id", 3) != 1)
    return (toxicity.score(_documents(spark, data_dir), labels)
            .select("doc_id", (remainder_of_id("doc_id", 3) == 1).alias("held_out"), "score")
            .withColumn("predicted", (F.col("score") >= 0.7).cast("int")))


def fingerprint_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents and how they react to an edit of half the text."""
    return fingerprints.fingerprint_report(_documents(spark, data_dir))


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_dedup.near_duplicates(_documents(spark, data_dir)).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where documents hold passwords, access keys and other secrets."""
    return secrets.scan(_documents(spark, data_dir))


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of those with a known one."""
    docs = _documents(spark, data_dir)
    languages = language_id.train(docs.where(remainder_of_id("doc_id", 5) != 0))
    return language_id.identify(docs, languages).select(
        "doc_id", (remainder_of_id("doc_id", 5) == 0).alias("held_out"), "lang_pred", "score")


def find_benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold which benchmark items."""
    return decontamination.benchmark_matches(_documents(spark, data_dir), table(spark, data_dir, "benchmark"))


def search_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty documents that match each benchmark item best."""
    return search.search(_documents(spark, data_dir), table(spark, data_dir, "benchmark"))


def group_close_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The close vectors of every embedding and the group that they form."""
    return embedding_dedup.near_duplicates(table(spark, data_dir, "embeddings"))
