"""From raw documents to packed training sequences, in five stages.

Each stage takes a session, the documents that the stage before kept, and the corpus folder.
All but the last return documents with their own columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from provmesh.llm import decontamination, line_dedup, near_dedup, packing, quality
from provmesh.llm.common import stage, table
from provmesh.llm.queries import TOKENIZER, quality_model


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality ranking rejects."""
    return quality.keep_good(docs, quality_model(spark, data_dir))


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop lines that a source repeats on many of its documents."""
    return line_dedup.drop_boilerplate(docs, count_as=None)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return near_dedup.drop_near_duplicates(docs).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold benchmark items."""
    return decontamination.drop_contaminated(docs, table(spark, data_dir, "benchmark"))


def pack_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut the documents into token pieces and pack these into sequences."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", drop_boilerplate_lines),
    ("SimHash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each stage's result is stored and reread."""
    docs = table(spark, data_dir, "documents")
    for name, apply in STAGES[:-1]:
        docs = stage(apply(spark, docs, data_dir), name.lower().replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
