"""Reading the project's Parquet tables from a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A stored table by name, e.g. ``npi_registry`` or ``encounters``."""
    return spark.read.parquet(table_path(data_dir, name))


def registry(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "npi_registry")


def encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "encounters")


def registry_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "registry_changes")


def feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_lines")


def match_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "match_reviews")


def street_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "street_words")
