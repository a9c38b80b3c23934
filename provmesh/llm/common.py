"""Small helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from provmesh.session import new_work_dir


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A stored table of the corpus folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stage(df: DataFrame, purpose: str) -> DataFrame:
    """Write an intermediate table once to the shared work folder and read it back.

    This cuts the lineage, so a lost executor costs a re-read, and it gives the planner the
    true size of the table when it later picks a join strategy.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def remainder_of_id(column: str, buckets: int):
    """crc32 of the id written as text, modulo ``buckets``: a stable split of the rows."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % buckets


def each_text(column) -> Iterator[str]:
    """The texts of an Arrow array one at a time, with missing ones as empty strings."""
    return (t.as_py() or "" for t in column)
