"""Table sinks and run folders.

Every job run writes all of its tables under its own run folder
``<root>/runs/<run_id>/<table>``; a run becomes visible only when its commit record
``<root>/_commits/<run_id>`` is written, after every table succeeded. Readers resolve the
latest committed run, so a failed or interrupted run never leaves a mix of runs visible,
and rerunning replaces every table whole.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException


def overwrite(df: DataFrame, path: str) -> None:
    """Replace the table at ``path`` whole."""
    df.write.mode("overwrite").parquet(path)


def new_run_id() -> str:
    """Run ids sort by start time; the suffix keeps concurrent runs apart."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


class RunFolder:
    """The tables of one run under a shared output root."""

    def __init__(self, spark: SparkSession, root: str, run_id: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.run_id = run_id or new_run_id()

    def path(self, table: str) -> str:
        return f"{self.root}/runs/{self.run_id}/{table}"

    def write(self, df: DataFrame, table: str) -> DataFrame:
        """Write a table of this run and return it read back from storage."""
        overwrite(df, self.path(table))
        return self.spark.read.parquet(self.path(table))

    def read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(self.path(table))

    def commit(self, tables: list[str]) -> None:
        """Make the run visible; fails if this run was already committed."""
        record = self.spark.createDataFrame(
            [(self.run_id, tables)], "run_id string, tables array<string>")
        record.write.mode("errorifexists").json(f"{self.root}/_commits/{self.run_id}")


def latest_committed_run(spark: SparkSession, root: str) -> str | None:
    """The id of the most recently started committed run under ``root``."""
    try:
        commits = spark.read.schema("run_id string").json(f"{root.rstrip('/')}/_commits/*")
    except AnalysisException:
        return None
    row = commits.agg(F.max("run_id")).first()
    return row[0] if row else None


def read_published(spark: SparkSession, root: str, table: str) -> DataFrame:
    """A table of the latest committed run."""
    run_id = latest_committed_run(spark, root)
    if run_id is None:
        raise FileNotFoundError(f"no committed run under {root}")
    return RunFolder(spark, root, run_id).read(table)


# --- tables that grow by partitions ----------------------------------------------------------

def replace_partitions(df: DataFrame, path: str, *columns: str) -> None:
    """Write a table's rows, replacing only the partitions that ``df`` has rows for.

    Spark moves each partition into place whole, once all of them are written.
    """
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*columns).parquet(path))


def read_stored(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """A stored table with the given columns; empty before its first write."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
