"""Stored tables kept up to date batch by batch, safe to stop and restart at any point.

Each batch is a partition of a plain Parquet table, so a batch that is merged again replaces only
itself. Readers combine the partitions by key with an aggregate that doesn't depend on their order
("latest event per key", "earliest and latest time per link"). One run at a time may merge into a table.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from provmesh.functions.address import site_id_of_struct
from provmesh.functions.time import utc_date
from provmesh.operators.history import (current_registry, latest_events, registry_events, scd2_versions)
from provmesh.sources.jsonl import parse_lines
from provmesh.sources.storage import read_stored, replace_partitions

LANDING_PARTS = 4  # most parts in which waiting files land
CHANGE_BATCHES_AT_ONCE = 13  # a quarter of weekly deliveries, when many wait
MERGED = "batch string, size long, step int, columns string"


class BatchTable:
    """A Parquet table with a partition per batch, and beside it a small table of merged batches.

    A batch is noted there with its size after its rows are stored. A stop in between makes the next
    run merge the batch again. A batch that has grown since (rows that came late) is pending again.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        noted = read_stored(spark, f"{self.root}/merged", MERGED).orderBy("step").collect()  # a short row per batch
        self.sizes = {row["batch"]: row["size"] for row in noted}
        self.step = noted[-1]["step"] + 1 if noted else 1
        columns = [row["columns"] for row in noted if row["columns"]]
        self.schema = T.StructType.fromJson(json.loads(columns[-1])) if columns else None

    def pending(self, batches: dict[str, int]) -> dict[str, int]:
        """The batches not merged yet, or merged with another size, in the given order."""
        return {name: size for name, size in batches.items() if self.sizes.get(name) != size}

    def read(self) -> DataFrame | None:
        """All stored rows, not yet combined; None before the first merge."""
        return read_stored(self.spark, f"{self.root}/rows", self.schema).drop("batch") if self.schema else None

    def merge(self, rows: DataFrame, batches: dict[str, int]) -> None:
        """Store the rows of some batches, in the partitions that a column ``batch`` names or else in one."""
        if "batch" not in rows.columns:
            rows = rows.withColumn("batch", F.lit(f"step {self.step}"))
        replace_partitions(rows, f"{self.root}/rows", "batch")
        self.schema = rows.schema
        noted = [(name, size, self.step, None if at else rows.schema.json()) for at, (name, size) in enumerate(batches.items())]
        self.spark.createDataFrame(noted, MERGED).coalesce(1).write.mode("append").parquet(f"{self.root}/merged")
        self.sizes.update(batches)
        self.step += 1


def in_groups(batches: dict[str, int], at_once: int) -> Iterator[dict[str, int]]:
    """The batches in order, at most ``at_once`` together."""
    items = list(batches.items())
    for start in range(0, len(items), at_once):
        yield dict(items[start:start + at_once])


def batch_sizes(df: DataFrame, batch) -> dict[str, int]:
    """Rows per batch, in batch order. One short row per batch (a week or a day) reaches the driver."""
    counts = df.groupBy(batch.alias("batch")).count().where("batch IS NOT NULL").orderBy("batch")
    return {str(row["batch"]): row["count"] for row in counts.collect()}


# --- the registry, merged by change batches -------------------------------------------------

def pending_events(table: BatchTable, registry: DataFrame, changes: DataFrame, at_once: int = CHANGE_BATCHES_AT_ONCE):
    """(batches, their events): first the registry extract, then the waiting change batches in order.

    A regular run finds one new batch. Only a run with many to catch up on takes several together.
    """
    for extract in in_groups(table.pending({"extract": registry.count()}), 1):
        yield extract, registry_events(registry, changes.limit(0))
    for batches in in_groups(table.pending(batch_sizes(changes, F.col("batch_id"))), at_once):
        delivered = changes.where(F.col("batch_id").isin([int(name) for name in batches]))  # reaches the scan
        yield batches, registry_events(registry.limit(0), delivered)


def merge_registry_batches(spark: SparkSession, registry: DataFrame, changes: DataFrame,
                           root: str) -> DataFrame:
    """Current registry kept by merging change batches in batch_id order.

    The stored table holds the last event per NPI and merge, deletes included, so a change that
    arrives late never overwrites a newer record.
    """
    table = BatchTable(spark, root)
    for batches, events in pending_events(table, registry, changes):
        table.merge(latest_events(events), batches)
    return current_registry(latest_events(table.read()))


VERSION_COLUMNS = ["npi", "provider_name", "primary_specialty", "practice_name", "practice_address",
                   "record_start_ts", "record_end_ts", "is_current", "opened_by"]


def newest_history(stored: DataFrame) -> DataFrame:
    """Each event once, and for each NPI the versions of the last merge that touched it."""
    events = stored.where(F.col("part") == "event").dropDuplicates(["npi", "opened_by"])
    last = F.max("merged_in").over(Window.partitionBy("npi"))
    versions = (stored.where(F.col("part") == "version").withColumn("_last", last)
                .where(F.col("merged_in") == F.col("_last")).drop("_last"))
    return events.unionByName(versions)


def merge_scd2_batches(spark: SparkSession, registry: DataFrame, changes: DataFrame,
                       root: str) -> DataFrame:
    """The type-2 history kept by merging the extract, then change batches in batch_id order.

    The stored table keeps events and versions. A batch adds its own events and the versions of the
    NPIs that it touches, derived from all their events, so late events land in the right place.
    """
    table = BatchTable(spark, root)
    for batches, events in pending_events(table, registry, changes):
        stored = table.read()
        known = events
        if stored is not None:
            touched = events.select(F.col("npi").alias("_npi")).distinct()
            earlier = stored.where(F.col("part") == "event").select(events.columns)
            known = (earlier.join(touched, earlier.npi.eqNullSafe(touched["_npi"]), "left_semi")
                     .unionByName(events).dropDuplicates(["npi", "opened_by"]))
        rows = (events.withColumn("part", F.lit("event"))
                .unionByName(scd2_versions(known).withColumn("part", F.lit("version")), allowMissingColumns=True)
                .withColumn("merged_in", F.lit(table.step)))
        table.merge(rows, batches)
    return newest_history(table.read()).where(F.col("part") == "version").select(*VERSION_COLUMNS)


# --- enriched links, merged by receipt day -------------------------------------------------

LINK_KEY = ["provider_npi", "practice_site_id"]


def link_facts(encounters: DataFrame, *keep: str) -> DataFrame:
    """What some encounters say about links: a row per link, record and patient, with first and last times."""
    facts = encounters.where(F.col("treating_provider_npi").isNotNull()).select(
        F.col("treating_provider_npi").alias("provider_npi"),
        site_id_of_struct("encounter_location_address").alias("practice_site_id"),
        "record_id", "internal_patient_id", "encounter_ts", "received_ts", *keep)
    return facts.groupBy(*LINK_KEY, "record_id", "internal_patient_id", *keep).agg(
        F.min("encounter_ts").alias("first_encounter_ts"), F.max("encounter_ts").alias("last_encounter_ts"),
        F.min("received_ts").alias("first_received_ts"), F.max("received_ts").alias("last_received_ts"))


def links_of_facts(facts: DataFrame) -> DataFrame:
    """The enriched link table: times, records and patients of each link."""
    return facts.groupBy(*LINK_KEY).agg(
        F.min("first_encounter_ts").alias("first_encounter_ts"),
        F.max("last_encounter_ts").alias("last_encounter_ts"),
        F.count_distinct("record_id").alias("record_count"),
        F.count_distinct("internal_patient_id").alias("patient_count"),
        F.min("first_received_ts").alias("first_received_ts"),
        F.max("last_received_ts").alias("last_received_ts"))


def merge_link_days(spark: SparkSession, encounters: DataFrame, root: str) -> DataFrame:
    """The enriched link table, merged from encounters by UTC receipt day.

    Each day is a partition, merged when it is new or has grown. A daily run thus writes one day; a
    run with many days to catch up on takes a month's worth at a time.
    """
    table = BatchTable(spark, root)
    day = utc_date("received_ts")
    for days in in_groups(table.pending(batch_sizes(encounters, day)), 31):
        # the time range reaches the scan; the list of days drops merged days in between
        start, end = (F.lit(f"{d}T00:00:00Z").cast("timestamp") for d in (min(days), max(days)))
        received = F.col("received_ts")
        rows = encounters.where((received >= start) & (received < end + F.expr("INTERVAL 24 HOURS"))
                                & day.cast("string").isin(list(days)))
        table.merge(link_facts(rows.withColumn("batch", day.cast("string")), "batch"), days)
    stored = table.read()
    return links_of_facts(link_facts(encounters.limit(0)) if stored is None else stored)


# --- resumable ingest of delivered files -----------------------------------------------------

def ingest_deliveries(spark: SparkSession, lines: DataFrame, root: str) -> DataFrame:
    """Land each delivered file once, by the date in its path; a rerun lands the files that are missing.

    A file is a partition of the landed table, readable and unreadable lines together, and becomes
    visible whole. So the table itself is the record of landed files, whenever a run stops. However many
    days wait, they land in a few parts, each a single pass over the lines, and a stop costs at most one part.
    """
    parsed = parse_lines(lines)
    landed = read_stored(spark, root, parsed.schema)
    files = landed.select(F.col("file_name").alias("landed")).distinct()
    waiting = lines.join(files, F.col("file_name").eqNullSafe(F.col("landed")), "left_anti")
    date = F.coalesce(F.regexp_extract("file_name", "dt=([^/]*)", 1), F.lit(""))
    days = [row["date"] for row in waiting.select(date.alias("date")).distinct().orderBy("date").collect()]  # short rows
    at_once = math.ceil(len(days) / LANDING_PARTS)
    for start in range(0, len(days), max(at_once, 1)):
        part = days[start:start + at_once]
        rows = parse_lines(waiting.where(date.between(part[0], part[-1])))
        replace_partitions(rows.hint("rebalance", "file_name"), root, "file_name")  # few files per delivery
    return read_stored(spark, root, parsed.schema)
