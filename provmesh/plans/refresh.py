"""Full refresh from delivered JSON Lines to bronze, silver and gold in one Spark job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from provmesh.plans.gold import GOLD_TABLES, build_gold
from provmesh.plans.ingest import BRONZE_TABLES, QUARANTINE_TABLE, ingest_both
from provmesh.plans.silver import SILVER_TABLES, build_silver
from provmesh.sources.observations import ENCOUNTERS, REGISTRY
from provmesh.sources.storage import RunFolder, latest_committed_run, read_stored

WITHDRAWN = "withdrawn_files"
# Within each feed, delivered lines are observed in (file, line number) order.
REGISTRY_LINES = REGISTRY.with_order("file_name", "line_no").with_event_time(None)
ENCOUNTER_LINES = ENCOUNTERS.with_order("file_name", "line_no")


def end_to_end(spark: SparkSession, lines: DataFrame, output_root: str,
               run_id: str | None = None) -> DataFrame:
    """Ingest both feeds, resolve silver, publish gold, then commit the run as a whole.

    Every table of the run lands under its own run folder and becomes visible only
    through the final commit record, so a failure at any step leaves the previously
    committed run in place. Returns the gold view of this run.
    """
    run = RunFolder(spark, output_root, run_id)
    bronze = ingest_both(run, lines)
    return _publish(run, bronze["registry"], bronze["encounters"])


def _publish(run: RunFolder, registry: DataFrame, encounters: DataFrame, *more_tables: str) -> DataFrame:
    """Resolve silver and gold from a run's bronze tables, and commit the run."""
    silver = build_silver(run, registry, encounters, REGISTRY_LINES, ENCOUNTER_LINES)
    gold = build_gold(run, silver)
    run.commit([*BRONZE_TABLES.values(), QUARANTINE_TABLE, *SILVER_TABLES, *GOLD_TABLES, *more_tables])
    return gold["gold_hcp_view"]


def withdraw_deliveries(spark: SparkSession, files: DataFrame, output_root: str) -> DataFrame:
    """Take delivered files (``file_name``) back out of all published tables, as if they had never come.

    The lines of all other files are taken over as they were read, and silver and gold are resolved
    from them anew, since any of them may have lost the claim that decided. The new run replaces the
    published one when it is committed, so a stop before leaves everything as it was. ``withdrawn_files``
    lists all files withdrawn so far.
    """
    published = RunFolder(spark, output_root, latest_committed_run(spark, output_root))
    before = read_stored(spark, published.path(WITHDRAWN), "file_name string")
    run = RunFolder(spark, output_root)
    withdrawn = run.write(before.union(files.select("file_name")).distinct(), WITHDRAWN)
    kept = {t: run.write(published.read(t).join(withdrawn, "file_name", "left_anti").select(published.read(t).columns), t)
            for t in [*BRONZE_TABLES.values(), QUARANTINE_TABLE]}
    return _publish(run, kept[BRONZE_TABLES["registry"]], kept[BRONZE_TABLES["encounters"]], WITHDRAWN)
