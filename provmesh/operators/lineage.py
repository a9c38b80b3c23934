"""Lineage: source stamps, time-based first and last seen, documented provider columns."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from provmesh.operators.publish import FEED_OBSERVATIONS_SQL, RESOLVED_SITES_TABLE_SQL
from provmesh.operators.resolve import site_attributes
from provmesh.operators.survivorship import first_non_null, first_non_null_with
from provmesh.sources.observations import ENCOUNTERS, LINK_RELATIONSHIP


def lineage_stamp(df: DataFrame, source_label: Column, run_date: dt.date) -> DataFrame:
    """First and last seen source set to the row's own source; ingest date fixed per run."""
    return df.withColumns({"first_seen_source": source_label,
                           "last_seen_source": source_label,
                           "ingest_date": F.lit(run_date).cast("date")})


def _seen(ts: Column, rank: Column, src: Column) -> list[Column]:
    """Earliest source (registry wins ties) and latest source (encounters win ties)."""
    when_timed = F.when(ts.isNotNull(), F.struct(ts.alias("t"), rank.alias("r")))
    return [F.min_by(src, when_timed).alias("first_seen_source"),
            F.min(ts).alias("first_seen_ts"),
            F.max_by(src, when_timed).alias("last_seen_source"),
            F.max(ts).alias("last_seen_ts")]


def first_last_seen(obs: DataFrame) -> DataFrame:
    """Which source saw each provider and each site first and last, and when.

    Every timed observation emits two entity rows (its provider and its site), so one
    scan and one aggregation cover both entity types.
    """
    entities = F.inline(F.array(
        F.struct(F.lit("provider").alias("entity_type"), F.col("npi").alias("entity_key")),
        F.struct(F.lit("site").alias("entity_type"), F.col("practice_site_id").alias("entity_key"))))
    rows = (obs.where(F.col("event_ts").isNotNull())
            .select("src", "src_rank", "event_ts", entities)
            .where(F.col("entity_key").isNotNull()))
    return (rows.groupBy("entity_type", "entity_key")
            .agg(*_seen(F.col("event_ts"), F.col("src_rank"), F.col("src"))))


def documented_providers(obs: DataFrame, run_ts: dt.datetime, preferred_rank: int = 0) -> DataFrame:
    """Gold providers with every documented column, in one aggregation per NPI.

    Name: registry-preferred survivorship. Specialty: first non-NULL over feeds in
    preference order, with the feed that supplied it. First/last seen: time-based, over
    observations with a time. Validity: start at the run time, end open.
    """
    preferred = F.col("src_rank") == preferred_rank
    order = F.col("obs_order")
    spec = first_non_null_with(F.col("specialty"), F.col("src"), order)
    return (obs.where(F.col("npi").isNotNull())
            .groupBy(F.col("npi").alias("provider_npi"))
            .agg(first_non_null(F.when(preferred, F.col("provider_name")), order).alias("n1"),
                 first_non_null(F.when(~preferred, F.col("provider_name")), order).alias("n2"),
                 spec.alias("spec"),
                 *_seen(F.col("event_ts"), F.col("src_rank"), F.col("src")))
            .select("provider_npi",
                    F.coalesce("n1", "n2").alias("canonical_provider_name"),
                    F.col("spec.value").alias("primary_specialty"),
                    F.col("spec.extra").alias("specialty_source"),
                    "first_seen_source", "first_seen_ts", "last_seen_source", "last_seen_ts",
                    F.lit(run_ts).cast("timestamp").alias("record_start_ts"),
                    F.lit(None).cast("timestamp").alias("record_end_ts")))


SEEN_COLUMNS = ["first_seen_source", "first_seen_ts", "last_seen_source", "last_seen_ts"]


def documented_sites(obs: DataFrame) -> DataFrame:
    """Gold sites with name, address, and the sources that saw them first and last, in one aggregation."""
    return obs.groupBy("practice_site_id").agg(
        *site_attributes(), *_seen(F.col("event_ts"), F.col("src_rank"), F.col("src")))


def documented_links(obs: DataFrame, link_rank: int = ENCOUNTERS.rank) -> DataFrame:
    """Gold links with their type and the sources that saw them first and last.

    Only the feed with ``link_rank`` creates links; the others add to the times of links that it has.
    """
    return (obs.where(F.col("npi").isNotNull())
            .groupBy(F.col("npi").alias("provider_npi"), "practice_site_id")
            .agg(F.max(F.col("src_rank") == link_rank).alias("linked"),
                 *_seen(F.col("event_ts"), F.col("src_rank"), F.col("src")))
            .where("linked")
            .select("provider_npi", "practice_site_id", F.lit(LINK_RELATIONSHIP).alias("relationship_type"),
                    *SEEN_COLUMNS))


# --- reference SQL (DuckDB) --------------------------------------------------------------

FIRST_LAST_SEEN_SQL = f"""
WITH {FEED_OBSERVATIONS_SQL},
e AS (SELECT 'provider' AS entity_type, npi AS entity_key, src, src_rank, ts FROM obs
      WHERE ts IS NOT NULL AND npi IS NOT NULL
      UNION ALL
      SELECT 'site', site_id, src, src_rank, ts FROM obs WHERE ts IS NOT NULL)
SELECT entity_type, entity_key,
       first(src ORDER BY ts, src_rank) AS first_seen_source, min(ts) AS first_seen_ts,
       first(src ORDER BY ts DESC, src_rank DESC) AS last_seen_source, max(ts) AS last_seen_ts
FROM e GROUP BY entity_type, entity_key"""

SPECIALTY_FALLBACK_SQL = f"""
WITH {FEED_OBSERVATIONS_SQL}
SELECT npi AS provider_npi,
       first(specialty ORDER BY src_rank, o1, o2) FILTER (WHERE specialty IS NOT NULL) AS primary_specialty,
       first(src ORDER BY src_rank, o1, o2) FILTER (WHERE specialty IS NOT NULL) AS specialty_source
FROM obs GROUP BY npi"""

CANONICAL_PROVIDERS_DOCUMENTED_SQL = f"""
WITH {FEED_OBSERVATIONS_SQL}
SELECT npi AS provider_npi,
       coalesce(first(name ORDER BY o1, o2) FILTER (WHERE name IS NOT NULL AND src_rank = 0),
                first(name ORDER BY o1, o2) FILTER (WHERE name IS NOT NULL AND src_rank = 1))
         AS canonical_provider_name,
       first(specialty ORDER BY src_rank, o1, o2) FILTER (WHERE specialty IS NOT NULL) AS primary_specialty,
       first(src ORDER BY src_rank, o1, o2) FILTER (WHERE specialty IS NOT NULL) AS specialty_source,
       first(src ORDER BY ts, src_rank) FILTER (WHERE ts IS NOT NULL) AS first_seen_source,
       min(ts) AS first_seen_ts,
       first(src ORDER BY ts DESC, src_rank DESC) FILTER (WHERE ts IS NOT NULL) AS last_seen_source,
       max(ts) AS last_seen_ts,
       TIMESTAMPTZ '2025-01-15 00:00:00+00' AS record_start_ts,
       CAST(NULL AS TIMESTAMPTZ) AS record_end_ts
FROM obs WHERE npi IS NOT NULL GROUP BY npi"""

CANONICAL_SITES_DOCUMENTED_SQL = f"""
SELECT s.* EXCLUDE (last_seen_source), f.first_seen_source, f.first_seen_ts, f.last_seen_source, f.last_seen_ts
FROM ({RESOLVED_SITES_TABLE_SQL}) s
LEFT JOIN ({FIRST_LAST_SEEN_SQL}) f ON f.entity_type = 'site' AND f.entity_key = s.practice_site_id"""

CANONICAL_LINKS_DOCUMENTED_SQL = f"""
WITH {FEED_OBSERVATIONS_SQL}
SELECT npi AS provider_npi, site_id AS practice_site_id, 'provider_at' AS relationship_type,
       first(src ORDER BY ts, src_rank) FILTER (WHERE ts IS NOT NULL) AS first_seen_source, min(ts) AS first_seen_ts,
       first(src ORDER BY ts DESC, src_rank DESC) FILTER (WHERE ts IS NOT NULL) AS last_seen_source,
       max(ts) AS last_seen_ts
FROM obs WHERE npi IS NOT NULL GROUP BY npi, site_id HAVING max(src_rank) = 1"""
