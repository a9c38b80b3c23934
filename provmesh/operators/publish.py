"""Publishing silver tables as gold tables and the flat provider-site view."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from provmesh.functions.address import sql_display_field, sql_site_id

VIEW_COLUMNS = ["provider_npi", "canonical_provider_name", "primary_specialty",
                "practice_site_id", "canonical_practice_name", "practice_line1",
                "practice_line2", "practice_city", "practice_state", "practice_postal",
                "source_system"]


def gold_providers(providers: DataFrame) -> DataFrame:
    return providers.select("provider_npi", "canonical_provider_name", "primary_specialty",
                            F.col("last_seen_source").alias("source_system"))


def gold_sites(sites: DataFrame) -> DataFrame:
    return sites.select("practice_site_id", "canonical_practice_name", "practice_line1",
                        "practice_line2", "practice_city", "practice_state", "practice_postal",
                        F.col("last_seen_source").alias("source_system"))


def gold_xref(links: DataFrame) -> DataFrame:
    return links.select("provider_npi", "practice_site_id", "relationship_type",
                        F.col("last_seen_source").alias("source_system"))


def gold_view(links: DataFrame, providers: DataFrame, sites: DataFrame) -> DataFrame:
    """One row per link with the provider's and the site's resolved attributes.

    Both dimensions are unique on their key, so the view has exactly one row per link.
    No join strategy is forced: both dimensions grow with the data, and adaptive execution
    switches to a broadcast only when the runtime size allows it. The site id comes from
    the link, so an orphan link would still show its key.
    """
    p = providers.select("provider_npi", "canonical_provider_name", "primary_specialty")
    s = sites.select("practice_site_id", "canonical_practice_name", "practice_line1",
                     "practice_line2", "practice_city", "practice_state", "practice_postal")
    return (links.select("provider_npi", "practice_site_id",
                         F.col("last_seen_source").alias("source_system"))
            .join(p, "provider_npi", "left")
            .join(s, "practice_site_id", "left")
            .select(*VIEW_COLUMNS))


def with_audit_columns(df: DataFrame, ingest_date: dt.date, build_id: str) -> DataFrame:
    """Adds the run's ``ingest_date`` and ``build_id``, fixed once for the whole run."""
    return df.withColumns({"ingest_date": F.lit(ingest_date).cast("date"),
                           "build_id": F.lit(build_id)})


def with_validity_columns(df: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Adds type-2 validity columns: start at the run time, end open (NULL)."""
    return df.withColumns({"record_start_ts": F.lit(run_ts).cast("timestamp"),
                           "record_end_ts": F.lit(None).cast("timestamp")})


# Reference SQL (DuckDB) for the provider, site and link tables and the flat view over the
# stored registry and encounter tables: first non-NULL values in observation order.
FEED_OBSERVATIONS_SQL = f"""
obs AS (
  SELECT *, {sql_site_id('a')} AS site_id FROM (
    SELECT 0 AS src_rank, row_id AS o1, CAST(NULL AS TIMESTAMPTZ) AS o2, 'NPI Registry' AS src,
           npi, provider_name AS name, primary_specialty AS specialty,
           practice_name AS site_name, practice_address AS a, updated_ts AS ts
    FROM npi_registry
    UNION ALL
    SELECT 1, record_id, received_ts, 'InternalPatientSystem', treating_provider_npi,
           treating_provider_name, treating_specialty, encounter_location_name,
           encounter_location_address, encounter_ts
    FROM encounters))"""

RESOLVED_PROVIDERS_SQL = """
providers AS (
  SELECT npi AS provider_npi,
         first(name ORDER BY o1, o2) FILTER (WHERE name IS NOT NULL AND src_rank = 0) AS provider_name_npi,
         first(name ORDER BY o1, o2) FILTER (WHERE name IS NOT NULL AND src_rank = 1) AS provider_name_internal,
         first(specialty ORDER BY o1) FILTER (WHERE specialty IS NOT NULL AND src_rank = 0) AS specialty_npi,
         max(src) AS last_seen_source
  FROM obs GROUP BY npi)"""

RESOLVED_SITES_SQL = f"""
sites AS (
  SELECT site_id AS practice_site_id,
         first(site_name ORDER BY src_rank, o1, o2) FILTER (WHERE site_name IS NOT NULL) AS canonical_practice_name,
         first({sql_display_field('a.line1')} ORDER BY src_rank, o1, o2) FILTER (WHERE a.line1 IS NOT NULL) AS practice_line1,
         first({sql_display_field('a.line2')} ORDER BY src_rank, o1, o2) FILTER (WHERE a.line2 IS NOT NULL) AS practice_line2,
         first({sql_display_field('a.city')} ORDER BY src_rank, o1, o2) FILTER (WHERE a.city IS NOT NULL) AS practice_city,
         first({sql_display_field('a.state')} ORDER BY src_rank, o1, o2) FILTER (WHERE a.state IS NOT NULL) AS practice_state,
         first({sql_display_field('a.postal_code')} ORDER BY src_rank, o1, o2) FILTER (WHERE a.postal_code IS NOT NULL) AS practice_postal,
         max(src) AS last_seen_source
  FROM obs GROUP BY site_id)"""

LINKS_SQL = """
links AS (
  SELECT DISTINCT npi AS provider_npi, site_id AS practice_site_id,
         'provider_at' AS relationship_type, 'InternalPatientSystem' AS last_seen_source
  FROM obs WHERE src_rank = 1 AND npi IS NOT NULL)"""

GOLD_VIEW_SQL = f"""
WITH {FEED_OBSERVATIONS_SQL}, {RESOLVED_PROVIDERS_SQL}, {RESOLVED_SITES_SQL}, {LINKS_SQL}
SELECT l.provider_npi, coalesce(p.provider_name_npi, p.provider_name_internal) AS canonical_provider_name,
       p.specialty_npi AS primary_specialty, l.practice_site_id, s.canonical_practice_name,
       s.practice_line1, s.practice_line2, s.practice_city, s.practice_state, s.practice_postal,
       l.last_seen_source AS source_system
FROM links l
LEFT JOIN providers p ON p.provider_npi IS NOT DISTINCT FROM l.provider_npi
LEFT JOIN sites s ON s.practice_site_id = l.practice_site_id"""

RESOLVED_PROVIDERS_TABLE_SQL = f"""
WITH {FEED_OBSERVATIONS_SQL}, {RESOLVED_PROVIDERS_SQL}
SELECT provider_npi, provider_name_npi, provider_name_internal, specialty_npi, last_seen_source,
       coalesce(provider_name_npi, provider_name_internal) AS canonical_provider_name,
       specialty_npi AS primary_specialty
FROM providers"""

RESOLVED_SITES_TABLE_SQL = f"""
WITH {FEED_OBSERVATIONS_SQL}, {RESOLVED_SITES_SQL}
SELECT * FROM sites"""

PROVIDER_SITE_LINKS_SQL = f"""
WITH {FEED_OBSERVATIONS_SQL}, {LINKS_SQL}
SELECT * FROM links"""
