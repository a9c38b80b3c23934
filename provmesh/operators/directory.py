"""Registry entries that no longer fit where providers see their patients."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from provmesh.functions.address import EMPTY_SITE_ID, sql_standardized_fields, standardized_fields
from provmesh.functions.npi import sql_npi_luhn_ok
from provmesh.operators.history import REGISTRY_UPSERT_SQL
from provmesh.operators.site_pairs import SITE_MERGE_CANDIDATES_SQL, site_merge_candidates, standard_sites
from provmesh.operators.standardize import _TRIMMED, trimmed_valid_npi
from provmesh.operators.stays import VISITS_SQL, standard_visits


def stale_addresses(registry: DataFrame, current: DataFrame, encounters: DataFrame, abbreviations: Column,
                    run_time: dt.datetime, days: int = 180) -> DataFrame:
    """Providers that lately saw patients only at sites other than those that the registry lists.

    ``current`` is the registry as it stands now. Sites that are probably the same place as a listed
    one count as listed. Encounters are summed up per provider and site before they meet the registry.
    """
    site = standardized_fields("practice_address", abbreviations)["std_site_id"]
    listed = (current.select(trimmed_valid_npi(F.col("npi")).alias("provider_npi"), site.alias("std_site_id"))
              .where(F.col("provider_npi").isNotNull() & (F.col("std_site_id") != EMPTY_SITE_ID)).distinct())
    known = registry.select("practice_address").unionByName(current.select("practice_address"))
    pairs = site_merge_candidates(standard_sites(known, encounters, abbreviations)).select("site_a", "site_b")
    near = pairs.union(pairs.select("site_b", "site_a")).toDF("std_site_id", "other")
    accepted = (listed.union(listed.join(near, "std_site_id").select("provider_npi", "other")).distinct()
                .withColumn("is_listed", F.lit(True)))
    end = F.lit(run_time).cast("timestamp")
    recent = (standard_visits(encounters, abbreviations)
              .where(F.col("provider_npi").isNotNull() & (F.col("encounter_ts") < end)
                     & (F.col("encounter_ts") >= end - F.make_dt_interval(F.lit(days))))
              .groupBy("provider_npi", "std_site_id").agg(F.count(F.lit(1)).alias("n")))
    busiest = F.min_by(F.struct("std_site_id", "n"), F.struct(-F.col("n"), F.col("std_site_id")))
    return (recent.join(accepted, ["provider_npi", "std_site_id"], "left").groupBy("provider_npi")
            .agg(F.sum("n").alias("encounter_count"), F.count(F.lit(1)).alias("site_count"), busiest.alias("busiest"),
                 F.max("is_listed").alias("at_listed"))
            .where(F.col("at_listed").isNull()).join(listed, "provider_npi", "left_semi")
            .select("provider_npi", "encounter_count", "site_count", F.col("busiest.std_site_id").alias("busiest_site_id"),
                    F.col("busiest.n").alias("busiest_count")))


# --- reference SQL (DuckDB) --------------------------------------------------------------

_PAIRS_SQL = SITE_MERGE_CANDIDATES_SQL.replace(
    "FROM npi_registry, wm",
    "FROM (SELECT practice_address FROM npi_registry UNION ALL SELECT practice_address FROM upserted), wm")

STALE_REGISTRY_ADDRESSES_SQL = f"""
WITH upserted AS ({REGISTRY_UPSERT_SQL}), pairs AS ({_PAIRS_SQL}), {VISITS_SQL},
listed AS (
  SELECT DISTINCT npi, site FROM (
    SELECT {_TRIMMED.format('npi')} AS npi, {sql_standardized_fields('practice_address', 'words.m')['std_site_id']} AS site
    FROM upserted, words) WHERE {sql_npi_luhn_ok('npi')} AND site <> '{EMPTY_SITE_ID}'),
accepted AS (
  SELECT * FROM listed UNION SELECT npi, site_b FROM listed JOIN pairs ON site = site_a
  UNION SELECT npi, site_a FROM listed JOIN pairs ON site = site_b),
c AS (
  SELECT npi, site, count(*) AS n FROM visits
  WHERE {sql_npi_luhn_ok('npi')} AND site <> '{EMPTY_SITE_ID}' AND seen < TIMESTAMPTZ '2025-01-01 00:00:00+00'
    AND seen >= TIMESTAMPTZ '2025-01-01 00:00:00+00' - INTERVAL 4320 HOURS GROUP BY ALL)
SELECT npi AS provider_npi, sum(n)::BIGINT AS encounter_count, count(*) AS site_count,
       first(site ORDER BY n DESC, site) AS busiest_site_id, max(n) AS busiest_count
FROM c WHERE npi IN (SELECT npi FROM listed) AND npi NOT IN (SELECT c.npi FROM c JOIN accepted a ON a.npi = c.npi AND a.site = c.site)
GROUP BY npi"""
