"""Provider-to-site links derived from encounter observations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from provmesh.functions.address import EMPTY_SITE_ID, sql_site_id
from provmesh.sources.observations import LINK_RELATIONSHIP

LINK_COLUMNS = ["provider_npi", "practice_site_id", "relationship_type", "last_seen_source"]


def candidate_links(obs: DataFrame) -> DataFrame:
    """Every observation as a candidate ``provider_at`` link, NULL keys included."""
    return obs.select(F.col("npi").alias("provider_npi"), "practice_site_id",
                      F.lit(LINK_RELATIONSHIP).alias("relationship_type"),
                      F.col("src").alias("last_seen_source"))


def drop_null_link_keys(links: DataFrame) -> DataFrame:
    """Links need both keys; the site id is never NULL, the NPI may be."""
    return links.where(F.col("provider_npi").isNotNull() & F.col("practice_site_id").isNotNull())


def distinct_links(links: DataFrame) -> DataFrame:
    """One row per (NPI, site); the other columns are constant per feed.

    Distinct runs on the two keys and the source label only (a hash aggregate with
    map-side combining); the relationship type is a constant added afterwards.
    """
    return (links.select("provider_npi", "practice_site_id", "last_seen_source").distinct()
            .withColumn("relationship_type", F.lit(LINK_RELATIONSHIP)))


def provider_site_links(encounter_obs: DataFrame) -> DataFrame:
    """Distinct (NPI as written, site id) pairs over encounter observations with an NPI.

    Aggregated with a map-side partial step, so a provider or site holding a large share
    of encounters collapses to one row per map task before the shuffle.
    """
    return distinct_links(drop_null_link_keys(candidate_links(encounter_obs))).select(*LINK_COLUMNS)


def registry_site_candidates(registry_obs: DataFrame) -> DataFrame:
    """Per site id, how many distinct registry NPIs list it, and the NPI when only one does.

    The registry is reduced to one row per site before anything joins to it, so a
    building shared by many providers never multiplies encounter rows.
    """
    return (registry_obs.where(F.col("npi").isNotNull())
            .groupBy("practice_site_id")
            .agg(F.count_distinct("npi").alias("candidate_count"), F.min("npi").alias("only_npi"))
            .withColumn("only_npi", F.when(F.col("candidate_count") == 1, F.col("only_npi"))))


def address_fallback(encounter_rows: DataFrame, candidates: DataFrame) -> DataFrame:
    """How each encounter gets its provider: by NPI, by a unique registry address, or not.

    ``encounter_rows`` has record_id, received_ts, npi and practice_site_id. Encounters
    with an NPI keep it ('npi'); otherwise the site's registry candidates decide:
    exactly one gives 'address', several 'ambiguous', none 'none'. The empty site never
    matches. Only the NPI-less rows take part in the join.
    """
    has_npi = encounter_rows.where(F.col("npi").isNotNull()).select(
        "record_id", "received_ts", "practice_site_id", F.lit("npi").alias("match_method"),
        F.col("npi").alias("matched_npi"), F.lit(0).cast("bigint").alias("candidate_count"))
    no_npi = encounter_rows.where(F.col("npi").isNull())
    matchable = candidates.where(F.col("practice_site_id") != EMPTY_SITE_ID)
    joined = no_npi.join(matchable, "practice_site_id", "left")
    n = F.coalesce(F.col("candidate_count"), F.lit(0)).cast("bigint")
    method = F.when(n == 1, "address").when(n >= 2, "ambiguous").otherwise("none")
    fallback = joined.select("record_id", "received_ts", "practice_site_id",
                             method.alias("match_method"),
                             F.when(n == 1, F.col("only_npi")).alias("matched_npi"),
                             n.alias("candidate_count"))
    return has_npi.unionByName(fallback)


def ambiguous_queue(encounter_rows: DataFrame, registry_obs: DataFrame,
                    candidate_names: DataFrame) -> DataFrame:
    """Every candidate provider of each NPI-less encounter whose site fits several.

    One row per (encounter, candidate): the work list stewards review. Registry listings
    are de-duplicated to (site, NPI) and the site counts computed before the join.
    """
    listing = (registry_obs.where(F.col("npi").isNotNull()
                                  & (F.col("practice_site_id") != EMPTY_SITE_ID))
               .select("practice_site_id", F.col("npi").alias("candidate_npi")).distinct())
    counts = listing.groupBy("practice_site_id").agg(F.count(F.lit(1)).alias("candidate_count"))
    ambiguous = counts.where(F.col("candidate_count") >= 2).join(listing, "practice_site_id")
    enc = encounter_rows.where(F.col("npi").isNull()
                               & (F.col("practice_site_id") != EMPTY_SITE_ID))
    return (enc.join(ambiguous, "practice_site_id")
            .join(candidate_names, "candidate_npi", "left")
            .select("record_id", "received_ts", "practice_site_id", "treating_provider_name",
                    "candidate_npi", "candidate_name", "candidate_count"))


# --- reference SQL (DuckDB) --------------------------------------------------------------

_ENC_SITE = sql_site_id("encounter_location_address")

REGISTRY_CANDIDATES_SQL = f"""
cand AS (SELECT {sql_site_id('practice_address')} AS site, count(DISTINCT npi) AS n, min(npi) AS only_npi
         FROM npi_registry WHERE npi IS NOT NULL GROUP BY 1)"""

ADDRESS_FALLBACK_LINK_SQL = f"""
WITH {REGISTRY_CANDIDATES_SQL},
e AS (SELECT DISTINCT record_id, received_ts, treating_provider_npi AS npi, {_ENC_SITE} AS site FROM encounters)
SELECT e.record_id, e.received_ts, e.site AS practice_site_id,
       CASE WHEN e.npi IS NOT NULL THEN 'npi'
            WHEN e.site = '{EMPTY_SITE_ID}' OR coalesce(c.n, 0) = 0 THEN 'none'
            WHEN c.n = 1 THEN 'address' ELSE 'ambiguous' END AS match_method,
       CASE WHEN e.npi IS NOT NULL THEN e.npi
            WHEN e.site <> '{EMPTY_SITE_ID}' AND c.n = 1 THEN c.only_npi END AS matched_npi,
       CASE WHEN e.npi IS NOT NULL OR e.site = '{EMPTY_SITE_ID}' THEN 0 ELSE coalesce(c.n, 0) END AS candidate_count
FROM e LEFT JOIN cand c ON c.site = e.site"""

AMBIGUOUS_MATCH_QUEUE_SQL = f"""
WITH l AS (SELECT DISTINCT {sql_site_id('practice_address')} AS site, npi FROM npi_registry WHERE npi IS NOT NULL),
c AS (SELECT site, count(*) AS n FROM l GROUP BY site HAVING count(*) >= 2),
names AS (SELECT npi, first(provider_name ORDER BY row_id) FILTER (WHERE provider_name IS NOT NULL) AS nm
          FROM npi_registry GROUP BY npi),
e AS (SELECT DISTINCT record_id, received_ts, {_ENC_SITE} AS site, treating_provider_name FROM encounters
      WHERE treating_provider_npi IS NULL)
SELECT e.record_id, e.received_ts, e.site AS practice_site_id, e.treating_provider_name,
       l.npi AS candidate_npi, names.nm AS candidate_name, c.n AS candidate_count
FROM e JOIN c ON c.site = e.site JOIN l ON l.site = e.site LEFT JOIN names ON names.npi = l.npi
WHERE e.site <> '{EMPTY_SITE_ID}'"""

SITE_ID_SQL_FUNCTION_SQL = f"""
SELECT DISTINCT record_id, received_ts, {_ENC_SITE} AS practice_site_id FROM encounters"""
