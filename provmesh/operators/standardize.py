"""Address standardisation, the raw-to-standard site crosswalk and the standardised view."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from provmesh.functions.address import (STRIP_CHARS, sql_chars, sql_site_id,
                                        sql_standardized_fields, standardized_fields, word_bucket)
from provmesh.functions.npi import npi_luhn_ok, sql_npi_luhn_ok
from provmesh.operators.links import address_fallback, registry_site_candidates
from provmesh.operators.survivorship import first_non_null
from provmesh.session import reliable_checkpoint

def abbreviation_map(street_words: DataFrame) -> Column:
    """The list of street words as a constant for :func:`~provmesh.functions.address.abbreviate_words`.

    The list describes a language, so it doesn't grow with the addresses. Words are dealt into
    buckets by hash: a lookup reads a few words, however long the list.
    """
    count = street_words.count() // 16 + 1
    buckets = [{} for _ in range(count)]
    for r in street_words.select(word_bucket(F.col("word"), F.lit(count)).alias("bucket"), "word", "abbreviation").collect():
        buckets[r["bucket"]][r["word"]] = r["abbreviation"]
    return F.from_json(F.lit(json.dumps(buckets)), "array<map<string,string>>")


def with_standard_address(df: DataFrame, address: str, abbreviations: Column) -> DataFrame:
    """Adds std_line1, std_line2, std_city, std_state, std_postal and std_site_id."""
    return df.withColumns(standardized_fields(address, abbreviations))


def trimmed_valid_npi(c: Column) -> Column:
    """The NPI trimmed of white space, or NULL unless it passes the format and Luhn checks."""
    t = F.btrim(c, F.lit(STRIP_CHARS))
    return F.when(F.coalesce(npi_luhn_ok(t), F.lit(False)), t)


def site_crosswalk(pairs: DataFrame) -> DataFrame:
    """Distinct (raw site id, standard site id) with observation and variant counts."""
    counted = pairs.groupBy("practice_site_id", "std_site_id").agg(
        F.count(F.lit(1)).alias("observation_count"))
    variants = counted.groupBy("std_site_id").agg(F.count(F.lit(1)).alias("variants_in_std"))
    return counted.join(variants, "std_site_id").select(
        "practice_site_id", "std_site_id", "observation_count", "variants_in_std")


STD_FIELDS = {"practice_line1": "std_line1", "practice_line2": "std_line2",
              "practice_city": "std_city", "practice_state": "std_state",
              "practice_postal": "std_postal"}


def standardized_view(registry: DataFrame, encounters: DataFrame, abbreviations: Column) -> DataFrame:
    """The provider-site view with valid NPIs, standard addresses and address fallback."""
    return standardized_tables(registry, encounters, abbreviations)["view"]


def standardized_tables(registry: DataFrame, encounters: DataFrame, abbreviations: Column,
                        registry_order: tuple[str, str] = ("row_id", "CAST(NULL AS TIMESTAMP)"),
                        encounter_order: tuple[str, str] = ("record_id", "received_ts")) -> dict[str, DataFrame]:
    """``providers``, ``sites`` and ``view``: valid NPIs, standard addresses and address fallback.

    Registry rows are observed before encounters, and each by two expressions that tell its rows apart.
    Registry rows need a valid NPI; encounter NPIs that fail become NULL and such
    encounters are attributed by a unique registry provider at their standard site.
    Providers, sites and links are each one aggregation; the fallback joins encounters to
    a per-site candidate summary, never to raw registry rows.
    """
    reg = (with_standard_address(registry, "practice_address", abbreviations)
           .withColumn("npi", trimmed_valid_npi(F.col("npi")))
           .where(F.col("npi").isNotNull())
           .select(F.lit(0).alias("src_rank"),
                   F.struct(F.lit(0).alias("rank"), F.expr(registry_order[0]).alias("k0"),
                            F.expr(registry_order[1]).alias("k1")).alias("obs_order"),
                   "npi", "provider_name", F.col("primary_specialty").alias("specialty"),
                   F.col("practice_name").alias("site_name"),
                   F.col("std_site_id").alias("practice_site_id"), *STD_FIELDS.values()))
    enc = (with_standard_address(encounters, "encounter_location_address", abbreviations)
           .select(F.lit(1).alias("src_rank"),
                   F.struct(F.lit(1).alias("rank"), F.expr(encounter_order[0]).alias("k0"),
                            F.expr(encounter_order[1]).alias("k1")).alias("obs_order"),
                   trimmed_valid_npi(F.col("treating_provider_npi")).alias("npi"),
                   F.col("treating_provider_name").alias("provider_name"),
                   F.lit(None).cast("string").alias("specialty"),
                   F.col("encounter_location_name").alias("site_name"),
                   F.col("std_site_id").alias("practice_site_id"), *STD_FIELDS.values()))
    # Standardisation (regex and dictionary work on every row) feeds four aggregations;
    # it is computed once and kept in the reliable checkpoint folder.
    obs = reliable_checkpoint(reg.unionByName(enc))
    order = F.col("obs_order")
    is_reg = F.col("src_rank") == 0

    providers = (obs.where(F.col("npi").isNotNull()).groupBy(F.col("npi").alias("provider_npi"))
                 .agg(first_non_null(F.when(is_reg, F.col("provider_name")), order).alias("n1"),
                      first_non_null(F.when(~is_reg, F.col("provider_name")), order).alias("n2"),
                      first_non_null(F.when(is_reg, F.col("specialty")), order).alias("primary_specialty"))
                 .select("provider_npi", F.coalesce("n1", "n2").alias("canonical_provider_name"),
                         "primary_specialty"))
    sites = (obs.groupBy("practice_site_id")
             .agg(first_non_null(F.col("site_name"), order).alias("canonical_practice_name"),
                  *[first_non_null(F.col(src), order).alias(out) for out, src in STD_FIELDS.items()]))

    enc_rows = (obs.where(~is_reg)
                .select(order["k0"].alias("record_id"), order["k1"].alias("received_ts"), "npi", "practice_site_id")
                .distinct())
    matched = address_fallback(enc_rows, registry_site_candidates(obs.where(is_reg)))
    links = (matched.where(F.col("match_method").isin("npi", "address"))
             .groupBy(F.col("matched_npi").alias("provider_npi"), "practice_site_id")
             .agg(F.max("match_method").alias("link_method")))  # "npi" sorts after "address"
    view = (links.join(providers, "provider_npi", "left").join(sites, "practice_site_id", "left")
            .select("provider_npi", "canonical_provider_name", "primary_specialty",
                    "practice_site_id", "canonical_practice_name", *STD_FIELDS.keys(),
                    "link_method"))
    return {"providers": providers, "sites": sites, "view": view}



# --- reference SQL (DuckDB) --------------------------------------------------------------

_WORDS = "wm.m"
_WORDS_CTE = "(SELECT map(list(word), list(abbreviation)) AS m FROM street_words) wm"


def _std_select(struct_expr: str) -> str:
    return ", ".join(f"{e} AS {n}" for n, e in sql_standardized_fields(struct_expr, _WORDS).items())


STANDARDIZE_ADDRESS_SQL = f"""
SELECT 'NPI Registry' AS source_system, row_id, CAST(NULL AS TIMESTAMPTZ) AS received_ts,
       {_std_select('practice_address')}
FROM npi_registry, {_WORDS_CTE}
UNION ALL
SELECT DISTINCT 'InternalPatientSystem', record_id, received_ts, {_std_select('encounter_location_address')}
FROM encounters, {_WORDS_CTE}"""

SITE_ID_CROSSWALK_SQL = f"""
WITH o AS (
  SELECT {sql_site_id('practice_address')} AS practice_site_id,
         {sql_standardized_fields('practice_address', _WORDS)['std_site_id']} AS std_site_id
  FROM npi_registry, {_WORDS_CTE}
  UNION ALL
  SELECT {sql_site_id('encounter_location_address')},
         {sql_standardized_fields('encounter_location_address', _WORDS)['std_site_id']}
  FROM encounters, {_WORDS_CTE}),
c AS (SELECT practice_site_id, std_site_id, count(*) AS observation_count FROM o GROUP BY 1, 2)
SELECT practice_site_id, std_site_id, observation_count,
       count(*) OVER (PARTITION BY std_site_id) AS variants_in_std
FROM c"""

_TRIMMED = "trim({}, " + sql_chars(STRIP_CHARS) + ")"


def _valid(expr: str) -> str:
    t = _TRIMMED.format(expr)
    return f"CASE WHEN {sql_npi_luhn_ok(t)} THEN {t} END"


_REG_STD = sql_standardized_fields("practice_address", _WORDS)
_ENC_STD = sql_standardized_fields("encounter_location_address", _WORDS)

GOLD_VIEW_STANDARDIZED_SQL = f"""
WITH obs AS (
  SELECT * FROM (
    SELECT 0 AS src_rank, row_id AS o1, CAST(NULL AS TIMESTAMPTZ) AS o2, {_valid('npi')} AS npi,
           provider_name AS name, primary_specialty AS specialty, practice_name AS site_name,
           {_std_select('practice_address')}
    FROM npi_registry, {_WORDS_CTE}) WHERE npi IS NOT NULL
  UNION ALL
  SELECT 1, record_id, received_ts, {_valid('treating_provider_npi')}, treating_provider_name, NULL,
         encounter_location_name, {_std_select('encounter_location_address')}
  FROM encounters, {_WORDS_CTE}),
providers AS (
  SELECT npi,
         coalesce(first(name ORDER BY o1, o2) FILTER (WHERE name IS NOT NULL AND src_rank = 0),
                  first(name ORDER BY o1, o2) FILTER (WHERE name IS NOT NULL AND src_rank = 1)) AS canonical_provider_name,
         first(specialty ORDER BY o1) FILTER (WHERE specialty IS NOT NULL AND src_rank = 0) AS primary_specialty
  FROM obs WHERE npi IS NOT NULL GROUP BY npi),
sites AS (
  SELECT std_site_id,
         first(site_name ORDER BY src_rank, o1, o2) FILTER (WHERE site_name IS NOT NULL) AS canonical_practice_name,
         first(std_line1 ORDER BY src_rank, o1, o2) AS practice_line1,
         first(std_line2 ORDER BY src_rank, o1, o2) AS practice_line2,
         first(std_city ORDER BY src_rank, o1, o2) AS practice_city,
         first(std_state ORDER BY src_rank, o1, o2) AS practice_state,
         first(std_postal ORDER BY src_rank, o1, o2) AS practice_postal
  FROM obs GROUP BY std_site_id),
cand AS (
  SELECT std_site_id, count(DISTINCT npi) AS n, min(npi) AS only_npi
  FROM obs WHERE src_rank = 0 AND std_site_id <> '500fdcc0491c0a59' GROUP BY std_site_id),
enc AS (SELECT DISTINCT o1, o2, npi, std_site_id FROM obs WHERE src_rank = 1),
links AS (
  SELECT npi, std_site_id, 'npi' AS method FROM enc WHERE npi IS NOT NULL
  UNION ALL
  SELECT c.only_npi, e.std_site_id, 'address' FROM enc e JOIN cand c USING (std_site_id)
  WHERE e.npi IS NULL AND c.n = 1),
l AS (SELECT npi, std_site_id, max(method) AS link_method FROM links GROUP BY 1, 2)
SELECT l.npi AS provider_npi, p.canonical_provider_name, p.primary_specialty,
       l.std_site_id AS practice_site_id, s.canonical_practice_name, s.practice_line1, s.practice_line2,
       s.practice_city, s.practice_state, s.practice_postal, l.link_method
FROM l LEFT JOIN providers p USING (npi) LEFT JOIN sites s USING (std_site_id)"""
