"""Clinicians known only by a name at a site: encounters without a usable NPI, grouped for review."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from provmesh.functions.address import (EMPTY_SITE_ID, STRIP_CHARS, sql_chars, sql_standardized_fields,
                                        standardized_fields)
from provmesh.functions.names import sql_telling_words, telling_words
from provmesh.functions.npi import sql_npi_luhn_ok
from provmesh.operators.activity import current_encounters
from provmesh.operators.standardize import trimmed_valid_npi
from provmesh.session import reliable_checkpoint


def fuller_names(names: DataFrame) -> DataFrame:
    """``site``, ``words`` and ``full_words`` for each name that is part of exactly one full name at its site.

    ``names`` holds distinct ``site`` and ``words``. A name is full if no other name there has all its
    words and more. Each name looks for fuller ones only under its rarest word at the site, so a
    surname that many share there meets just the names that hold it.
    """
    held = names.select("site", F.explode("words").alias("word"), "words")
    counts = held.groupBy("site", "word").agg(F.count(F.lit(1)).alias("names"))
    rarest = (held.join(counts, ["site", "word"]).groupBy("site", "words")
              .agg(F.min_by("word", F.struct("names", "word")).alias("word")))
    within = reliable_checkpoint(
        rarest.join(held.withColumnRenamed("words", "full_words"), ["site", "word"])
        .where((F.size("full_words") > F.size("words")) & (F.size(F.array_except("words", "full_words")) == 0))
        .select("site", "words", "full_words"))
    partial = within.select("site", F.col("words").alias("full_words")).distinct()
    return (within.join(partial, ["site", "full_words"], "left_anti").groupBy("site", "words")
            .agg(F.count(F.lit(1)).alias("fits"), F.min("full_words").alias("full_words"))
            .where("fits = 1").drop("fits"))


def pseudo_providers(encounters: DataFrame, abbreviations: Column) -> DataFrame:
    """Current encounters lacking a usable NPI, grouped by the words of the clinician's name and the site.

    A shorter name joins the one full name at its site that holds all its words: "Dr. Lee" joins
    "Lee, Ann", but stays apart if "Lee, Bo" is there too. Encounters without a name or an address
    are left out, as nothing tells their clinicians apart.
    """
    rows = (current_encounters(encounters, "internal_patient_id", "treating_provider_npi", "treating_provider_name",
                               "encounter_location_address")
            .where(trimmed_valid_npi(F.col("treating_provider_npi")).isNull())
            .select(F.col("internal_patient_id").alias("patient"), F.col("treating_provider_name").alias("name"),
                    telling_words("treating_provider_name").alias("words"),
                    standardized_fields("encounter_location_address", abbreviations)["std_site_id"].alias("site"))
            .where((F.size("words") > 0) & (F.col("site") != EMPTY_SITE_ID))
            .groupBy("site", "words", "name", "patient").agg(F.count(F.lit(1)).alias("encounters")))
    rows = reliable_checkpoint(rows)
    return (rows.join(fuller_names(rows.select("site", "words").distinct()), ["site", "words"], "left")
            .groupBy(F.col("site").alias("std_site_id"),
                     F.array_join(F.coalesce("full_words", "words"), " ").alias("name_words"))
            .agg(F.array_sort(F.collect_set("name")).alias("spellings"), F.sum("encounters").alias("encounter_count"),
                 F.count_distinct("patient").alias("patient_count")))


# --- reference SQL (DuckDB) --------------------------------------------------------------

PSEUDO_PROVIDER_CLUSTERS_SQL = f"""
WITH wm AS (SELECT map(list(word), list(abbreviation)) AS m FROM street_words),
cur AS (SELECT DISTINCT ON (record_id) * FROM encounters ORDER BY record_id, received_ts DESC),
e AS (SELECT internal_patient_id AS patient, treating_provider_name AS name,
             {sql_telling_words('treating_provider_name')} AS words,
             {sql_standardized_fields('encounter_location_address', 'wm.m')['std_site_id']} AS site
      FROM cur, wm
      WHERE NOT coalesce({sql_npi_luhn_ok(f'trim(treating_provider_npi, {sql_chars(STRIP_CHARS)})')}, false)),
named AS (SELECT * FROM e WHERE len(words) > 0 AND site <> '{EMPTY_SITE_ID}'),
sets AS (SELECT DISTINCT site, words FROM named),
full_sets AS (SELECT * FROM sets s WHERE NOT EXISTS (
    SELECT 1 FROM sets t WHERE t.site = s.site AND t.words <> s.words AND list_has_all(t.words, s.words))),
target AS (SELECT s.site, s.words, CASE WHEN count(*) = 1 THEN any_value(f.words) ELSE s.words END AS full_words
           FROM sets s JOIN full_sets f ON f.site = s.site AND list_has_all(f.words, s.words) GROUP BY s.site, s.words)
SELECT site AS std_site_id, array_to_string(full_words, ' ') AS name_words,
       list_sort(list(DISTINCT name)) AS spellings, count(*) AS encounter_count, count(DISTINCT patient) AS patient_count
FROM named JOIN target USING (site, words) GROUP BY 1, 2"""
