"""Pairs of standardised sites that are probably one place."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from provmesh.functions.address import sql_standardized_fields, standardized_fields

FIELDS = ["std_line1", "std_line2", "std_city", "std_state", "std_postal"]


def standard_sites(registry: DataFrame, encounters: DataFrame, abbreviations: Column) -> DataFrame:
    """Every standardised site with its address fields and number of records.

    Registry rows count each, and encounter deliveries once, however often they were repeated.
    """
    def rows(df, address, *key):
        columns = [c.alias(n) for n, c in standardized_fields(address, abbreviations).items()]
        return df.select(*key, *columns)

    listed = rows(registry, "practice_address").groupBy("std_site_id", *FIELDS).count()
    seen = (rows(encounters, "encounter_location_address", "record_id", "received_ts").distinct()
            .groupBy("std_site_id", *FIELDS).count())
    return (listed.unionByName(seen).groupBy("std_site_id")
            .agg(*[F.min(f).alias(f) for f in FIELDS], F.sum("count").alias("records")))


def _place_keys(city: Column, postal: Column) -> Column:
    """Keys of which two sites of one town share at least one."""
    return F.array_compact(F.array(F.when(city != "", F.concat(F.lit("city:"), city)),
                                   F.when(postal != "", F.concat(F.lit("postal:"), postal))))


def site_merge_candidates(sites: DataFrame) -> DataFrame:
    """Pairs of sites with the same street line and state whose other parts don't contradict.

    City and postal code are equal or missing on one side, and one of them is equal. The units are
    equal but for points, or end in the same word where one is written with '#'. Sites only meet
    when they share street, place and unit, so a tower of many suites forms no pairs of its own.
    """
    unit = F.replace("std_line2", F.lit("."), F.lit(""))
    number = F.replace(F.element_at(F.split("std_line2", " "), -1), F.lit("#"), F.lit(""))
    keyed = (sites.where("std_line1 <> ''")
             .select("std_site_id", "records", "std_line1", "std_state", "std_city", "std_postal", "std_line2",
                     unit.alias("unit"), number.alias("number"))
             .withColumn("place", F.explode(_place_keys(F.col("std_city"), F.col("std_postal"))))
             .withColumn("unit_key", F.explode(F.array_compact(F.array(
                 F.concat(F.lit("unit:"), "unit"),
                 F.when(F.col("number") != "", F.concat(F.lit("number:"), "number")))))))
    a, b = keyed.alias("a"), keyed.alias("b")

    def same(column):
        return F.col(f"a.{column}") == F.col(f"b.{column}")

    def fits(column):
        return same(column) | (F.col(f"a.{column}") == "") | (F.col(f"b.{column}") == "")

    hash_sign = F.contains("a.std_line2", F.lit("#")) | F.contains("b.std_line2", F.lit("#"))
    return (a.join(b, same("std_line1") & same("std_state") & same("place") & same("unit_key")
                   & (F.col("a.std_site_id") < F.col("b.std_site_id")))
            .where(fits("std_city") & fits("std_postal")
                   & (same("unit") | (hash_sign & same("number") & (F.col("a.number") != ""))))
            .select(F.col("a.std_site_id").alias("site_a"), F.col("b.std_site_id").alias("site_b"),
                    F.col("a.records").alias("records_a"), F.col("b.records").alias("records_b"))
            .distinct())


# --- reference SQL (DuckDB) --------------------------------------------------------------

def _sql_fields(address: str) -> str:
    return ", ".join(f"{e} AS {n}" for n, e in sql_standardized_fields(address, "wm.m").items())


SITE_MERGE_CANDIDATES_SQL = f"""
WITH wm AS (SELECT map(list(word), list(abbreviation)) AS m FROM street_words),
r AS (SELECT {_sql_fields('practice_address')} FROM npi_registry, wm
      UNION ALL
      SELECT * EXCLUDE (record_id, received_ts) FROM (
        SELECT DISTINCT record_id, received_ts, {_sql_fields('encounter_location_address')} FROM encounters, wm)),
s AS (SELECT *, count(*) AS n, string_split(std_line2, ' ')[-1] AS last_word FROM r WHERE std_line1 <> '' GROUP BY ALL)
SELECT a.std_site_id AS site_a, b.std_site_id AS site_b, a.n AS records_a, b.n AS records_b
FROM s a JOIN s b ON a.std_line1 = b.std_line1 AND a.std_state = b.std_state AND a.std_site_id < b.std_site_id
WHERE (a.std_city = b.std_city OR '' IN (a.std_city, b.std_city))
  AND (a.std_postal = b.std_postal OR '' IN (a.std_postal, b.std_postal))
  AND (a.std_city = b.std_city AND a.std_city <> '' OR a.std_postal = b.std_postal AND a.std_postal <> '')
  AND (replace(a.std_line2, '.', '') = replace(b.std_line2, '.', '')
       OR contains(a.std_line2 || b.std_line2, '#') AND replace(a.last_word, '#', '') = replace(b.last_word, '#', '')
          AND replace(a.last_word, '#', '') <> '')"""
