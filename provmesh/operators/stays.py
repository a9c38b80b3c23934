"""Providers that seem to be at two sites at once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from provmesh.functions.address import EMPTY_SITE_ID, sql_standardized_fields, standardized_fields
from provmesh.functions.npi import sql_npi_luhn_ok
from provmesh.functions.time import MICROS_PER_DAY, MICROS_PER_HOUR
from provmesh.operators.activity import current_encounters
from provmesh.operators.site_pairs import SITE_MERGE_CANDIDATES_SQL
from provmesh.operators.standardize import _TRIMMED, trimmed_valid_npi


def standard_visits(encounters: DataFrame, abbreviations: Column) -> DataFrame:
    """Current encounters with a time and a real site: provider_npi (NULL unless valid), encounter_ts, std_site_id."""
    site = standardized_fields("encounter_location_address", abbreviations)["std_site_id"]
    return (current_encounters(encounters, "treating_provider_npi", "encounter_ts", "encounter_location_address")
            .where(F.col("encounter_ts").isNotNull())
            .select(trimmed_valid_npi(F.col("treating_provider_npi")).alias("provider_npi"), "encounter_ts",
                    site.alias("std_site_id")).where(F.col("std_site_id") != EMPTY_SITE_ID))


def stays(visits: DataFrame, gap_hours: int = 4) -> DataFrame:
    """Runs of one provider's visits at one site without a longer gap, with their first and last instant.

    Visits of the same ``gap_hours`` of the clock are always one run, so only one row for each of these
    stretches is put in order, however busy a site is.
    """
    gap = gap_hours * MICROS_PER_HOUR
    at = F.unix_micros("encounter_ts")
    runs = (visits.where(F.col("provider_npi").isNotNull())
            .groupBy("provider_npi", "std_site_id", F.floor(at / gap).alias("stretch"))
            .agg(F.min(at).alias("first"), F.max(at).alias("last")))
    order = Window.partitionBy("provider_npi", "std_site_id").orderBy("stretch")
    new = F.coalesce(F.col("first") - F.lag("last").over(order) > gap, F.lit(True))
    return (runs.withColumn("new", new.cast("int")).withColumn("stay", F.sum("new").over(order))
            .groupBy("provider_npi", "std_site_id", "stay").agg(F.min("first").alias("first"), F.max("last").alias("last")))


def overlapping_stays(stays: DataFrame, same_place: DataFrame) -> DataFrame:
    """Stays of one provider at different sites that share an instant, one row per two stays.

    Stays meet by the day, and two are compared on the day on which the later one starts. Pairs of
    sites in ``same_place`` (site_a, site_b) are left out.
    """
    def day(micros: Column) -> Column:
        return F.floor(micros / MICROS_PER_DAY)

    daily = stays.withColumn("day", F.explode(F.sequence(day(F.col("first")), day(F.col("last")))))
    a, b = (daily.select("provider_npi", "day", F.col("std_site_id").alias(f"site_{side}"), F.col("first").alias(f"first_{side}"),
                         F.col("last").alias(f"last_{side}")) for side in "ab")
    start, end = F.greatest("first_a", "first_b"), F.least("last_a", "last_b")
    return (a.join(b, ["provider_npi", "day"])
            .where((F.col("site_a") < F.col("site_b")) & (start <= end) & (F.col("day") == day(start)))
            .join(same_place, ["site_a", "site_b"], "left_anti")
            .select("provider_npi", "site_a", "site_b", F.timestamp_micros(start).alias("overlap_start"),
                    F.timestamp_micros(end).alias("overlap_end")))


# --- reference SQL (DuckDB) --------------------------------------------------------------

VISITS_SQL = f"""
words AS (SELECT map(list(word), list(abbreviation)) AS m FROM street_words),
cur AS (SELECT DISTINCT ON (record_id) * FROM encounters ORDER BY record_id, received_ts DESC),
visits AS (
  SELECT {_TRIMMED.format('treating_provider_npi')} AS npi, encounter_ts AS seen,
         {sql_standardized_fields('encounter_location_address', 'words.m')['std_site_id']} AS site
  FROM cur, words WHERE encounter_ts IS NOT NULL)"""

PROVIDER_OVERLAPPING_STAYS_SQL = f"""
WITH same_place AS ({SITE_MERGE_CANDIDATES_SQL}), {VISITS_SQL},
v AS (SELECT *, coalesce(epoch_us(seen) - epoch_us(lag(seen) OVER w) > 4 * 3600000000, true) AS new
      FROM visits WHERE site <> '{EMPTY_SITE_ID}' AND {sql_npi_luhn_ok('npi')} WINDOW w AS (PARTITION BY npi, site ORDER BY seen)),
r AS (SELECT *, sum(new::INT) OVER (PARTITION BY npi, site ORDER BY seen) AS stay FROM v),
s AS (SELECT npi, site, stay, min(seen) AS a, max(seen) AS b FROM r GROUP BY ALL)
SELECT x.npi AS provider_npi, x.site AS site_a, y.site AS site_b, greatest(x.a, y.a) AS overlap_start, least(x.b, y.b) AS overlap_end
FROM s x JOIN s y ON x.npi = y.npi AND x.site < y.site AND x.a <= y.b AND y.a <= x.b
WHERE NOT EXISTS (FROM same_place p WHERE p.site_a = x.site AND p.site_b = y.site)"""
