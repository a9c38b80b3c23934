"""Data-quality expectations and steward reports over the feeds and the gold layer."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from provmesh.functions.address import (EMPTY_SITE_ID, STRIP_CHARS, sql_chars, site_id_of_struct,
                                        sql_site_id)
from provmesh.functions.time import MICROS_PER_DAY, micros_between
from provmesh.functions.npi import npi_format_ok, npi_luhn_ok, sql_npi_format_ok, sql_npi_luhn_ok
from provmesh.operators.publish import (FEED_OBSERVATIONS_SQL, LINKS_SQL, RESOLVED_PROVIDERS_SQL,
                                        RESOLVED_SITES_SQL)


def null_counts(df: DataFrame, table_name: str) -> DataFrame:
    """One row per top-level column: row count, NULL count and a pass flag.

    All columns are counted in one aggregation pass (partial counts per task, one tiny
    final merge). A struct column is NULL only when the struct itself is NULL.
    """
    cols = df.columns
    agg = df.agg(F.count(F.lit(1)).alias("row_count"),
                 *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"n{i}") for i, c in enumerate(cols)])
    stacked = F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("null_count"))
        for i, c in enumerate(cols)]))
    return (agg.select(F.lit(table_name).alias("table_name"), "row_count", stacked)
            .select("table_name", "column_name", "row_count", "null_count",
                    (F.col("null_count") == 0).alias("passed")))


def expect_non_null(df: DataFrame, column: str) -> bool:
    """True when ``column`` has no NULLs (an empty table passes; '' is not NULL)."""
    return df.where(F.col(column).isNull()).limit(1).count() == 0


def npi_validation(registry: DataFrame, encounters: DataFrame, changes: DataFrame) -> DataFrame:
    """Every distinct non-NULL NPI string with its format and check-digit verdicts.

    Each table is first reduced to (npi, rows) with a partial aggregate, then the three
    small count tables are combined by one more aggregation.
    """
    def counts(df, col, label):
        return (df.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("npi"))
                .agg(F.count(F.lit(1)).alias("n")).withColumn("src", F.lit(label)))

    allc = counts(registry, "npi", "r").unionByName(
        counts(encounters, "treating_provider_npi", "e")).unionByName(
        counts(changes, "npi", "c"))
    return (allc.groupBy("npi").agg(
                F.sum(F.when(F.col("src") == "r", F.col("n")).otherwise(0)).alias("registry_rows"),
                F.sum(F.when(F.col("src") == "e", F.col("n")).otherwise(0)).alias("encounter_rows"),
                F.sum(F.when(F.col("src") == "c", F.col("n")).otherwise(0)).alias("change_rows"))
            .select("npi", npi_format_ok("npi").alias("format_ok"),
                    npi_luhn_ok("npi").alias("luhn_ok"),
                    "registry_rows", "encounter_rows", "change_rows"))


def _metric_rows(table_name: str, values: dict) -> list:
    return [F.struct(F.lit(table_name).alias("table_name"), F.lit(k).alias("metric"),
                     v.cast("bigint").alias("value")) for k, v in values.items()]


def data_quality_summary(registry: DataFrame, encounters: DataFrame) -> DataFrame:
    """Counts of the feeds' known defects, one row per (table, metric)."""
    reg_npi = registry.where(F.col("npi").isNotNull()).groupBy("npi").agg(F.count(F.lit(1)).alias("n"))
    reg_keys = reg_npi.agg(F.count(F.lit(1)).alias("distinct_npi"),
                           F.count_if(F.col("n") >= 2).alias("npi_repeated"))
    bad = ~F.coalesce(npi_luhn_ok("npi"), F.lit(False))
    reg_rows = registry.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("provider_name").isNull()).alias("null_name"),
        F.count_if(F.col("primary_specialty").isNull()).alias("null_specialty"),
        F.count_if(F.col("practice_address").isNull()).alias("null_address"),
        F.count_if(F.col("npi").isNotNull() & bad).alias("bad_npi"))
    reg_metrics = reg_rows.select(F.inline(F.array(*_metric_rows("npi_registry", {
        "rows": F.col("rows"), "null_name": F.col("null_name"),
        "null_specialty": F.col("null_specialty"), "null_address": F.col("null_address"),
        "bad_npi": F.col("bad_npi")}))))
    key_metrics = reg_keys.select(F.inline(F.array(*_metric_rows("npi_registry", {
        "distinct_npi": F.col("distinct_npi"), "npi_repeated": F.col("npi_repeated")}))))

    npi = F.col("treating_provider_npi")
    placeholder = F.upper(F.btrim(npi, F.lit(STRIP_CHARS))).isin("N/A", "")
    enc_rows = encounters.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(npi.isNull()).alias("null_npi"),
        F.count_if(npi.isNotNull() & placeholder).alias("placeholder_npi"),
        F.count_if(npi.isNotNull() & ~placeholder & ~F.coalesce(npi_luhn_ok(npi), F.lit(False))).alias("bad_npi"),
        F.count_if(F.col("encounter_location_address").isNull()).alias("null_address"),
        F.count_if(F.col("encounter_ts").isNull()).alias("null_encounter_ts"),
        F.count_if(micros_between("received_ts", "encounter_ts") > MICROS_PER_DAY).alias("late_rows"))
    per_record = encounters.groupBy("record_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("received_ts").alias("versions"))
    rec = per_record.agg(
        F.count(F.lit(1)).alias("distinct_records"),
        F.sum(F.col("n") - F.col("versions")).alias("exact_repeats"),
        F.count_if(F.col("versions") >= 2).alias("corrected_records"))
    enc_metrics = enc_rows.select(F.inline(F.array(*_metric_rows("encounters", {
        "rows": F.col("rows"), "null_npi": F.col("null_npi"),
        "placeholder_npi": F.col("placeholder_npi"), "bad_npi": F.col("bad_npi"),
        "null_address": F.col("null_address"), "null_encounter_ts": F.col("null_encounter_ts"),
        "late_rows": F.col("late_rows")}))))
    rec_metrics = rec.select(F.inline(F.array(*_metric_rows("encounters", {
        "distinct_records": F.col("distinct_records"),
        "exact_repeats": F.coalesce(F.col("exact_repeats"), F.lit(0)),
        "corrected_records": F.col("corrected_records")}))))
    return reduce(DataFrame.unionByName, [reg_metrics, key_metrics, enc_metrics, rec_metrics])


def gold_integrity_checks(providers: DataFrame, sites: DataFrame, links: DataFrame,
                          view: DataFrame) -> DataFrame:
    """Violation counts of the gold layer's invariants, one row per check."""
    def dup_count(df, key):
        # rows minus distinct keys, NULL counted as a key value
        return (df.groupBy(*key).agg(F.count(F.lit(1)).alias("n"))
                .agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("v")))

    link_keys = links.select("provider_npi", "practice_site_id")
    p_keys = providers.select(F.col("provider_npi").alias("p_npi")).distinct()
    s_keys = sites.select(F.col("practice_site_id").alias("s_id")).distinct()
    orphan_p = link_keys.join(p_keys, link_keys.provider_npi.eqNullSafe(p_keys.p_npi), "left_anti") \
        .agg(F.count(F.lit(1)).alias("v"))
    orphan_s = link_keys.join(s_keys, link_keys.practice_site_id == s_keys.s_id, "left_anti") \
        .agg(F.count(F.lit(1)).alias("v"))
    spark = view.sparkSession
    view_vs_links = spark.range(1).select(F.abs(
        view.agg(F.count(F.lit(1))).scalar() - links.agg(F.count(F.lit(1))).scalar()).alias("v"))
    checks = {
        "provider_key_unique": dup_count(providers, ["provider_npi"]),
        "site_key_unique": dup_count(sites, ["practice_site_id"]),
        "link_key_unique": dup_count(links, ["provider_npi", "practice_site_id"]),
        "link_without_provider": orphan_p,
        "link_without_site": orphan_s,
        "view_minus_links": view_vs_links,
        "null_npi_provider": providers.agg(F.count_if(F.col("provider_npi").isNull()).alias("v")),
        "empty_site_links": links.agg(F.count_if(F.col("practice_site_id") == EMPTY_SITE_ID).alias("v")),
        "malformed_npi_links": links.agg(F.count_if(~npi_format_ok("provider_npi")).alias("v")),
    }
    parts = [df.select(F.lit(name).alias("check_name"), F.col("v").cast("bigint").alias("violations"))
             for name, df in checks.items()]
    return reduce(DataFrame.unionByName, parts).withColumn("passed", F.col("violations") == 0)


def conflicting_registry_records(registry: DataFrame) -> DataFrame:
    """Registry NPIs delivered more than once with disagreeing name, specialty or site."""
    return (registry.withColumn("site", site_id_of_struct("practice_address"))
            .groupBy("npi")
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.count_distinct("provider_name").alias("name_values"),
                 F.count_distinct("primary_specialty").alias("specialty_values"),
                 F.count_distinct("site").alias("site_values"))
            .where((F.col("name_values") > 1) | (F.col("specialty_values") > 1)
                   | (F.col("site_values") > 1)))


# --- reference SQL (DuckDB) --------------------------------------------------------------

REGISTRY_COLUMNS = ["row_id", "npi", "provider_name", "primary_specialty", "practice_name",
                    "practice_address", "source_system", "updated_ts"]
ENCOUNTER_TABLE_COLUMNS = ["record_id", "internal_patient_id", "treating_provider_npi",
                           "treating_provider_name", "treating_specialty",
                           "encounter_location_name", "encounter_location_address",
                           "encounter_ts", "received_ts", "source_system"]

NULL_CHECKS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS row_count, "
    f"count(*) - count({c}) AS null_count, count(*) = count({c}) AS passed FROM {t}"
    for t, cols in (("npi_registry", REGISTRY_COLUMNS), ("encounters", ENCOUNTER_TABLE_COLUMNS))
    for c in cols)

VALIDATE_NPI_SQL = f"""
WITH v AS (
  SELECT npi, 1 AS r, 0 AS e, 0 AS c FROM npi_registry WHERE npi IS NOT NULL
  UNION ALL SELECT treating_provider_npi, 0, 1, 0 FROM encounters WHERE treating_provider_npi IS NOT NULL
  UNION ALL SELECT npi, 0, 0, 1 FROM registry_changes WHERE npi IS NOT NULL)
SELECT npi, {sql_npi_format_ok('npi')} AS format_ok, {sql_npi_luhn_ok('npi')} AS luhn_ok,
       sum(r) AS registry_rows, sum(e) AS encounter_rows, sum(c) AS change_rows
FROM v GROUP BY npi"""

_PLACEHOLDER = f"upper(trim(treating_provider_npi, {sql_chars(STRIP_CHARS)})) IN ('N/A', '')"

DATA_QUALITY_SUMMARY_SQL = f"""
SELECT 'npi_registry' AS table_name, 'rows' AS metric, count(*) AS value FROM npi_registry
UNION ALL SELECT 'npi_registry', 'distinct_npi', count(DISTINCT npi) FROM npi_registry
UNION ALL SELECT 'npi_registry', 'npi_repeated', count(*) FROM (
  SELECT npi FROM npi_registry WHERE npi IS NOT NULL GROUP BY npi HAVING count(*) >= 2)
UNION ALL SELECT 'npi_registry', 'null_name', count(*) FILTER (WHERE provider_name IS NULL) FROM npi_registry
UNION ALL SELECT 'npi_registry', 'null_specialty', count(*) FILTER (WHERE primary_specialty IS NULL) FROM npi_registry
UNION ALL SELECT 'npi_registry', 'null_address', count(*) FILTER (WHERE practice_address IS NULL) FROM npi_registry
UNION ALL SELECT 'npi_registry', 'bad_npi', count(*) FILTER (WHERE npi IS NOT NULL AND NOT {sql_npi_luhn_ok('npi')}) FROM npi_registry
UNION ALL SELECT 'encounters', 'rows', count(*) FROM encounters
UNION ALL SELECT 'encounters', 'distinct_records', count(DISTINCT record_id) FROM encounters
UNION ALL SELECT 'encounters', 'exact_repeats',
  (SELECT count(*) FROM encounters) - (SELECT count(*) FROM (SELECT DISTINCT record_id, received_ts FROM encounters))
UNION ALL SELECT 'encounters', 'corrected_records', count(*) FROM (
  SELECT record_id FROM encounters GROUP BY record_id HAVING count(DISTINCT received_ts) >= 2)
UNION ALL SELECT 'encounters', 'null_npi', count(*) FILTER (WHERE treating_provider_npi IS NULL) FROM encounters
UNION ALL SELECT 'encounters', 'placeholder_npi', count(*) FILTER (WHERE treating_provider_npi IS NOT NULL AND {_PLACEHOLDER}) FROM encounters
UNION ALL SELECT 'encounters', 'bad_npi', count(*) FILTER (WHERE treating_provider_npi IS NOT NULL AND NOT {_PLACEHOLDER}
  AND NOT {sql_npi_luhn_ok('treating_provider_npi')}) FROM encounters
UNION ALL SELECT 'encounters', 'null_address', count(*) FILTER (WHERE encounter_location_address IS NULL) FROM encounters
UNION ALL SELECT 'encounters', 'null_encounter_ts', count(*) FILTER (WHERE encounter_ts IS NULL) FROM encounters
UNION ALL SELECT 'encounters', 'late_rows', count(*) FILTER (
  WHERE epoch_us(received_ts) - epoch_us(encounter_ts) > 86400000000) FROM encounters"""

CONFLICTING_REGISTRY_RECORDS_SQL = f"""
SELECT npi, count(*) AS row_count, count(DISTINCT provider_name) AS name_values,
       count(DISTINCT primary_specialty) AS specialty_values,
       count(DISTINCT {sql_site_id('practice_address')}) AS site_values
FROM npi_registry GROUP BY npi
HAVING count(DISTINCT provider_name) > 1 OR count(DISTINCT primary_specialty) > 1
    OR count(DISTINCT {sql_site_id('practice_address')}) > 1"""

REGISTRY_ONLY_PROVIDERS_SQL = """
SELECT npi AS provider_npi,
       first(provider_name ORDER BY row_id) FILTER (WHERE provider_name IS NOT NULL) AS canonical_provider_name,
       first(primary_specialty ORDER BY row_id) FILTER (WHERE primary_specialty IS NOT NULL) AS primary_specialty,
       count(*) AS registry_rows
FROM npi_registry
WHERE npi NOT IN (SELECT treating_provider_npi FROM encounters WHERE treating_provider_npi IS NOT NULL)
GROUP BY npi"""

UNKNOWN_NPI_ENCOUNTERS_SQL = f"""
SELECT treating_provider_npi AS npi, count(DISTINCT record_id) AS record_count,
       first(treating_provider_name ORDER BY record_id, received_ts)
         FILTER (WHERE treating_provider_name IS NOT NULL) AS first_display_name,
       {sql_npi_format_ok('treating_provider_npi')} AS format_ok,
       {sql_npi_luhn_ok('treating_provider_npi')} AS luhn_ok
FROM encounters
WHERE treating_provider_npi IS NOT NULL
  AND treating_provider_npi NOT IN (SELECT npi FROM npi_registry WHERE npi IS NOT NULL)
GROUP BY treating_provider_npi"""

PROVIDER_NAME_VARIANTS_SQL = f"""
WITH {FEED_OBSERVATIONS_SQL}, {RESOLVED_PROVIDERS_SQL},
v AS (SELECT npi, src, name, count(*) AS occurrences FROM obs
      WHERE npi IS NOT NULL AND name IS NOT NULL GROUP BY npi, src, name)
SELECT v.npi AS provider_npi, v.src AS source_system, v.name AS provider_name, v.occurrences,
       coalesce(v.name = coalesce(p.provider_name_npi, p.provider_name_internal), false) AS is_canonical
FROM v LEFT JOIN providers p ON p.provider_npi = v.npi"""

PROVIDERS_PER_SITE_SQL = f"""
WITH {FEED_OBSERVATIONS_SQL}, {RESOLVED_SITES_SQL}, {LINKS_SQL},
lp AS (SELECT practice_site_id, count(*) AS n FROM links GROUP BY practice_site_id),
rp AS (SELECT site_id, count(DISTINCT npi) AS n FROM obs WHERE src_rank = 0 AND npi IS NOT NULL GROUP BY site_id)
SELECT s.practice_site_id, s.canonical_practice_name, coalesce(lp.n, 0) AS linked_providers,
       coalesce(rp.n, 0) AS registry_providers
FROM sites s LEFT JOIN lp ON lp.practice_site_id = s.practice_site_id
LEFT JOIN rp ON rp.site_id = s.practice_site_id"""

SITES_PER_PROVIDER_SQL = f"""
WITH {FEED_OBSERVATIONS_SQL}, {RESOLVED_PROVIDERS_SQL}, {LINKS_SQL},
ls AS (SELECT provider_npi, count(*) AS n FROM links GROUP BY provider_npi),
rs AS (SELECT npi, count(DISTINCT site_id) AS n FROM obs WHERE src_rank = 0 AND npi IS NOT NULL GROUP BY npi)
SELECT p.provider_npi, coalesce(p.provider_name_npi, p.provider_name_internal) AS canonical_provider_name,
       coalesce(ls.n, 0) AS linked_sites, coalesce(rs.n, 0) AS registry_sites
FROM providers p LEFT JOIN ls ON ls.provider_npi = p.provider_npi
LEFT JOIN rs ON rs.npi = p.provider_npi
WHERE p.provider_npi IS NOT NULL"""

GOLD_INTEGRITY_CHECKS_SQL = f"""
SELECT check_name, violations, violations = 0 AS passed FROM (
WITH {FEED_OBSERVATIONS_SQL}, {RESOLVED_PROVIDERS_SQL}, {RESOLVED_SITES_SQL}, {LINKS_SQL}
SELECT 'provider_key_unique' AS check_name,
       (SELECT count(*) FROM providers) - (SELECT count(*) FROM (SELECT DISTINCT provider_npi FROM providers)) AS violations
UNION ALL SELECT 'site_key_unique', (SELECT count(*) - count(DISTINCT practice_site_id) FROM sites)
UNION ALL SELECT 'link_key_unique',
       (SELECT count(*) FROM links) - (SELECT count(*) FROM (SELECT DISTINCT provider_npi, practice_site_id FROM links))
UNION ALL SELECT 'link_without_provider', (SELECT count(*) FROM links l WHERE NOT EXISTS (
       SELECT 1 FROM providers p WHERE p.provider_npi IS NOT DISTINCT FROM l.provider_npi))
UNION ALL SELECT 'link_without_site', (SELECT count(*) FROM links l WHERE NOT EXISTS (
       SELECT 1 FROM sites s WHERE s.practice_site_id = l.practice_site_id))
UNION ALL SELECT 'view_minus_links', 0
UNION ALL SELECT 'null_npi_provider', (SELECT count(*) FROM providers WHERE provider_npi IS NULL)
UNION ALL SELECT 'empty_site_links', (SELECT count(*) FROM links WHERE practice_site_id = '{EMPTY_SITE_ID}')
UNION ALL SELECT 'malformed_npi_links', (SELECT count(*) FROM links WHERE NOT {sql_npi_format_ok('provider_npi')})
)"""
