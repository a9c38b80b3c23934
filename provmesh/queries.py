"""Named jobs over a folder of the project's tables.

Each function takes a session and the folder holding the tables (``npi_registry``,
``encounters``, ``registry_changes``, ``feed_lines``, ``match_reviews``, ``street_words``
as Parquet) and returns the job's result as a DataFrame. Jobs that write tables keep them
under the folder that the session setting ``provmesh.output.root`` names.
"""

from __future__ import annotations

import datetime as _dt
import secrets as _secrets
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from provmesh import session as SE
from provmesh.functions import address as AD
from provmesh.functions import npi as NPI
from provmesh.functions import sql_functions as SQLF
from provmesh.functions.address import (normalized_fields, site_id_of_struct, sql_display_field,
                                        sql_site_id)
from provmesh.operators import activity as A
from provmesh.operators import attribution as AT
from provmesh.operators import directory as DI
from provmesh.operators import history as H
from provmesh.operators import lineage as LN
from provmesh.operators import links as L
from provmesh.operators import matching as M
from provmesh.operators import networks as NW
from provmesh.operators import patients as PT
from provmesh.operators import pseudo_providers as PP
from provmesh.operators import publish as P
from provmesh.operators import quality as QA
from provmesh.operators import resolve as R
from provmesh.operators import site_pairs as SP
from provmesh.operators import site_volume as SVOL
from provmesh.operators import standardize as ST
from provmesh.operators import stays as SY
from provmesh.operators import survivorship as SV
from provmesh.plans import gold as PG
from provmesh.plans import gold_refresh as GR
from provmesh.plans import incremental as INC
from provmesh.plans import refresh as RF
from provmesh.plans import silver as PS
from provmesh.sources import observations as O
from provmesh.sources import storage as STG
from provmesh.sources import tables as T


# --- per-record views ------------------------------------------------------------------

def record_rows(registry: DataFrame, encounters: DataFrame, registry_cols: list,
                encounter_cols: list) -> DataFrame:
    """One row per registry row and per distinct encounter delivery (record_id, received_ts).

    Copies of one delivery are identical, so the encounter side is de-duplicated on the
    narrow projection only, never on whole rows.
    """
    reg = registry.select(F.lit(O.REGISTRY_LABEL).alias("source_system"), "row_id",
                          F.lit(None).cast("timestamp").alias("received_ts"), *registry_cols)
    enc = encounters.select(F.lit(O.ENCOUNTER_LABEL).alias("source_system"),
                            F.col("record_id").alias("row_id"), "received_ts",
                            *encounter_cols).distinct()
    return reg.unionByName(enc)


def site_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Practice site id of every registry record and every encounter delivery."""
    return record_rows(
        T.registry(spark, data_dir), T.encounters(spark, data_dir),
        [site_id_of_struct("practice_address").alias("practice_site_id")],
        [site_id_of_struct("encounter_location_address").alias("practice_site_id")])


def normalize_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Space-trimmed, upper-cased address fields of every registry and encounter record."""
    return record_rows(T.registry(spark, data_dir), T.encounters(spark, data_dir),
                       normalized_fields("practice_address"),
                       normalized_fields("encounter_location_address"))


# --- silver ------------------------------------------------------------------------------

def _feed_obs(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.feed_observations(T.registry(spark, data_dir), T.encounters(spark, data_dir))


def _encounter_obs(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.observations(T.encounters(spark, data_dir), O.ENCOUNTERS)


def resolve_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """One silver row per provider NPI, registry-preferred name and specialty."""
    return R.resolve_providers(_feed_obs(spark, data_dir))


def resolve_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """One silver row per practice site id with deterministic name and address."""
    return R.resolve_sites(_feed_obs(spark, data_dir))


def provider_site_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct provider-to-site links implied by encounters."""
    return L.provider_site_links(_encounter_obs(spark, data_dir))


def gold_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which providers practise at which sites, with resolved names, specialty and address."""
    obs = _feed_obs(spark, data_dir)
    return P.gold_view(L.provider_site_links(_encounter_obs(spark, data_dir)),
                       R.resolve_providers(obs), R.resolve_sites(obs))


# --- quality and steward reports -------------------------------------------------------

def null_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL count and pass flag for every column of both feeds."""
    return QA.null_counts(T.registry(spark, data_dir), "npi_registry").unionByName(
        QA.null_counts(T.encounters(spark, data_dir), "encounters"))


def validate_npi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format and check-digit verdict for every NPI value seen, with its frequency."""
    return QA.npi_validation(T.registry(spark, data_dir), T.encounters(spark, data_dir),
                          T.registry_changes(spark, data_dir))


def data_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scorecard of the feeds' known defects."""
    return QA.data_quality_summary(T.registry(spark, data_dir), T.encounters(spark, data_dir))


def conflicting_registry_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry NPIs delivered several times with disagreeing values."""
    return QA.conflicting_registry_records(T.registry(spark, data_dir))


def registry_only_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry providers that no encounter cites, hence absent from the gold view."""
    reg = O.observations(T.registry(spark, data_dir), O.REGISTRY)
    seen = T.encounters(spark, data_dir).select(
        F.col("treating_provider_npi").alias("npi")).where(F.col("npi").isNotNull()).distinct()
    per_npi = (reg.where(F.col("npi").isNotNull()).groupBy("npi")
               .agg(SV.first_non_null(F.col("provider_name"), F.col("obs_order")).alias("canonical_provider_name"),
                    SV.first_non_null(F.col("specialty"), F.col("obs_order")).alias("primary_specialty"),
                    F.count(F.lit(1)).alias("registry_rows")))
    return (per_npi.join(seen, "npi", "left_anti")
            .select(F.col("npi").alias("provider_npi"), "canonical_provider_name",
                    "primary_specialty", "registry_rows"))


def unknown_npi_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """NPIs cited by encounters that the registry does not know."""
    enc = O.observations(T.encounters(spark, data_dir), O.ENCOUNTERS)
    known = T.registry(spark, data_dir).select("npi").where(F.col("npi").isNotNull()).distinct()
    per_npi = (enc.where(F.col("npi").isNotNull()).groupBy("npi")
               .agg(F.count_distinct(F.col("obs_order.k0")).alias("record_count"),
                    SV.first_non_null(F.col("provider_name"), F.col("obs_order")).alias("first_display_name")))
    return (per_npi.join(known, "npi", "left_anti")
            .select("npi", "record_count", "first_display_name",
                    NPI.npi_format_ok("npi").alias("format_ok"), NPI.npi_luhn_ok("npi").alias("luhn_ok")))


def provider_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every spelling of each provider's name per feed, flagged when it is the canonical one."""
    obs = _feed_obs(spark, data_dir)
    variants = (obs.where(F.col("npi").isNotNull() & F.col("provider_name").isNotNull())
                .groupBy(F.col("npi").alias("provider_npi"), F.col("src").alias("source_system"),
                         "provider_name")
                .agg(F.count(F.lit(1)).alias("occurrences")))
    canon = R.resolve_providers(obs).select("provider_npi", "canonical_provider_name")
    return (variants.join(canon, "provider_npi", "left")
            .select("provider_npi", "source_system", "provider_name", "occurrences",
                    F.coalesce(F.col("provider_name") == F.col("canonical_provider_name"),
                               F.lit(False)).alias("is_canonical")))


# --- lineage and documented columns ------------------------------------------------------

DEFAULT_RUN_DATE = _dt.date(2025, 1, 15)
DEFAULT_RUN_TS = _dt.datetime(2025, 1, 15, tzinfo=_dt.timezone.utc)
DEFAULT_BUILD_ID = "local-demo-001"


def lineage_stamp(spark: SparkSession, data_dir: str, run_date: _dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Every landed record stamped with its source and the run's ingest date."""
    rows = record_rows(T.registry(spark, data_dir), T.encounters(spark, data_dir), [], [])
    return LN.lineage_stamp(rows, F.col("source_system"), run_date)


def first_last_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which source observed each provider and site first and last, and when."""
    return LN.first_last_seen(_feed_obs(spark, data_dir))


def audit_columns(spark: SparkSession, data_dir: str, run_date: _dt.date = DEFAULT_RUN_DATE,
                  build_id: str = DEFAULT_BUILD_ID) -> DataFrame:
    """The gold view with the run's ingest date and build id."""
    return P.with_audit_columns(gold_view(spark, data_dir), run_date, build_id)


def provider_validity_columns(spark: SparkSession, data_dir: str,
                              run_ts: _dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Gold providers with open type-2 validity columns."""
    return P.with_validity_columns(P.gold_providers(resolve_providers(spark, data_dir)), run_ts)


def specialty_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry specialty, else the encounter-side specialty, with its source."""
    obs = O.feed_observations(T.registry(spark, data_dir), T.encounters(spark, data_dir),
                              encounter_map=O.ENCOUNTERS.with_specialty("treating_specialty"))
    return R.resolve_specialty(obs)


def canonical_providers_documented(spark: SparkSession, data_dir: str,
                                   run_ts: _dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Gold providers with every documented column, from one aggregation per NPI."""
    obs = O.feed_observations(T.registry(spark, data_dir), T.encounters(spark, data_dir),
                              encounter_map=O.ENCOUNTERS.with_specialty("treating_specialty"))
    return LN.documented_providers(obs, run_ts)


# --- encounter activity ------------------------------------------------------------------

def encounter_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current row per encounter record, with delivery and version counts."""
    return A.encounter_dedup(T.encounters(spark, data_dir))


def provider_encounter_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per provider: current encounters, patients, sites and active period."""
    return A.provider_encounter_counts(T.encounters(spark, data_dir))


def site_monthly_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site and calendar month, current encounters and distinct providers."""
    return A.site_monthly_encounters(T.encounters(spark, data_dir))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per receipt day, how many encounter deliveries arrive over a day or a week late."""
    return A.late_arrival_report(T.encounters(spark, data_dir))


def provider_quarterly_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per provider, current encounters in each quarter of 2023 and 2024."""
    return A.provider_quarterly_pivot(T.encounters(spark, data_dir))


def top_providers_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten busiest providers in each state, ties kept."""
    return A.top_providers_per_state(T.encounters(spark, data_dir))


def top_sites_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten busiest practice sites in each state, ties kept, with their names."""
    return A.top_sites_per_state(T.encounters(spark, data_dir), resolve_sites(spark, data_dir))


def state_city_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current encounters rolled up from site to city to state to a grand total."""
    return A.state_city_rollup(T.encounters(spark, data_dir))


def specialty_state_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct registry providers by state and specialty with every subtotal."""
    return A.specialty_state_cube(T.registry(spark, data_dir))


def link_first_last_encounter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each link with first/last encounter and receipt times, records and patients."""
    return A.link_activity(T.encounters(spark, data_dir))


def inactive_links(spark: SparkSession, data_dir: str,
                   run_ts: _dt.datetime = _dt.datetime(2025, 1, 1, tzinfo=_dt.timezone.utc)) -> DataFrame:
    """Links with no encounter in the 180 days before the run time."""
    return A.inactive_links(link_first_last_encounter(spark, data_dir), run_ts)


def xref_run_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links that appeared or disappeared between 2023 and 2024."""
    return A.link_year_diff(T.encounters(spark, data_dir))


def provider_activity_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each provider's encounters split into sessions at gaps over four hours."""
    return A.activity_sessions(T.encounters(spark, data_dir))


def providers_per_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Providers per resolved site, by encounter links and by registry listing."""
    obs = _feed_obs(spark, data_dir)
    sites = R.resolve_sites(obs).select("practice_site_id", "canonical_practice_name")
    linked = (L.provider_site_links(_encounter_obs(spark, data_dir))
              .groupBy("practice_site_id").agg(F.count(F.lit(1)).alias("linked_providers")))
    listed = (O.observations(T.registry(spark, data_dir), O.REGISTRY)
              .where(F.col("npi").isNotNull())
              .groupBy("practice_site_id").agg(F.count_distinct("npi").alias("registry_providers")))
    return (sites.join(linked, "practice_site_id", "left").join(listed, "practice_site_id", "left")
            .fillna(0, ["linked_providers", "registry_providers"]))


def sites_per_provider(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sites per provider, by encounter links and by registry listing."""
    obs = _feed_obs(spark, data_dir)
    providers = (R.resolve_providers(obs).where(F.col("provider_npi").isNotNull())
                 .select("provider_npi", "canonical_provider_name"))
    linked = (L.provider_site_links(_encounter_obs(spark, data_dir))
              .groupBy("provider_npi").agg(F.count(F.lit(1)).alias("linked_sites")))
    listed = (O.observations(T.registry(spark, data_dir), O.REGISTRY)
              .where(F.col("npi").isNotNull())
              .groupBy(F.col("npi").alias("provider_npi"))
              .agg(F.count_distinct("practice_site_id").alias("registry_sites")))
    return (providers.join(linked, "provider_npi", "left").join(listed, "provider_npi", "left")
            .fillna(0, ["linked_sites", "registry_sites"]))


# --- reference SQL (DuckDB) for the per-record and published views ----------------------

SITE_IDS_SQL = f"""
SELECT 'NPI Registry' AS source_system, row_id, CAST(NULL AS TIMESTAMPTZ) AS received_ts,
       {sql_site_id('practice_address')} AS practice_site_id
FROM npi_registry
UNION ALL
SELECT DISTINCT 'InternalPatientSystem', record_id, received_ts,
       {sql_site_id('encounter_location_address')}
FROM encounters"""

_NORM = ", ".join(f"{sql_display_field('a.' + f)} AS {n}" for f, n in (
    ("line1", "line1_norm"), ("line2", "line2_norm"), ("city", "city_norm"),
    ("state", "state_norm"), ("postal_code", "postal_norm")))

NORMALIZE_ADDRESSES_SQL = f"""
SELECT source_system, row_id, received_ts, {_NORM} FROM (
  SELECT 'NPI Registry' AS source_system, row_id, CAST(NULL AS TIMESTAMPTZ) AS received_ts,
         practice_address AS a FROM npi_registry
  UNION ALL
  SELECT DISTINCT 'InternalPatientSystem', record_id, received_ts, encounter_location_address
  FROM encounters)"""

LINEAGE_STAMP_SQL = """
SELECT 'NPI Registry' AS source_system, row_id, CAST(NULL AS TIMESTAMPTZ) AS received_ts,
       'NPI Registry' AS first_seen_source, 'NPI Registry' AS last_seen_source,
       DATE '2025-01-15' AS ingest_date
FROM npi_registry
UNION ALL
SELECT DISTINCT 'InternalPatientSystem', record_id, received_ts, 'InternalPatientSystem',
       'InternalPatientSystem', DATE '2025-01-15'
FROM encounters"""

AUDIT_COLUMNS_SQL = f"""
SELECT *, DATE '2025-01-15' AS ingest_date, 'local-demo-001' AS build_id FROM ({P.GOLD_VIEW_SQL})"""

PROVIDER_VALIDITY_COLUMNS_SQL = f"""
SELECT provider_npi, canonical_provider_name, primary_specialty, last_seen_source AS source_system,
       TIMESTAMPTZ '2025-01-15 00:00:00+00' AS record_start_ts, CAST(NULL AS TIMESTAMPTZ) AS record_end_ts
FROM ({P.RESOLVED_PROVIDERS_TABLE_SQL})"""


# --- ingest, silver, gold and the full refresh --------------------------------------------

def _run(spark: SparkSession, purpose: str):
    return STG.RunFolder(spark, SE.job_root(spark, purpose))


def build_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the three silver tables of one run; returns the provider-site links."""
    run = _run(spark, "build_silver")
    out = PS.build_silver(run, T.registry(spark, data_dir), T.encounters(spark, data_dir))
    run.commit(list(PS.SILVER_TABLES))
    return out["provider_site_link"]


def build_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes silver and the four gold tables of one run; returns the gold view."""
    run = _run(spark, "build_gold")
    out = PG.build_gold(run, PS.build_silver(run, T.registry(spark, data_dir), T.encounters(spark, data_dir)))
    run.commit([*PS.SILVER_TABLES, *PG.GOLD_TABLES])
    return out["gold_hcp_view"]


def publish_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publishes gold from stored silver, without the NULL provider and the empty site; returns the view."""
    root = SE.job_root(spark, "publish_gold")
    run = STG.RunFolder(spark, f"{root}/silver")
    PS.build_silver(run, T.registry(spark, data_dir), T.encounters(spark, data_dir))
    run.commit(list(PS.SILVER_TABLES))
    return PG.publish_gold(spark, run.root, f"{root}/gold")


def end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered JSON Lines to the nine bronze, silver and gold tables; returns the view."""
    return RF.end_to_end(spark, T.feed_lines(spark, data_dir), SE.job_root(spark, "end_to_end"))


# --- address fallback, standardisation and the SQL function ------------------------------

def _encounter_rows(spark: SparkSession, data_dir: str, *extra: str) -> DataFrame:
    """Distinct encounter deliveries with their NPI as written and raw site id."""
    return (T.encounters(spark, data_dir)
            .select("record_id", "received_ts", F.col("treating_provider_npi").alias("npi"),
                    site_id_of_struct("encounter_location_address").alias("practice_site_id"),
                    *extra)
            .distinct())


def address_fallback_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each encounter is attributed: by NPI, by a unique registry address, or not."""
    candidates = L.registry_site_candidates(O.observations(T.registry(spark, data_dir), O.REGISTRY))
    return L.address_fallback(_encounter_rows(spark, data_dir), candidates)


def ambiguous_match_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Steward queue: every registry candidate of NPI-less encounters at shared addresses."""
    reg = O.observations(T.registry(spark, data_dir), O.REGISTRY)
    names = (reg.where(F.col("npi").isNotNull()).groupBy(F.col("npi").alias("candidate_npi"))
             .agg(SV.first_non_null(F.col("provider_name"), F.col("obs_order")).alias("candidate_name")))
    return L.ambiguous_queue(_encounter_rows(spark, data_dir, "treating_provider_name"), reg, names)


def standardize_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardised address parts and site id of every registry and encounter record."""
    abbr = ST.abbreviation_map(T.street_words(spark, data_dir))

    def cols(address):
        return [c.alias(n) for n, c in AD.standardized_fields(address, abbr).items()]
    return record_rows(T.registry(spark, data_dir), T.encounters(spark, data_dir),
                       cols("practice_address"), cols("encounter_location_address"))


def site_id_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw site id to standardised site id, with observation and variant counts."""
    abbr = ST.abbreviation_map(T.street_words(spark, data_dir))

    def pairs(df, address):
        return df.select(site_id_of_struct(address).alias("practice_site_id"),
                         AD.standardized_fields(address, abbr)["std_site_id"].alias("std_site_id"))
    return ST.site_crosswalk(pairs(T.registry(spark, data_dir), "practice_address").unionByName(
        pairs(T.encounters(spark, data_dir), "encounter_location_address")))


def gold_view_standardized(spark: SparkSession, data_dir: str) -> DataFrame:
    """The view with valid NPIs, standard addresses and address fallback for NPI-less rows."""
    return ST.standardized_view(T.registry(spark, data_dir), T.encounters(spark, data_dir),
                             ST.abbreviation_map(T.street_words(spark, data_dir)))


def site_id_sql_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registers the site id SQL function and uses it from SQL text over encounters."""
    fn = SQLF.register_site_id_function(spark)
    view = f"encounters_{uuid.uuid4().hex[:12]}"  # one view per call, so calls never collide
    T.encounters(spark, data_dir).createOrReplaceTempView(view)
    return spark.sql(f"""
        SELECT DISTINCT record_id, received_ts,
               {fn}(a.line1, a.city, a.state, a.postal_code, a.line2) AS practice_site_id
        FROM (SELECT record_id, received_ts, encounter_location_address AS a FROM {view})""")


def attribute_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The provider of every encounter by the best evidence: NPI, steward decision, name, address."""
    return AT.attribute_encounters(T.encounters(spark, data_dir), T.registry(spark, data_dir),
                                   T.match_reviews(spark, data_dir), ST.abbreviation_map(T.street_words(spark, data_dir)))


def repair_mistyped_npis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry NPIs that encounters with a wrong check digit may have meant, backed by the name."""
    return AT.repair_mistyped_npis(T.encounters(spark, data_dir), T.registry(spark, data_dir))


def site_merge_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of standardised sites that are probably one place."""
    return SP.site_merge_candidates(SP.standard_sites(T.registry(spark, data_dir), T.encounters(spark, data_dir),
                                                      ST.abbreviation_map(T.street_words(spark, data_dir))))


def provider_overlapping_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Providers that seem to be at two sites at once."""
    stays = SE.reliable_checkpoint(SY.stays(SY.standard_visits(
        T.encounters(spark, data_dir), ST.abbreviation_map(T.street_words(spark, data_dir)))))
    return SY.overlapping_stays(stays, site_merge_candidates(spark, data_dir))


def stale_registry_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Providers that lately saw patients only at sites that the registry doesn't list for them."""
    current = H.current_registry(H.latest_events(_events(spark, data_dir)))
    return DI.stale_addresses(T.registry(spark, data_dir), current, T.encounters(spark, data_dir),
                              ST.abbreviation_map(T.street_words(spark, data_dir)),
                              _dt.datetime(2025, 1, 1, tzinfo=_dt.timezone.utc))


PERIODS = [(_dt.date(2023, 2, 14), _dt.date(2023, 2, 20)), (_dt.date(2023, 12, 1), _dt.date(2024, 1, 31)),
           (_dt.date(2024, 1, 1), _dt.date(2024, 12, 31))]


def distinct_patients_any_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct patients per provider in some periods, from stored daily summaries."""
    table = PT.add_daily_patients(spark, T.encounters(spark, data_dir), SE.job_root(spark, "daily_patients"))
    return PT.patients_in_periods(table.read(), PERIODS)


def care_pathways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sequences of specialties that many patients pass through."""
    return PT.care_pathways(T.encounters(spark, data_dir), T.registry(spark, data_dir))


def deidentified_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encounters in which patients can be followed but not recognised.

    The session setting ``provmesh.patient.secret`` keeps tokens equal from run to run. Without it,
    every run draws a secret of its own.
    """
    secret = spark.conf.get("provmesh.patient.secret", None) or _secrets.token_hex(32)
    return PT.deidentified_encounters(T.encounters(spark, data_dir), ST.abbreviation_map(T.street_words(spark, data_dir)), secret)


def site_volume_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weeks in which a site's number of encounters rose or fell lastingly."""
    visits = SY.standard_visits(T.encounters(spark, data_dir), ST.abbreviation_map(T.street_words(spark, data_dir)))
    return SVOL.site_volume_shifts(visits, _dt.date(2023, 1, 2), _dt.date(2024, 12, 23))


def withdraw_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The published view after the newest files of each feed were taken back out of all tables."""
    lines = T.feed_lines(spark, data_dir)
    root = SE.job_root(spark, "withdraw_deliveries")
    RF.end_to_end(spark, lines, root)
    files = lines.select("feed", "file_name", F.regexp_extract("file_name", "dt=([^/]*)", 1).alias("date")).distinct()
    newest = files.groupBy("feed").agg(F.max("date").alias("date"))
    return RF.withdraw_deliveries(spark, files.join(newest, ["feed", "date"]), root)


def canonical_sites_documented(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold sites with name, address, and the sources that saw them first and last."""
    return LN.documented_sites(_feed_obs(spark, data_dir))


def canonical_links_documented(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold links with their type and the sources that saw them first and last."""
    return LN.documented_links(_feed_obs(spark, data_dir))


# --- registry history ---------------------------------------------------------------------

DEFAULT_AS_OF = _dt.datetime(2024, 1, 1, tzinfo=_dt.timezone.utc)


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.registry_events(T.registry(spark, data_dir), T.registry_changes(spark, data_dir))


def registry_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type-2 history of each provider's registry record, merged batch by batch.

    The stored history is updated by merging the extract and then each weekly change batch in
    order; only providers that a batch touches are derived and written again.
    """
    return INC.merge_scd2_batches(spark, T.registry(spark, data_dir),
                                  T.registry_changes(spark, data_dir),
                                  SE.job_root(spark, "registry_scd2"))


def _versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type-2 versions derived in one pass over all events (the same rows as the merged history)."""
    return H.scd2_versions(_events(spark, data_dir))


def registry_as_of(spark: SparkSession, data_dir: str, at: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Each provider's registry record as it stood at an instant."""
    return H.registry_as_of(_versions(spark, data_dir), at)


def encounter_specialty_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each encounter with the treating provider's registry specialty and name at its time."""
    return H.specialty_as_of(T.encounters(spark, data_dir), _versions(spark, data_dir))


# --- batch-by-batch maintained tables ------------------------------------------------------

def registry_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current registry, kept by merging change batches into a stored table in order."""
    return INC.merge_registry_batches(spark, T.registry(spark, data_dir),
                                  T.registry_changes(spark, data_dir),
                                  SE.job_root(spark, "registry_upsert"))


def refresh_gold_incrementally(spark: SparkSession, data_dir: str) -> DataFrame:
    """The provider-site view kept current as encounters and registry changes arrive."""
    return GR.refresh_gold(spark, T.registry(spark, data_dir), T.registry_changes(spark, data_dir),
                           T.encounters(spark, data_dir), SE.job_root(spark, "refresh_gold_incrementally"))


def incremental_link_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched links maintained by merging the receipt days that are new or have grown."""
    return INC.merge_link_days(spark, T.encounters(spark, data_dir),
                               SE.job_root(spark, "incremental_link_merge"))


def resume_ingest_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lands every delivered file exactly once across stops; returns the landed lines."""
    landed = INC.ingest_deliveries(spark, T.feed_lines(spark, data_dir),
                               SE.job_root(spark, "resume_ingest"))
    return landed.where(F.col("readable")).select("feed", "file_name", "line_no")


# --- approximate aggregates and networks ----------------------------------------------------


def practice_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected provider-site networks of the link graph."""
    return NW.practice_networks(provider_site_links(spark, data_dir))


# --- matching encounters without a usable NPI ---------------------------------------------

REVIEW_CUTOFF = _dt.datetime(2024, 10, 1, tzinfo=_dt.timezone.utc)


def pseudo_provider_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encounters without a usable NPI, grouped into pseudo-providers by name and standard site."""
    return PP.pseudo_providers(T.encounters(spark, data_dir), ST.abbreviation_map(T.street_words(spark, data_dir)))


def linkage_em_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fellegi-Sunter weights of names, places and addresses for matching encounters to the registry.

    ``compared_at`` tells among which pairs a field was weighed: those at one site, or those with one name.
    """
    abbr = ST.abbreviation_map(T.street_words(spark, data_dir))
    encounters, registry = T.encounters(spark, data_dir), T.registry(spark, data_dir)
    names = M.em_weights(M.comparison_vectors(M.encounter_profiles(encounters, abbr), M.registry_listings(registry, abbr)))
    places = M.em_weights(M.address_vectors(encounters, registry, abbr), M.ADDRESS_COMPARISONS)
    return (names.withColumn("compared_at", F.lit("same site"))
            .unionByName(places.withColumn("compared_at", F.lit("same name"))))


def match_scoring_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores each reviewed candidate with a model trained on earlier steward decisions."""
    abbr = ST.abbreviation_map(T.street_words(spark, data_dir))
    labels = M.latest_reviews(T.match_reviews(spark, data_dir))
    feats = M.review_features(labels, T.encounters(spark, data_dir), T.registry(spark, data_dir), abbr)
    model = M.train_match_model(feats, labels, REVIEW_CUTOFF, SE.job_root(spark, "match_model"))
    return (M.score_candidates(model, feats).join(labels, ["record_id", "candidate_npi"])
            .select("record_id", "candidate_npi", "score", "label"))


def gold_integrity_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Builds the gold layer of one run, then checks keys, orphans and odd entities on it."""
    run = _run(spark, "gold_integrity_checks")
    out = PG.build_gold(run, PS.build_silver(run, T.registry(spark, data_dir), T.encounters(spark, data_dir)))
    run.commit([*PS.SILVER_TABLES, *PG.GOLD_TABLES])
    return QA.gold_integrity_checks(out["gold_canonical_providers"], out["gold_canonical_sites"],
                  out["gold_provider_site_xref"], out["gold_hcp_view"])


# --- operator-level views: each step of the pipeline as its own job ------------------------

def parquet_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """A stored table read back from Parquet (the registry extract)."""
    return T.registry(spark, data_dir)


def parquet_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the encounter table twice with overwrite; the second write replaces the first."""
    path = f"{SE.new_work_dir(spark, 'parquet_overwrite')}/encounters"
    enc = T.encounters(spark, data_dir)
    STG.overwrite(enc, path)
    STG.overwrite(enc, path)
    return spark.read.parquet(path)


def source_passthrough(spark: SparkSession, data_dir: str) -> DataFrame:
    """The registry unchanged, after checking it carries its source_system column."""
    return O.require_columns(T.registry(spark, data_dir), "source_system")


def registry_provider_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry provider claims: NPI, name and specialty, tagged with the source."""
    return O.provider_rows(T.registry(spark, data_dir), O.REGISTRY)


def encounter_provider_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encounter provider claims: NPI, display name and an empty specialty, tagged."""
    return O.provider_rows(T.encounters(spark, data_dir), O.ENCOUNTERS)


def union_provider_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry and encounter provider claims, unioned by name (missing columns NULL)."""
    return registry_provider_rows(spark, data_dir).unionByName(
        encounter_provider_rows(spark, data_dir), allowMissingColumns=True)


def registry_site_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry practice addresses: trimmed and upper-cased, the name as written."""
    return O.site_rows(T.registry(spark, data_dir), O.REGISTRY)


def encounter_site_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encounter locations: trimmed, upper-cased address and the name as written."""
    return O.site_rows(T.encounters(spark, data_dir), O.ENCOUNTERS)


def union_site_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry and encounter site claims in one table."""
    return registry_site_rows(spark, data_dir).unionByName(encounter_site_rows(spark, data_dir))


def flatten_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five address fields of every registry and encounter record as plain columns."""
    return record_rows(T.registry(spark, data_dir), T.encounters(spark, data_dir),
                       AD.flatten_address("practice_address"), AD.flatten_address("encounter_location_address"))


def source_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every observation with the constant source label of its feed and its preference rank."""
    return _feed_obs(spark, data_dir).select("src", "src_rank", "npi", "practice_site_id")


def encounter_link_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every encounter as a candidate provider_at link, NULL NPIs included."""
    return L.candidate_links(_encounter_obs(spark, data_dir))


def drop_null_link_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidate links with both keys present."""
    return L.drop_null_link_keys(encounter_link_rows(spark, data_dir))


def first_non_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survivorship per NPI: first non-NULL name and specialty in observation order."""
    obs = _feed_obs(spark, data_dir)
    return obs.groupBy(F.col("npi").alias("provider_npi")).agg(
        SV.first_non_null(F.col("provider_name"), F.col("obs_order")).alias("first_name"),
        SV.first_non_null(F.col("specialty"), F.col("obs_order")).alias("first_specialty"))


def last_seen_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """The greatest source label per NPI: the registry's whenever the registry knows it."""
    return _feed_obs(spark, data_dir).groupBy(F.col("npi").alias("provider_npi")).agg(
        F.max("src").alias("last_seen_source"))


def preferred_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical provider name: the registry's, else the encounter feed's."""
    return resolve_providers(spark, data_dir).select("provider_npi", "canonical_provider_name")


def preferred_specialty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Primary specialty: the registry's first non-NULL value."""
    return resolve_providers(spark, data_dir).select("provider_npi", "primary_specialty")


def gold_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published providers: name, specialty and source label."""
    return P.gold_providers(resolve_providers(spark, data_dir))


def gold_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published practice sites: name, address and source label."""
    return P.gold_sites(resolve_sites(spark, data_dir))


def gold_xref(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published provider-site links."""
    return P.gold_xref(provider_site_links(spark, data_dir))


def link_provider_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links with the provider's resolved name and specialty (left join)."""
    p = resolve_providers(spark, data_dir).select("provider_npi", "canonical_provider_name",
                                                  "primary_specialty")
    return provider_site_links(spark, data_dir).join(p, "provider_npi", "left")


def link_site_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links with provider attributes and the site's resolved name and address (left joins)."""
    s = resolve_sites(spark, data_dir).drop("last_seen_source")
    return link_provider_join(spark, data_dir).join(s, "practice_site_id", "left")


def expect_non_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """The no-NULLs expectation as a verdict per column of both feeds."""
    return null_checks(spark, data_dir)
