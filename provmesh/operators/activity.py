"""Encounter activity: current records, counts, calendars, rankings, rollups and sessions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from provmesh.functions.address import STRIP_CHARS, site_id_of_struct, sql_chars, sql_site_id
from provmesh.functions.time import MICROS_PER_DAY, utc_date, utc_month, utc_quarter, utc_year
from provmesh.operators.publish import FEED_OBSERVATIONS_SQL, RESOLVED_SITES_SQL

ENCOUNTER_COLUMNS = ["record_id", "internal_patient_id", "treating_provider_npi",
                     "treating_provider_name", "treating_specialty", "encounter_location_name",
                     "encounter_location_address", "encounter_ts", "received_ts", "source_system"]


def clean_dimension(c) -> Column:
    """White space trimmed and upper-cased; NULL when missing or empty after trimming."""
    v = F.upper(F.btrim(c if isinstance(c, Column) else F.col(c), F.lit(STRIP_CHARS)))
    return F.when(v != "", v)


def deliveries(enc: DataFrame, *columns: str) -> DataFrame:
    """One row per distinct delivery (record_id, received_ts) with the given columns.

    Copies of a delivery are identical, so distinct runs on the narrow projection.
    """
    return enc.select("record_id", "received_ts", *columns).distinct()


def encounter_dedup(enc: DataFrame) -> DataFrame:
    """One current row per record_id: the delivery with the greatest received_ts.

    A partial/final aggregate keyed by record_id; record groups are small (a few
    deliveries), and exact copies collapse on the map side.
    """
    payload = F.struct(*[F.col(c) for c in ENCOUNTER_COLUMNS if c != "record_id"])
    return (enc.groupBy("record_id")
            .agg(F.max_by(payload, F.col("received_ts")).alias("cur"),
                 F.count(F.lit(1)).alias("delivery_count"),
                 F.size(F.collect_set("received_ts")).cast("long").alias("versions"))
            .select("record_id", "cur.*", "delivery_count", "versions")
            .select(*ENCOUNTER_COLUMNS, "delivery_count", "versions"))


def current_encounters(enc: DataFrame, *columns: str) -> DataFrame:
    """The latest delivery of each record, carrying only ``columns``."""
    payload = F.struct(*[F.col(c) for c in columns])
    return (enc.groupBy("record_id")
            .agg(F.max_by(payload, F.col("received_ts")).alias("cur"))
            .select("record_id", "cur.*"))


def _with_site(df: DataFrame) -> DataFrame:
    return df.withColumn("practice_site_id", site_id_of_struct("encounter_location_address"))


def provider_encounter_counts(enc: DataFrame) -> DataFrame:
    cur = _with_site(current_encounters(enc, "treating_provider_npi", "internal_patient_id",
                                        "encounter_location_address", "encounter_ts"))
    return (cur.groupBy(F.col("treating_provider_npi").alias("provider_npi"))
            .agg(F.count(F.lit(1)).alias("encounter_count"),
                 F.count_distinct("internal_patient_id").alias("patient_count"),
                 F.count_distinct("practice_site_id").alias("site_count"),
                 F.min("encounter_ts").alias("first_encounter_ts"),
                 F.max("encounter_ts").alias("last_encounter_ts")))


def site_monthly_encounters(enc: DataFrame) -> DataFrame:
    cur = _with_site(current_encounters(enc, "treating_provider_npi",
                                        "encounter_location_address", "encounter_ts"))
    return (cur.where(F.col("encounter_ts").isNotNull())
            .groupBy("practice_site_id",
                     utc_month("encounter_ts").alias("month"))
            .agg(F.count(F.lit(1)).alias("encounter_count"),
                 F.count_distinct("treating_provider_npi").alias("provider_count")))


def late_arrival_report(enc: DataFrame) -> DataFrame:
    rows = deliveries(enc, "encounter_ts")
    delay_us = F.unix_micros("received_ts") - F.unix_micros("encounter_ts")
    return (rows.groupBy(utc_date("received_ts").alias("received_date"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count("encounter_ts").alias("timed_rows"),
                 F.count_if(delay_us > 86_400_000_000).alias("late_1d"),
                 F.count_if(delay_us > 7 * 86_400_000_000).alias("late_7d"),
                 F.max(delay_us / 3.6e9).alias("max_delay_hours")))


QUARTERS = [f"q{y}_{q}" for y in (2023, 2024) for q in (1, 2, 3, 4)]


def provider_quarterly_pivot(enc: DataFrame) -> DataFrame:
    """Encounter counts per provider and calendar quarter, one column per quarter."""
    cur = current_encounters(enc, "treating_provider_npi", "encounter_ts")
    keyed = (cur.where(F.col("treating_provider_npi").isNotNull() & F.col("encounter_ts").isNotNull())
             .select(F.col("treating_provider_npi").alias("provider_npi"),
                     F.format_string("q%d_%d", utc_year("encounter_ts"),
                                     utc_quarter("encounter_ts")).alias("quarter")))
    pivoted = keyed.groupBy("provider_npi").pivot("quarter", QUARTERS).count().fillna(0, QUARTERS)
    total = sum((F.col(q) for q in QUARTERS[1:]), F.col(QUARTERS[0]))
    return pivoted.select("provider_npi", *[F.col(q).cast("bigint").alias(q) for q in QUARTERS],
                          total.cast("bigint").alias("total"))


def top_per_group(counts: DataFrame, group: str, value: str, k: int = 10) -> DataFrame:
    """Rows whose rank (1 + number of strictly greater values in the group) is <= k.

    Runs on already-aggregated counts, so each group holds one row per distinct key, not
    one per encounter.
    """
    w = Window.partitionBy(group).orderBy(F.col(value).desc())
    return counts.withColumn("rank", F.rank().over(w)).where(F.col("rank") <= k)


def top_providers_per_state(enc: DataFrame, k: int = 10) -> DataFrame:
    cur = current_encounters(enc, "treating_provider_npi", "encounter_location_address")
    counts = (cur.select(clean_dimension(F.col("encounter_location_address.state")).alias("state"),
                         F.col("treating_provider_npi").alias("provider_npi"))
              .where(F.col("provider_npi").isNotNull() & F.col("state").isNotNull())
              .groupBy("state", "provider_npi").agg(F.count(F.lit(1)).alias("encounter_count")))
    return top_per_group(counts, "state", "encounter_count", k) \
        .select("state", "provider_npi", "encounter_count", F.col("rank").cast("int"))


def top_sites_per_state(enc: DataFrame, sites: DataFrame, k: int = 10) -> DataFrame:
    cur = _with_site(current_encounters(enc, "encounter_location_address"))
    counts = (cur.select(clean_dimension(F.col("encounter_location_address.state")).alias("state"),
                         "practice_site_id")
              .where(F.col("state").isNotNull())
              .groupBy("state", "practice_site_id").agg(F.count(F.lit(1)).alias("encounter_count")))
    top = top_per_group(counts, "state", "encounter_count", k)
    names = sites.select("practice_site_id", "canonical_practice_name")
    return (top.join(names, "practice_site_id", "left")
            .select("state", "practice_site_id", "canonical_practice_name", "encounter_count",
                    F.col("rank").cast("int")))


def state_city_rollup(enc: DataFrame) -> DataFrame:
    """Encounter counts at site, city, state and grand-total levels."""
    cur = _with_site(current_encounters(enc, "encounter_location_address"))
    dims = cur.select(clean_dimension(F.col("encounter_location_address.state")).alias("state"),
                      clean_dimension(F.col("encounter_location_address.city")).alias("city"),
                      "practice_site_id")
    out = (dims.rollup("state", "city", "practice_site_id")
           .agg(F.count(F.lit(1)).alias("encounter_count"), F.grouping_id().alias("gid")))
    level = (F.when(F.col("gid") == 0, 3).when(F.col("gid") == 1, 2)
             .when(F.col("gid") == 3, 1).otherwise(0))
    return out.select(level.cast("int").alias("level"), "state", "city", "practice_site_id",
                      "encounter_count")


def specialty_state_cube(registry: DataFrame) -> DataFrame:
    """Distinct registry NPIs by state and specialty with every subtotal."""
    dims = (registry.where(F.col("npi").isNotNull())
            .select(clean_dimension(F.col("practice_address.state")).alias("state"),
                    clean_dimension(F.col("primary_specialty")).alias("specialty"), "npi"))
    return (dims.cube("state", "specialty")
            .agg((F.grouping("state") == 1).alias("state_total"),
                 (F.grouping("specialty") == 1).alias("specialty_total"),
                 F.count_distinct("npi").alias("provider_count"))
            .select("state", "specialty", "state_total", "specialty_total", "provider_count"))


def link_activity(enc: DataFrame) -> DataFrame:
    """Each provider-site link with first/last encounter and receipt, records and patients."""
    rows = _with_site(enc.where(F.col("treating_provider_npi").isNotNull()))
    return (rows.groupBy(F.col("treating_provider_npi").alias("provider_npi"), "practice_site_id")
            .agg(F.min("encounter_ts").alias("first_encounter_ts"),
                 F.max("encounter_ts").alias("last_encounter_ts"),
                 F.count_distinct("record_id").alias("record_count"),
                 F.count_distinct("internal_patient_id").alias("patient_count"),
                 F.min("received_ts").alias("first_received_ts"),
                 F.max("received_ts").alias("last_received_ts")))


def inactive_links(link_table: DataFrame, run_ts: dt.datetime, days: int = 180) -> DataFrame:
    """Links whose last encounter is older than ``days`` before the run time."""
    run = F.lit(run_ts).cast("timestamp")
    idle_us = F.unix_micros(run) - F.unix_micros("last_encounter_ts")
    return (link_table.where(F.col("last_encounter_ts").isNotNull()
                             & (idle_us > days * MICROS_PER_DAY))
            .select("provider_npi", "practice_site_id", "last_encounter_ts",
                    F.floor(idle_us / 86_400_000_000).cast("int").alias("days_inactive")))


def link_year_diff(enc: DataFrame, year_a: int = 2023, year_b: int = 2024) -> DataFrame:
    """Links seen in only one of two calendar years: 'added' (only B) or 'removed' (only A).

    One aggregation over (NPI, site) with two flags replaces two distinct sets and an
    outer join between them.
    """
    first, last = min(year_a, year_b), max(year_a, year_b) + 1
    in_range = ((F.col("encounter_ts") >= F.lit(f"{first}-01-01T00:00:00Z").cast("timestamp"))
                & (F.col("encounter_ts") < F.lit(f"{last}-01-01T00:00:00Z").cast("timestamp")))
    rows = _with_site(enc.where(F.col("treating_provider_npi").isNotNull() & in_range
                                & utc_year("encounter_ts").isin(year_a, year_b)))
    flags = (rows.groupBy(F.col("treating_provider_npi").alias("provider_npi"), "practice_site_id")
             .agg(F.max((utc_year("encounter_ts") == year_a).cast("int")).alias("in_a"),
                  F.max((utc_year("encounter_ts") == year_b).cast("int")).alias("in_b")))
    return (flags.where(F.col("in_a") != F.col("in_b"))
            .select("provider_npi", "practice_site_id",
                    F.when(F.col("in_b") == 1, "added").otherwise("removed").alias("change")))


SESSION_GAP_SECONDS = 4 * 3600


def activity_sessions(enc: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Split each provider's encounters into sessions separated by gaps over ``gap_seconds``.

    A window over all of one provider's encounters would put a large organisation's
    whole history in one task. Instead time is cut into buckets one gap wide: the
    predecessor of an encounter is either earlier in its own bucket (a window per
    provider and bucket) or the last encounter of the previous bucket (a small per-bucket
    summary joined on (provider, bucket - 1)); an empty previous bucket means a gap
    larger than the limit. Session starts are then carried forward across buckets over
    the per-bucket summary only, which has one row per provider and bucket.
    """
    cur = _with_site(current_encounters(enc, "treating_provider_npi", "encounter_ts",
                                        "encounter_location_address"))
    rows = (cur.where(F.col("treating_provider_npi").isNotNull() & F.col("encounter_ts").isNotNull())
            .select(F.col("treating_provider_npi").alias("npi"),
                    F.col("encounter_ts").alias("ts"), "practice_site_id"))
    rows = rows.withColumn("bucket", F.floor(F.unix_micros("ts") / (gap_seconds * 1_000_000)))
    # distinct times per (provider, bucket): their predecessor decides session starts
    times = rows.select("npi", "bucket", "ts").distinct()
    in_bucket = Window.partitionBy("npi", "bucket").orderBy("ts")
    bucket_last = times.groupBy("npi", "bucket").agg(F.max("ts").alias("prev_bucket_last")) \
        .withColumn("bucket", F.col("bucket") + 1)
    starts = (times.withColumn("prev", F.lag("ts").over(in_bucket))
              .join(bucket_last, ["npi", "bucket"], "left")
              .withColumn("prev", F.coalesce("prev", "prev_bucket_last"))
              .withColumn("is_start", F.col("prev").isNull()
                          | (F.unix_micros("ts") - F.unix_micros("prev") > gap_seconds * 1_000_000))
              .withColumn("start_in_bucket", F.max(F.when(F.col("is_start"), F.col("ts")))
                          .over(in_bucket.rowsBetween(Window.unboundedPreceding, 0))))
    # the last start before each bucket, carried over the per-bucket summary
    per_bucket = starts.groupBy("npi", "bucket").agg(F.max("start_in_bucket").alias("last_start"))
    by_bucket = Window.partitionBy("npi").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.withColumn("carried", F.max("last_start").over(by_bucket)).drop("last_start")
    session_of_time = (starts.join(carry, ["npi", "bucket"], "left")
                       .select("npi", "ts", F.coalesce("start_in_bucket", "carried").alias("session_start")))
    return (rows.join(session_of_time, ["npi", "ts"])
            .groupBy(F.col("npi").alias("provider_npi"), "session_start")
            .agg(F.max("ts").alias("session_end"),
                 F.count(F.lit(1)).alias("encounter_count"),
                 F.count_distinct("practice_site_id").alias("site_count")))


# --- reference SQL (DuckDB) --------------------------------------------------------------

def sql_clean_dimension(expr: str) -> str:
    return f"nullif(upper(trim({expr}, {sql_chars(STRIP_CHARS)})), '')"


_SITE = sql_site_id("encounter_location_address")
_UTC = "timezone('UTC', {})"

CURRENT_ENCOUNTERS_SQL = """
cur AS (SELECT * FROM encounters
        QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY received_ts DESC) = 1)"""

ENCOUNTER_DEDUP_SQL = f"""
WITH {CURRENT_ENCOUNTERS_SQL},
c AS (SELECT record_id, count(*) AS delivery_count, count(DISTINCT received_ts) AS versions
      FROM encounters GROUP BY record_id)
SELECT cur.*, c.delivery_count, c.versions FROM cur JOIN c USING (record_id)"""

PROVIDER_ENCOUNTER_COUNTS_SQL = f"""
WITH {CURRENT_ENCOUNTERS_SQL}
SELECT treating_provider_npi AS provider_npi, count(*) AS encounter_count,
       count(DISTINCT internal_patient_id) AS patient_count, count(DISTINCT {_SITE}) AS site_count,
       min(encounter_ts) AS first_encounter_ts, max(encounter_ts) AS last_encounter_ts
FROM cur GROUP BY treating_provider_npi"""

SITE_MONTHLY_ENCOUNTERS_SQL = f"""
WITH {CURRENT_ENCOUNTERS_SQL}
SELECT {_SITE} AS practice_site_id,
       CAST(date_trunc('month', {_UTC.format('encounter_ts')}) AS DATE) AS month,
       count(*) AS encounter_count, count(DISTINCT treating_provider_npi) AS provider_count
FROM cur WHERE encounter_ts IS NOT NULL GROUP BY 1, 2"""

LATE_ARRIVAL_REPORT_SQL = f"""
WITH d AS (SELECT DISTINCT record_id, received_ts, encounter_ts FROM encounters)
SELECT CAST({_UTC.format('received_ts')} AS DATE) AS received_date, count(*) AS rows,
       count(encounter_ts) AS timed_rows,
       count(*) FILTER (WHERE epoch_us(received_ts) - epoch_us(encounter_ts) > 86400000000) AS late_1d,
       count(*) FILTER (WHERE epoch_us(received_ts) - epoch_us(encounter_ts) > 604800000000) AS late_7d,
       max((epoch_us(received_ts) - epoch_us(encounter_ts)) / 3600000000.0) AS max_delay_hours
FROM d GROUP BY 1"""

PROVIDER_QUARTERLY_PIVOT_SQL = f"""
WITH {CURRENT_ENCOUNTERS_SQL},
k AS (SELECT treating_provider_npi AS npi, year({_UTC.format('encounter_ts')}) AS y,
             quarter({_UTC.format('encounter_ts')}) AS q
      FROM cur WHERE treating_provider_npi IS NOT NULL AND encounter_ts IS NOT NULL)
SELECT npi AS provider_npi,
       {", ".join(f"count(*) FILTER (WHERE y = {y} AND q = {q}) AS q{y}_{q}" for y in (2023, 2024) for q in (1, 2, 3, 4))},
       count(*) FILTER (WHERE y IN (2023, 2024)) AS total
FROM k GROUP BY npi"""

TOP_PROVIDERS_PER_STATE_SQL = f"""
WITH {CURRENT_ENCOUNTERS_SQL},
k AS (SELECT {sql_clean_dimension('encounter_location_address.state')} AS state,
             treating_provider_npi AS provider_npi FROM cur),
c AS (SELECT state, provider_npi, count(*) AS encounter_count FROM k
      WHERE state IS NOT NULL AND provider_npi IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, rank() OVER (PARTITION BY state ORDER BY encounter_count DESC) AS rank FROM c)
SELECT state, provider_npi, encounter_count, CAST(rank AS INT) AS rank FROM r WHERE rank <= 10"""

TOP_SITES_PER_STATE_SQL = f"""
WITH {CURRENT_ENCOUNTERS_SQL}, {FEED_OBSERVATIONS_SQL}, {RESOLVED_SITES_SQL},
k AS (SELECT {sql_clean_dimension('encounter_location_address.state')} AS state,
             {_SITE} AS practice_site_id FROM cur),
c AS (SELECT state, practice_site_id, count(*) AS encounter_count FROM k
      WHERE state IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, rank() OVER (PARTITION BY state ORDER BY encounter_count DESC) AS rank FROM c)
SELECT r.state, r.practice_site_id, s.canonical_practice_name, r.encounter_count, CAST(r.rank AS INT) AS rank
FROM r LEFT JOIN sites s ON s.practice_site_id = r.practice_site_id WHERE r.rank <= 10"""

STATE_CITY_ROLLUP_SQL = f"""
WITH {CURRENT_ENCOUNTERS_SQL},
d AS (SELECT {sql_clean_dimension('encounter_location_address.state')} AS state,
             {sql_clean_dimension('encounter_location_address.city')} AS city,
             {_SITE} AS practice_site_id FROM cur)
SELECT CAST(3 - grouping(state) - grouping(city) - grouping(practice_site_id) AS INT) AS level,
       state, city, practice_site_id, count(*) AS encounter_count
FROM d GROUP BY ROLLUP (state, city, practice_site_id)"""

SPECIALTY_STATE_CUBE_SQL = f"""
WITH d AS (SELECT {sql_clean_dimension('practice_address.state')} AS state,
                  {sql_clean_dimension('primary_specialty')} AS specialty, npi
           FROM npi_registry WHERE npi IS NOT NULL)
SELECT state, specialty, grouping(state) = 1 AS state_total, grouping(specialty) = 1 AS specialty_total,
       count(DISTINCT npi) AS provider_count
FROM d GROUP BY CUBE (state, specialty)"""

LINK_FIRST_LAST_ENCOUNTER_SQL = f"""
SELECT treating_provider_npi AS provider_npi, {_SITE} AS practice_site_id,
       min(encounter_ts) AS first_encounter_ts, max(encounter_ts) AS last_encounter_ts,
       count(DISTINCT record_id) AS record_count, count(DISTINCT internal_patient_id) AS patient_count,
       min(received_ts) AS first_received_ts, max(received_ts) AS last_received_ts
FROM encounters WHERE treating_provider_npi IS NOT NULL GROUP BY 1, 2"""

INACTIVE_LINKS_SQL = f"""
WITH l AS ({LINK_FIRST_LAST_ENCOUNTER_SQL})
SELECT provider_npi, practice_site_id, last_encounter_ts,
       CAST(floor((epoch_us(TIMESTAMPTZ '2025-01-01 00:00:00+00') - epoch_us(last_encounter_ts))
                  / 86400000000) AS INT) AS days_inactive
FROM l WHERE last_encounter_ts IS NOT NULL
  AND last_encounter_ts < TIMESTAMPTZ '2025-01-01 00:00:00+00' - INTERVAL 180 DAYS"""

XREF_RUN_DIFF_SQL = f"""
WITH l AS (SELECT DISTINCT treating_provider_npi AS npi, {_SITE} AS site,
                  year({_UTC.format('encounter_ts')}) AS y
           FROM encounters WHERE treating_provider_npi IS NOT NULL
             AND year({_UTC.format('encounter_ts')}) IN (2023, 2024))
SELECT npi AS provider_npi, site AS practice_site_id,
       CASE WHEN max(y) = 2024 THEN 'added' ELSE 'removed' END AS change
FROM l GROUP BY npi, site HAVING count(DISTINCT y) = 1"""

PROVIDER_ACTIVITY_SESSIONS_SQL = f"""
WITH {CURRENT_ENCOUNTERS_SQL},
r AS (SELECT treating_provider_npi AS npi, encounter_ts AS ts, {_SITE} AS site FROM cur
      WHERE treating_provider_npi IS NOT NULL AND encounter_ts IS NOT NULL),
g AS (SELECT *, CASE WHEN lag(ts) OVER w IS NULL
                       OR epoch_us(ts) - epoch_us(lag(ts) OVER w) > 14400000000 THEN 1 ELSE 0 END AS s
      FROM r WINDOW w AS (PARTITION BY npi ORDER BY ts)),
h AS (SELECT *, sum(s) OVER (PARTITION BY npi ORDER BY ts) AS session_no FROM g)
SELECT npi AS provider_npi, min(ts) AS session_start, max(ts) AS session_end,
       count(*) AS encounter_count, count(DISTINCT site) AS site_count
FROM h GROUP BY npi, session_no"""
