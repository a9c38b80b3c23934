"""Registry history: change events, the current registry, type-2 versions and as-of views.

Events per NPI (compared exactly as written): every registry extract row is an upsert at
its ``updated_ts``; every change row is an upsert or a delete at its ``changed_ts``, its
change type compared after trimming and ignoring case. Events are ordered by time, then
registry rows before changes, then row id or change id. Windows here partition by NPI,
whose event lists are short (a handful of changes), never by a hot key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from provmesh.functions.address import STRIP_CHARS

ATTRIBUTES = ["provider_name", "primary_specialty", "practice_name", "practice_address"]
EVENT_ORDER = ["event_ts", "event_rank", "event_id"]


def registry_events(registry: DataFrame, changes: DataFrame) -> DataFrame:
    """Both tables as one event stream: npi, is_delete, attributes, time and order keys."""
    return extract_events(registry).unionByName(change_events(changes))


def extract_events(registry: DataFrame) -> DataFrame:
    """The registry extract as upserts."""
    return registry.select("npi", F.lit(False).alias("is_delete"), *ATTRIBUTES,
                           F.col("updated_ts").alias("event_ts"), F.lit(0).alias("event_rank"),
                           F.col("row_id").alias("event_id"),
                           F.lit(None).cast("bigint").alias("change_id"),
                           F.concat(F.lit("registry:"), F.col("row_id").cast("string")).alias("opened_by"))


def change_events(changes: DataFrame) -> DataFrame:
    """Change rows as upserts and deletes."""
    kind = F.upper(F.btrim(F.col("change_type"), F.lit(STRIP_CHARS)))
    return changes.select("npi", (kind == "DELETE").alias("is_delete"), *ATTRIBUTES,
                          F.col("changed_ts").alias("event_ts"), F.lit(1).alias("event_rank"),
                          F.col("change_id").alias("event_id"), "change_id",
                          F.concat(F.lit("change:"), F.col("change_id").cast("string")).alias("opened_by"))


def _order_key():
    return F.struct(*[F.col(c) for c in EVENT_ORDER])


def latest_events(events: DataFrame) -> DataFrame:
    """The last event per NPI, deletes included (they shadow older, late upserts).

    A partial/final aggregate: merging two of these results gives the same answer as one
    over the union of their inputs, in any order, so it is also the merge step of the
    batch-by-batch and streaming registry updates.
    """
    payload = F.struct(*[F.col(c) for c in events.columns if c != "npi"])
    return (events.groupBy("npi").agg(F.max_by(payload, _order_key()).alias("e"))
            .select("npi", "e.*"))


def current_registry(latest: DataFrame) -> DataFrame:
    """NPIs whose last event is an upsert, with that event's values and time."""
    return (latest.where(~F.col("is_delete"))
            .select("npi", *ATTRIBUTES, F.col("event_ts").alias("updated_ts"), "change_id"))


def scd2_versions(events: DataFrame) -> DataFrame:
    """Type-2 versions of each NPI's registry record.

    An upsert opens a version unless it repeats the open version's attributes (NULLs
    equal); the open version before an event is the previous event's attributes when
    that was an upsert, and none after a delete. A version ends at the next event that
    replaces it: a delete or the next version-opening upsert.
    """
    w = Window.partitionBy("npi").orderBy(*EVENT_ORDER)
    prev_attrs = F.lag(F.struct(*ATTRIBUTES)).over(w)
    prev_delete = F.lag("is_delete").over(w)
    same = F.coalesce(prev_attrs.eqNullSafe(F.struct(*ATTRIBUTES)), F.lit(False))
    flagged = events.withColumn(
        "opens", ~F.col("is_delete") & (prev_delete.isNull() | prev_delete | ~same))
    boundaries = flagged.where(F.col("opens") | F.col("is_delete"))
    wb = Window.partitionBy("npi").orderBy(*EVENT_ORDER)
    return (boundaries.withColumn("record_end_ts", F.lead("event_ts").over(wb))
            .where(F.col("opens"))
            .select("npi", *ATTRIBUTES, F.col("event_ts").alias("record_start_ts"),
                    "record_end_ts", F.col("record_end_ts").isNull().alias("is_current"),
                    "opened_by"))


def _valid_at(versions: DataFrame, ts) -> DataFrame:
    return versions.where((F.col("record_start_ts") <= ts)
                          & (F.col("record_end_ts").isNull() | (F.col("record_end_ts") > ts)))


def registry_as_of(versions: DataFrame, at: dt.datetime) -> DataFrame:
    """Each NPI's record as it stood at ``at``: the version whose interval contains it.

    Versions of one NPI are disjoint half-open intervals, so at most one qualifies;
    zero-length versions never contain an instant.
    """
    return _valid_at(versions, F.lit(at).cast("timestamp")).select(
        "npi", *ATTRIBUTES, "record_start_ts")


def specialty_as_of(encounters: DataFrame, versions: DataFrame) -> DataFrame:
    """As-of join: each encounter with the treating NPI's registry version at its time.

    An equi-join on NPI followed by the interval condition; each NPI has only a few
    versions, so a busy NPI's encounters meet a handful of rows each, and adaptive
    execution splits a skewed NPI partition.
    """
    enc = (encounters.where(F.col("treating_provider_npi").isNotNull()
                            & F.col("encounter_ts").isNotNull())
           .select("record_id", "received_ts", "treating_provider_npi", "encounter_ts").distinct())
    v = versions.select(F.col("npi").alias("v_npi"), "primary_specialty", "provider_name",
                        "record_start_ts", "record_end_ts")
    cond = ((enc.treating_provider_npi == v.v_npi) & (v.record_start_ts <= enc.encounter_ts)
            & (v.record_end_ts.isNull() | (v.record_end_ts > enc.encounter_ts)))
    return enc.join(v, cond, "left").select(
        "record_id", "received_ts", "treating_provider_npi", "encounter_ts",
        F.col("primary_specialty").alias("specialty_at_encounter"),
        F.col("provider_name").alias("name_at_encounter"),
        F.col("record_start_ts").alias("version_start_ts"))


# --- reference SQL (DuckDB) --------------------------------------------------------------

def _sql_ws() -> str:
    from provmesh.functions.address import sql_chars
    return sql_chars(STRIP_CHARS)


EVENTS_SQL = f"""
events AS (
  SELECT npi, false AS is_delete, provider_name, primary_specialty, practice_name, practice_address,
         updated_ts AS ts, 0 AS rk, row_id AS id, CAST(NULL AS BIGINT) AS change_id,
         'registry:' || CAST(row_id AS VARCHAR) AS opened_by
  FROM npi_registry
  UNION ALL
  SELECT npi, upper(trim(change_type, {_sql_ws()})) = 'DELETE', provider_name, primary_specialty,
         practice_name, practice_address, changed_ts, 1, change_id, change_id,
         'change:' || CAST(change_id AS VARCHAR)
  FROM registry_changes)"""

REGISTRY_UPSERT_SQL = f"""
WITH {EVENTS_SQL},
last AS (SELECT * FROM events QUALIFY row_number() OVER (PARTITION BY npi ORDER BY ts DESC, rk DESC, id DESC) = 1)
SELECT npi, provider_name, primary_specialty, practice_name, practice_address, ts AS updated_ts, change_id
FROM last WHERE NOT is_delete"""

VERSIONS_SQL = f"""
{EVENTS_SQL},
f AS (SELECT *, lag(is_delete) OVER w AS pd,
             (lag(provider_name) OVER w IS NOT DISTINCT FROM provider_name
              AND lag(primary_specialty) OVER w IS NOT DISTINCT FROM primary_specialty
              AND lag(practice_name) OVER w IS NOT DISTINCT FROM practice_name
              AND lag(practice_address) OVER w IS NOT DISTINCT FROM practice_address) AS same
      FROM events WINDOW w AS (PARTITION BY npi ORDER BY ts, rk, id)),
b AS (SELECT *, NOT is_delete AND (pd IS NULL OR pd OR NOT same) AS opens FROM f),
v AS (SELECT *, lead(ts) OVER (PARTITION BY npi ORDER BY ts, rk, id) AS end_ts
      FROM b WHERE opens OR is_delete),
versions AS (SELECT npi, provider_name, primary_specialty, practice_name, practice_address,
                    ts AS record_start_ts, end_ts AS record_end_ts, end_ts IS NULL AS is_current, opened_by
             FROM v WHERE opens)"""

REGISTRY_SCD2_SQL = f"""
WITH {VERSIONS_SQL}
SELECT * FROM versions"""

REGISTRY_AS_OF_SQL = f"""
WITH {VERSIONS_SQL}
SELECT npi, provider_name, primary_specialty, practice_name, practice_address, record_start_ts
FROM versions
WHERE record_start_ts <= TIMESTAMPTZ '2024-01-01 00:00:00+00'
  AND (record_end_ts IS NULL OR record_end_ts > TIMESTAMPTZ '2024-01-01 00:00:00+00')"""

ENCOUNTER_SPECIALTY_AS_OF_SQL = f"""
WITH {VERSIONS_SQL},
e AS (SELECT DISTINCT record_id, received_ts, treating_provider_npi, encounter_ts FROM encounters
      WHERE treating_provider_npi IS NOT NULL AND encounter_ts IS NOT NULL)
SELECT e.record_id, e.received_ts, e.treating_provider_npi, e.encounter_ts,
       v.primary_specialty AS specialty_at_encounter, v.provider_name AS name_at_encounter,
       v.record_start_ts AS version_start_ts
FROM e LEFT JOIN versions v ON v.npi = e.treating_provider_npi AND v.record_start_ts <= e.encounter_ts
  AND (v.record_end_ts IS NULL OR v.record_end_ts > e.encounter_ts)"""
