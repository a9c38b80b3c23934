"""Patients over time: how many in any period, their ways through specialties, and a copy without identities."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from provmesh.functions.address import standardized_fields
from provmesh.functions.time import utc_date
from provmesh.operators.activity import current_encounters
from provmesh.operators.standardize import trimmed_valid_npi
from provmesh.plans.incremental import BatchTable, batch_sizes

SKETCH_SIZE = 13  # 2 ** 13 patients are counted exactly, more with a standard error of about 1.1%


def daily_patients(encounters: DataFrame) -> DataFrame:
    """A sketch of the patients of each provider and day."""
    return (encounters.where(F.col("treating_provider_npi").isNotNull() & F.col("encounter_ts").isNotNull())
            .groupBy(F.col("treating_provider_npi").alias("provider_npi"), utc_date("encounter_ts").alias("day"))
            .agg(F.theta_sketch_agg("internal_patient_id", SKETCH_SIZE).alias("patients")))


def add_daily_patients(spark: SparkSession, encounters: DataFrame, root: str) -> BatchTable:
    """Bring the stored sketches up to date with the encounters of new receipt months.

    A day may get sketches from several months. They are merged when a period is asked for, and a
    patient who is in several of them counts once.
    """
    table = BatchTable(spark, root)
    month = F.trunc(utc_date("received_ts"), "month")
    new = table.pending(batch_sizes(encounters, month))
    if new or table.schema is None:
        table.merge(daily_patients(encounters.where(month.cast("string").isin(list(new)))), new)
    return table


def patients_in_periods(daily: DataFrame, periods: list[tuple[dt.date, dt.date]]) -> DataFrame:
    """Estimated distinct patients per provider and period, first and last day included, from the sketches alone."""
    asked = F.array(*[F.struct(F.lit(a).alias("first_day"), F.lit(b).alias("last_day")) for a, b in periods])
    inside = F.filter(asked, lambda p: F.col("day").between(p["first_day"], p["last_day"]))
    return (daily.where(F.col("day").between(min(a for a, _ in periods), max(b for _, b in periods)))  # reaches the scan
            .select("provider_npi", "patients", F.explode(inside).alias("period"))
            .groupBy("provider_npi", "period.first_day", "period.last_day")
            .agg(F.theta_sketch_estimate(F.theta_union_agg("patients", SKETCH_SIZE)).alias("approx_patients")))


def care_pathways(encounters: DataFrame, registry: DataFrame, least_share: float = 0.02) -> DataFrame:
    """Sequences of specialties that at least ``least_share`` of all patients pass through, others in between allowed."""
    specialty = F.upper(F.trim("primary_specialty"))
    specialties = (registry.select(trimmed_valid_npi(F.col("npi")).alias("npi"), specialty.alias("specialty"), "row_id")
                   .where("npi IS NOT NULL AND specialty <> ''").groupBy("npi").agg(F.min_by("specialty", "row_id").alias("specialty")))
    visits = (current_encounters(encounters, "internal_patient_id", "treating_provider_npi", "encounter_ts")
              .where("internal_patient_id IS NOT NULL AND encounter_ts IS NOT NULL")
              .withColumn("npi", trimmed_valid_npi(F.col("treating_provider_npi"))).join(specialties, "npi"))
    order = F.array_sort(F.collect_list(F.struct("encounter_ts", "record_id", "specialty")))
    seen = visits.groupBy("internal_patient_id").agg(order["specialty"].alias("seen"))
    changes = F.filter("seen", lambda s, i: (i == 0) | (s != F.get("seen", i - 1)))
    patients = seen.select(F.transform(changes, lambda s: F.array(s)).alias("sequence")).cache()
    total = patients.count()
    found = PrefixSpan(minSupport=least_share * (1 - 1e-9), maxPatternLength=2**31 - 1).findFrequentSequentialPatterns(patients)
    share = F.col("freq") / F.lit(max(total, 1))
    return found.where((F.size("sequence") > 1) & (share >= least_share)).select(
        F.flatten("sequence").alias("pathway"), F.col("freq").alias("patient_count"), share.alias("patient_share"))


def deidentified_encounters(encounters: DataFrame, abbreviations: Column, secret: str) -> DataFrame:
    """Current encounters with a token for each patient, times moved by a patient's own number of days, and rough places.

    Token and number come from keyed hashes of the patient's id; without the secret neither can be computed.
    """
    def keyed(purpose: str) -> Column:
        key = F.sha2(F.lit(f"{purpose}:{secret}"), 256)
        inner = F.sha2(F.concat(key, F.coalesce(F.concat(F.lit("id:"), "internal_patient_id"), F.lit("none"))), 256)
        return F.sha2(F.concat(key, inner), 256)

    days = F.pmod(F.conv(F.substring(keyed("days"), 1, 15), 16, 10).cast("long"), F.lit(365)) + 1
    place = standardized_fields("encounter_location_address", abbreviations)
    return (current_encounters(encounters, "internal_patient_id", "encounter_ts", "treating_provider_npi", "encounter_location_address")
            .select(F.when(F.col("internal_patient_id").isNotNull(), keyed("token")).alias("patient_token"),
                    (F.col("encounter_ts") - F.make_dt_interval(days.cast("int"))).alias("shifted_ts"),
                    trimmed_valid_npi(F.col("treating_provider_npi")).alias("provider_npi"), place["std_state"].alias("state"),
                    F.when(place["std_postal"].rlike(r"\A[0-9]{5}\z"), F.substring(place["std_postal"], 1, 3)).alias("zip3")))
