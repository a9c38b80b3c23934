"""Feed mappings: how each source table turns into provider and site observations.

Every feed is described once by a :class:`FeedMapping` (its label, its preference rank and
which columns carry the NPI, names, specialty, location and ordering). Any number of feeds
then become one observation table with the same columns, so one survivorship rule serves
providers and sites alike.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from provmesh.functions.address import site_id_of_struct

REGISTRY_LABEL = "NPI Registry"
ENCOUNTER_LABEL = "InternalPatientSystem"
LINK_RELATIONSHIP = "provider_at"


@dataclass(frozen=True)
class FeedMapping:
    """Which columns of a source table carry each observation field.

    ``order`` lists SQL expressions giving the observation order within the feed; feeds
    combined in one table must give the same number and types of order expressions.
    ``rank`` orders feeds: a lower rank is preferred when values conflict.
    """

    label: str
    rank: int
    npi: str
    provider_name: str
    site_name: str
    address: str
    order: tuple[str, ...]
    specialty: str | None = None
    event_time: str | None = None

    def with_specialty(self, column: str | None) -> "FeedMapping":
        return replace(self, specialty=column)

    def with_event_time(self, column: str | None) -> "FeedMapping":
        return replace(self, event_time=column)

    def with_order(self, *order: str) -> "FeedMapping":
        return replace(self, order=tuple(order))


REGISTRY = FeedMapping(
    label=REGISTRY_LABEL, rank=0, npi="npi", provider_name="provider_name",
    site_name="practice_name", address="practice_address",
    order=("row_id", "CAST(NULL AS TIMESTAMP)"), specialty="primary_specialty",
    event_time="updated_ts")

ENCOUNTERS = FeedMapping(
    label=ENCOUNTER_LABEL, rank=1, npi="treating_provider_npi",
    provider_name="treating_provider_name", site_name="encounter_location_name",
    address="encounter_location_address", order=("record_id", "received_ts"),
    event_time="encounter_ts")


def observation_order(mapping: FeedMapping) -> Column:
    """Struct that sorts observations: feed rank first, then the feed's own order."""
    fields = [F.lit(mapping.rank).alias("rank")]
    fields += [F.expr(e).alias(f"k{i}") for i, e in enumerate(mapping.order)]
    return F.struct(*fields)


def observations(df: DataFrame, mapping: FeedMapping) -> DataFrame:
    """One observation per source row with the standard columns.

    Columns: ``src``, ``src_rank``, ``obs_order``, ``npi``, ``provider_name``,
    ``specialty``, ``site_name``, ``address``, ``practice_site_id`` and ``event_ts``.
    """
    specialty = (F.col(mapping.specialty) if mapping.specialty
                 else F.lit(None).cast("string"))
    event_ts = (F.col(mapping.event_time) if mapping.event_time
                else F.lit(None).cast("timestamp"))
    return df.select(
        F.lit(mapping.label).alias("src"),
        F.lit(mapping.rank).alias("src_rank"),
        observation_order(mapping).alias("obs_order"),
        F.col(mapping.npi).alias("npi"),
        F.col(mapping.provider_name).alias("provider_name"),
        specialty.alias("specialty"),
        F.col(mapping.site_name).alias("site_name"),
        F.col(mapping.address).alias("address"),
        site_id_of_struct(mapping.address).alias("practice_site_id"),
        event_ts.alias("event_ts"),
    )


def combine(*parts: DataFrame) -> DataFrame:
    """UNION ALL of observation tables by column name."""
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def feed_observations(registry: DataFrame, encounters: DataFrame,
                      registry_map: FeedMapping = REGISTRY,
                      encounter_map: FeedMapping = ENCOUNTERS) -> DataFrame:
    """Observations of both feeds, registry first in the observation order."""
    return combine(observations(registry, registry_map), observations(encounters, encounter_map))


def require_columns(df: DataFrame, *columns: str) -> DataFrame:
    """Pass a table through unchanged, failing clearly when a required column is missing."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"input lacks required column(s): {', '.join(missing)}")
    return df


def provider_rows(df: DataFrame, mapping: FeedMapping) -> DataFrame:
    """A feed's provider claims: NPI, name and specialty, tagged with the feed's label.

    The registry's columns are named ``provider_name_npi``/``specialty_npi``, the other
    feeds' ``provider_name_internal``/``specialty_internal``.
    """
    suffix = "npi" if mapping.rank == REGISTRY.rank else "internal"
    specialty = (F.col(mapping.specialty) if mapping.specialty else F.lit(None).cast("string"))
    return df.select(F.col(mapping.npi).alias("provider_npi"),
                     F.col(mapping.provider_name).alias(f"provider_name_{suffix}"),
                     specialty.alias(f"specialty_{suffix}"),
                     F.lit(mapping.label).alias("src"))


def site_rows(df: DataFrame, mapping: FeedMapping) -> DataFrame:
    """A feed's site claims: the address trimmed and upper-cased, the name as written."""
    from provmesh.functions.address import display_field
    a = F.col(mapping.address)
    return df.select(*[display_field(a.getField(f)).alias(o) for f, o in (
        ("line1", "line1"), ("line2", "line2"), ("city", "city"), ("state", "state"),
        ("postal_code", "postal"))],
        F.col(mapping.site_name).alias("practice_name"), F.lit(mapping.label).alias("src"))
