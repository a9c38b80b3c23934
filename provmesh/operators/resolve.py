"""Resolve observations into one row per provider and one row per practice site."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from provmesh.functions.address import display_field
from provmesh.operators.survivorship import first_non_null, first_non_null_with
from provmesh.sources.observations import REGISTRY

PROVIDER_COLUMNS = ["provider_npi", "provider_name_npi", "provider_name_internal",
                    "specialty_npi", "last_seen_source", "canonical_provider_name",
                    "primary_specialty"]

SITE_COLUMNS = ["practice_site_id", "canonical_practice_name", "practice_line1",
                "practice_line2", "practice_city", "practice_state", "practice_postal",
                "last_seen_source"]


def resolve_providers(obs: DataFrame, preferred_rank: int = REGISTRY.rank) -> DataFrame:
    """One row per NPI as written (all NULL NPIs form one provider).

    The preferred feed (the registry) supplies ``provider_name_npi`` and ``specialty_npi``;
    the other feeds supply ``provider_name_internal``. Each is the first non-NULL value in
    observation order. ``last_seen_source`` is the greatest source label, which is the
    registry's label whenever the registry knows the NPI.
    """
    preferred = F.col("src_rank") == preferred_rank
    name, spec, order = F.col("provider_name"), F.col("specialty"), F.col("obs_order")
    return (obs.groupBy(F.col("npi").alias("provider_npi"))
            .agg(first_non_null(F.when(preferred, name), order).alias("provider_name_npi"),
                 first_non_null(F.when(~preferred, name), order).alias("provider_name_internal"),
                 first_non_null(F.when(preferred, spec), order).alias("specialty_npi"),
                 F.max("src").alias("last_seen_source"))
            .withColumns({
                "canonical_provider_name": F.coalesce("provider_name_npi", "provider_name_internal"),
                "primary_specialty": F.col("specialty_npi"),
            })
            .select(*PROVIDER_COLUMNS))


def resolve_specialty(obs: DataFrame) -> DataFrame:
    """Specialty per NPI: the first non-NULL specialty over all feeds in observation order.

    Feeds are ordered by rank first, so the registry's value wins whenever it has one and
    an encounter-side specialty fills in otherwise; ``specialty_source`` names the feed.
    """
    winner = first_non_null_with(F.col("specialty"), F.col("src"), F.col("obs_order"))
    return (obs.groupBy(F.col("npi").alias("provider_npi"))
            .agg(winner.alias("w"))
            .select("provider_npi", F.col("w.value").alias("primary_specialty"),
                    F.col("w.extra").alias("specialty_source")))


def site_attributes() -> list[Column]:
    """Aggregates over a site's observations: its name and each address field, chosen separately.

    Each is the first non-NULL value in observation order, so one row may combine several
    observations. Address fields are trimmed of spaces and upper-cased for display.
    """
    order, addr = F.col("obs_order"), F.col("address")
    fields = {"practice_line1": "line1", "practice_line2": "line2", "practice_city": "city",
              "practice_state": "state", "practice_postal": "postal_code"}
    return [first_non_null(F.col("site_name"), order).alias("canonical_practice_name"),
            *[first_non_null(display_field(addr.getField(f)), order).alias(out) for out, f in fields.items()]]


def resolve_sites(obs: DataFrame) -> DataFrame:
    """One row per practice site id over every observation of every feed.

    The site id itself is computed from the raw address parts.
    """
    return (obs.groupBy("practice_site_id").agg(*site_attributes(), F.max("src").alias("last_seen_source"))
            .select(*SITE_COLUMNS))
