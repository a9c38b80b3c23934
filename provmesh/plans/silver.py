"""Bronze to silver: one row per provider, per practice site and per provider-site link."""

from __future__ import annotations

from pyspark.sql import DataFrame

from provmesh.operators.links import provider_site_links
from provmesh.operators.resolve import resolve_providers, resolve_sites
from provmesh.sources.observations import ENCOUNTERS, REGISTRY, FeedMapping, observations
from provmesh.sources.storage import RunFolder

SILVER_TABLES = ("providers_normalized", "sites_normalized", "provider_site_link")


def build_silver(run: RunFolder, registry: DataFrame, encounters: DataFrame,
                 registry_map: FeedMapping = REGISTRY,
                 encounter_map: FeedMapping = ENCOUNTERS) -> dict[str, DataFrame]:
    """Write the three silver tables of a run from one staged read of both bronze tables.

    Observations of both feeds (with their site ids computed once per row) are written
    to the run folder first; providers, sites and links are then all derived from that
    one snapshot, so the three tables agree even if the bronze inputs change meanwhile,
    and the bronze tables are scanned once instead of once per output.
    """
    obs = run.write(observations(registry, registry_map).unionByName(
        observations(encounters, encounter_map)), "_observations")
    encounter_obs = obs.where(obs.src_rank == encounter_map.rank)
    return {
        "providers_normalized": run.write(resolve_providers(obs, registry_map.rank),
                                          "providers_normalized"),
        "sites_normalized": run.write(resolve_sites(obs), "sites_normalized"),
        "provider_site_link": run.write(provider_site_links(encounter_obs), "provider_site_link"),
    }
