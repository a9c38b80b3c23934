"""Silver to gold: three published tables and the flat provider-site view."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from provmesh.functions.address import EMPTY_SITE_ID
from provmesh.operators import publish as P
from provmesh.sources.storage import RunFolder, overwrite, read_published

GOLD_TABLES = ("gold_canonical_providers", "gold_canonical_sites", "gold_provider_site_xref",
               "gold_hcp_view")


def build_gold(run: RunFolder, silver: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Write the four gold tables of a run; the view is built from the silver tables."""
    providers = silver["providers_normalized"]
    sites = silver["sites_normalized"]
    links = silver["provider_site_link"]
    return {
        "gold_canonical_providers": run.write(P.gold_providers(providers), "gold_canonical_providers"),
        "gold_canonical_sites": run.write(P.gold_sites(sites), "gold_canonical_sites"),
        "gold_provider_site_xref": run.write(P.gold_xref(links), "gold_provider_site_xref"),
        "gold_hcp_view": run.write(P.gold_view(links, providers, sites), "gold_hcp_view"),
    }


def publish_gold(spark: SparkSession, silver_root: str, gold_root: str, drop_null_provider: bool = True,
                 drop_empty_site: bool = True) -> DataFrame:
    """Publish the gold tables from stored silver tables, as ``<gold_root>/<table>``; returns the view.

    Reads the newest committed silver run and replaces each gold table whole. The provider without
    an NPI never has links; the empty site, which stands for missing addresses, takes its links along.
    """
    providers, sites, links = (read_published(spark, silver_root, t) for t in (
        "providers_normalized", "sites_normalized", "provider_site_link"))
    if drop_null_provider:
        providers = providers.where(F.col("provider_npi").isNotNull())
    if drop_empty_site:
        sites, links = (t.where(F.col("practice_site_id") != EMPTY_SITE_ID) for t in (sites, links))
    tables = (P.gold_providers(providers), P.gold_sites(sites), P.gold_xref(links), P.gold_view(links, providers, sites))
    for name, table in zip(GOLD_TABLES, tables):
        overwrite(table, f"{gold_root.rstrip('/')}/{name}")
    return spark.read.parquet(f"{gold_root.rstrip('/')}/gold_hcp_view")
