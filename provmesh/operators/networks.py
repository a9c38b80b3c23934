"""Practice networks: connected components of the provider-site link graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from provmesh.functions.address import EMPTY_SITE_ID
from provmesh.functions.npi import npi_format_ok
from provmesh.session import reliable_checkpoint


def network_edges(links: DataFrame) -> DataFrame:
    """Distinct (npi, site) edges: well-formed NPIs and real sites only."""
    return (links.where(F.coalesce(npi_format_ok("provider_npi"), F.lit(False))
                        & (F.col("practice_site_id") != EMPTY_SITE_ID))
            .select(F.col("provider_npi").alias("npi"), F.col("practice_site_id").alias("site"))
            .distinct())


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for every node with a link.

    Alternates two contractions until every node points straight at its smallest one: a node's
    larger neighbours are linked to its smallest neighbour, then so are its smaller ones. The
    number of rounds grows with the logarithm of the longest chain. Each round is stored, and
    only its count of links still to move reaches the driver.
    """
    edges = reliable_checkpoint(links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                                .distinct())
    while True:
        both = edges.union(edges.select("v", "u"))
        smallest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = (both.join(smallest, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .where("u <> v").distinct())
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(least, "u").select(F.explode(F.array(
            F.struct(F.col("u"), F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
            .select("e.*").where("u <> v").distinct())
        new = reliable_checkpoint(small)
        # Done when no node has two targets and no target points elsewhere.
        open_nodes = (new.groupBy("u").count().where("count > 1").select("u")
                      .union(new.select("v").distinct().join(new.select(F.col("u").alias("v")), "v", "left_semi")))
        if open_nodes.isEmpty():
            return new.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                new.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
        edges = new


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of (npi, site) edges with the smallest site id of its component."""
    # The first character tells the kinds apart and puts sites first.
    links = edges.select(F.concat(F.lit("1"), "npi").alias("a"), F.concat(F.lit("0"), "site").alias("b"))
    return components(links).select(
        F.when(F.col("node").startswith("0"), "site").otherwise("provider").alias("node_type"),
        F.expr("substring(node, 2)").alias("node_key"), F.expr("substring(component, 2)").alias("component_id"))


def practice_networks(links: DataFrame) -> DataFrame:
    """Every linked node with its network id and the network's provider and site counts."""
    nodes = connected_components(network_edges(links))
    sizes = nodes.groupBy("component_id").agg(
        F.count_if(F.col("node_type") == "provider").alias("component_providers"),
        F.count_if(F.col("node_type") == "site").alias("component_sites"))
    return nodes.join(sizes, "component_id").select(
        "node_type", "node_key", "component_id", "component_providers", "component_sites")
