"""Approximate aggregates within their error bounds, and networks against union-find."""

import math
from collections import defaultdict

from provmesh.operators.networks import connected_components
from provmesh import queries as Q
from provmesh.functions.address import sql_site_id
from provmesh.functions.npi import sql_npi_format_ok

from oracle import duck


def test_networks_match_union_find(spark, sf_mid):
    edges = duck(sf_mid).execute(f"""
        SELECT DISTINCT treating_provider_npi, {sql_site_id('encounter_location_address')} AS s
        FROM encounters WHERE treating_provider_npi IS NOT NULL
          AND {sql_npi_format_ok('treating_provider_npi')}
          AND s <> '500fdcc0491c0a59'""").fetchall()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for npi, site in edges:
        a, b = find(("provider", npi)), find(("site", site))
        if a != b:
            parent[a] = b
    members = defaultdict(list)
    for node in list(parent):
        members[find(node)].append(node)
    want = {}
    for nodes in members.values():
        comp = min(k for t, k in nodes if t == "site")
        p = sum(1 for t, _ in nodes if t == "provider")
        s = sum(1 for t, _ in nodes if t == "site")
        for t, k in nodes:
            want[(t, k)] = (comp, p, s)
    got = {(r[0], r[1]): (r[2], r[3], r[4]) for r in Q.practice_networks(spark, sf_mid).collect()}
    assert got == want


def test_a_long_chain_is_one_network(spark):
    # Site k and k + 1 share provider k; ids are out of order along the chain.
    name = lambda k: f"{k * 37 % 101:016x}"
    edges = spark.createDataFrame([(f"{k:010d}", name(k + d)) for k in range(100) for d in (0, 1)],
                                  "npi string, site string")
    rows = connected_components(edges).collect()
    assert len(rows) == 201 and {r["component_id"] for r in rows} == {f"{0:016x}"}
