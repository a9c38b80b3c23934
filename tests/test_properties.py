"""Results do not depend on duplicated input, partitioning or reruns; gold invariants hold."""

import tempfile

from provmesh import queries as Q
from provmesh.operators import links as L
from provmesh.operators import publish as P
from provmesh.operators import resolve as R
from provmesh.plans.silver import build_silver
from provmesh.sources import observations as O
from provmesh.sources import tables as T
from provmesh.sources.storage import RunFolder

from oracle import rows_of


def _view(registry, encounters):
    obs = O.feed_observations(registry, encounters)
    links = L.provider_site_links(O.observations(encounters, O.ENCOUNTERS))
    return P.gold_view(links, R.resolve_providers(obs), R.resolve_sites(obs))


def test_view_ignores_duplicated_input(spark, sf_small):
    reg, enc = T.registry(spark, sf_small), T.encounters(spark, sf_small)
    base = rows_of(_view(reg, enc))
    assert rows_of(_view(reg.unionByName(reg), enc.unionByName(enc))) == base


def test_view_ignores_partitioning(spark, sf_small):
    reg, enc = T.registry(spark, sf_small), T.encounters(spark, sf_small)
    base = rows_of(_view(reg, enc))
    assert rows_of(_view(reg.repartition(5, "npi"), enc.repartition(7).sortWithinPartitions("received_ts"))) == base
    assert rows_of(_view(reg.coalesce(1), enc.coalesce(1))) == base


def test_silver_rerun_is_identical(spark, sf_small):
    reg, enc = T.registry(spark, sf_small), T.encounters(spark, sf_small)
    root = tempfile.mkdtemp(prefix="provmesh-test-")
    first = build_silver(RunFolder(spark, root), reg, enc)
    second = build_silver(RunFolder(spark, root), reg, enc)
    for name in first:
        assert rows_of(first[name]) == rows_of(second[name])


def test_gold_invariants(spark, sf_mid):
    checks = {r["check_name"]: r["violations"] for r in Q.gold_integrity_checks(spark, sf_mid).collect()}
    for name in ("provider_key_unique", "site_key_unique", "link_key_unique",
                 "link_without_provider", "link_without_site", "view_minus_links"):
        assert checks[name] == 0, name
    assert checks["null_npi_provider"] == 1
