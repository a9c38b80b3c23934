import pytest

from provmesh import queries as Q
from provmesh.operators import publish as P

from oracle import assert_same, duck


@pytest.mark.parametrize("name,sql", [
    ("gold_view", P.GOLD_VIEW_SQL),
    ("resolve_providers", P.RESOLVED_PROVIDERS_TABLE_SQL),
    ("resolve_sites", P.RESOLVED_SITES_TABLE_SQL),
    ("provider_site_links", P.PROVIDER_SITE_LINKS_SQL),
])
def test_against_reference_sql(spark, sf_mid, name, sql):
    assert_same(getattr(Q, name)(spark, sf_mid), duck(sf_mid), sql)


def test_view_has_one_row_per_link(spark, sf_small):
    view = Q.gold_view(spark, sf_small)
    links = Q.provider_site_links(spark, sf_small)
    assert view.count() == links.count()
    assert view.select("provider_npi", "practice_site_id").distinct().count() == links.count()
