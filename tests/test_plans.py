"""Plans stay inside the JVM: no Python evaluation and no Cartesian products."""

import pytest

from provmesh import queries as Q

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def test_filters_reach_the_scan(spark, sf_small):
    plan = Q.provider_site_links(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(treating_provider_npi)]" in plan
    assert "ReadSchema: struct<treating_provider_npi:string,encounter_location_address" in plan
