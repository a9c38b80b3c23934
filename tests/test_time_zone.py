"""Calendar reports follow the UTC calendar whatever the session time zone is."""

import pytest

from provmesh import queries as Q
from provmesh.operators import activity as A
from provmesh.operators import quality as QA

from oracle import assert_same, duck

CASES = {
    "late_arrival_report": A.LATE_ARRIVAL_REPORT_SQL,
    "site_monthly_encounters": A.SITE_MONTHLY_ENCOUNTERS_SQL,
    "provider_quarterly_pivot": A.PROVIDER_QUARTERLY_PIVOT_SQL,
    "xref_run_diff": A.XREF_RUN_DIFF_SQL,
    "inactive_links": A.INACTIVE_LINKS_SQL,
    "data_quality_summary": QA.DATA_QUALITY_SUMMARY_SQL,
}


@pytest.fixture
def new_york(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize("name", sorted(CASES))
def test_utc_calendar_in_another_zone(new_york, sf_mid, name):
    df = getattr(Q, name)(new_york, sf_mid)
    # collect in UTC so timestamps compare as UTC wall-clock values
    rows = df.collect()
    new_york.conf.set("spark.sql.session.timeZone", "UTC")
    assert_same(new_york.createDataFrame(rows, df.schema), duck(sf_mid), CASES[name])
