"""The full refresh against reference SQL over the bronze tables it committed."""

import tempfile

import duckdb

from provmesh.operators.publish import GOLD_VIEW_SQL
from provmesh.plans.gold import GOLD_TABLES
from provmesh.plans.refresh import end_to_end
from provmesh.plans.silver import SILVER_TABLES
from provmesh.sources import tables as T
from provmesh.sources.storage import RunFolder, latest_committed_run, read_published

from oracle import assert_same


def test_end_to_end_view_and_rerun(spark, sf_mid):
    root = tempfile.mkdtemp(prefix="provmesh-test-")
    lines = T.feed_lines(spark, sf_mid)
    view = end_to_end(spark, lines, root)
    first_run = latest_committed_run(spark, root)
    reg_path = RunFolder(spark, root, first_run).path("bronze_npi_raw")
    enc_path = RunFolder(spark, root, first_run).path("bronze_internal_raw")

    # Bronze rows are observed in (file, line) order: number them so the stored-table SQL
    # applies unchanged.
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"""CREATE VIEW npi_registry AS SELECT
        row_number() OVER (ORDER BY file_name, line_no) AS row_id, *,
        CAST(NULL AS TIMESTAMPTZ) AS updated_ts FROM read_parquet('{reg_path}/*.parquet')""")
    con.execute(f"""CREATE VIEW encounters AS SELECT
        row_number() OVER (ORDER BY file_name, line_no) AS record_id, *,
        CAST(NULL AS VARCHAR) AS treating_specialty, TIMESTAMPTZ '2000-01-01 00:00:00+00' AS received_ts
        FROM read_parquet('{enc_path}/*.parquet')""")
    assert_same(view, con, GOLD_VIEW_SQL)

    # a second run over the same lines publishes identical tables
    end_to_end(spark, lines, root)
    second_run = latest_committed_run(spark, root)
    assert second_run != first_run
    for table in ("bronze_npi_raw", "bronze_internal_raw", "quarantine_lines", "providers_normalized",
                  "sites_normalized", "provider_site_link", "gold_canonical_providers",
                  "gold_canonical_sites", "gold_provider_site_xref", "gold_hcp_view"):
        a = RunFolder(spark, root, first_run).read(table)
        b = read_published(spark, root, table)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, table
