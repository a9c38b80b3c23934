"""Loading a folder of delivered files, and publishing gold from stored silver."""

import datetime as dt

import duckdb
from pyspark.sql import functions as F

from provmesh import queries as Q
from provmesh.__main__ import main
from provmesh.functions.address import EMPTY_SITE_ID
from provmesh.plans.gold import GOLD_TABLES, publish_gold
from provmesh.operators.standardize import GOLD_VIEW_STANDARDIZED_SQL
from provmesh.plans.silver import SILVER_TABLES, build_silver
from provmesh.sources import tables as T
from provmesh.sources.storage import RunFolder, latest_committed_run, read_published

from oracle import assert_same

# Made-up deliveries: junk, blank lines, a byte-order mark, a carriage return, no final line end.
FILES = {
    "landing/registry/dt=1/a b+ü%.jsonl": '﻿{"npi":"1"}\n\n \t\r\njunk\n{"npi":"2"}\r\n',
    "landing/registry/dt=1/copy1.jsonl": '{"npi":"3"}\n',
    "landing/registry/dt=2/copy2.jsonl": '{"npi":"3"}\n',
    "landing/registry/dt=2/open.jsonl": '{"npi":"3"}',
    "landing/registry/dt=2/marked.jsonl": '﻿{"npi":"3"}\n',
    "landing/encounters/x.jsonl": '[1]\n{"record_id":7}\n',
    "landing/encounters/empty.jsonl": "",
}


def _write(folder, files):
    for name, text in files.items():
        path = folder / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(text.encode())


def test_publish_gold_from_stored_silver(spark, tmp_path, sf_small):
    run = RunFolder(spark, str(tmp_path / "silver"))
    build_silver(run, T.registry(spark, sf_small), T.encounters(spark, sf_small))
    run.commit(list(SILVER_TABLES))
    gold = str(tmp_path / "gold")
    everything = sorted(map(str, Q.gold_view(spark, sf_small).collect()))
    assert sorted(map(str, publish_gold(spark, run.root, gold, False, False).collect())) == everything
    for _ in range(2):  # a second run leaves the same rows
        view = publish_gold(spark, run.root, gold)
        assert sorted(map(str, view.collect())) == [r for r in everything if EMPTY_SITE_ID not in r]
    providers, sites, links, _ = (spark.read.parquet(f"{gold}/{t}") for t in GOLD_TABLES)
    assert providers.where(F.col("provider_npi").isNull()).isEmpty() and providers.where("provider_npi = ''").count() == 1
    assert sites.where(F.col("practice_site_id") == EMPTY_SITE_ID).isEmpty()
    assert links.where(F.col("practice_site_id") == EMPTY_SITE_ID).isEmpty()


def test_one_command_from_files_to_gold(spark, tmp_path, data_root, sf_small):
    files = {}
    for r in T.feed_lines(spark, sf_small).orderBy("file_name", "line_no").collect():
        files[r["file_name"]] = files.get(r["file_name"], "") + r["line"] + "\n"
    _write(tmp_path / "in", files)
    for _ in range(2):
        main(["landing_folder_to_gold", str(tmp_path / "in"), "--street-words", f"{sf_small}/street_words.parquet",
              "--root", str(tmp_path / "out"), "--run-date", "2025-02-01", "--build-id", "b7"])
    read = lambda table: read_published(spark, str(tmp_path / "out"), table)
    folder = f"{tmp_path}/out/runs/{latest_committed_run(spark, str(tmp_path / 'out'))}"
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    order = "row_number() OVER (ORDER BY file_name, line_no)"
    con.execute(f"CREATE VIEW npi_registry AS SELECT *, {order} AS row_id FROM '{folder}/bronze_npi_raw/*.parquet'")
    con.execute(f"""CREATE VIEW encounters AS SELECT * EXCLUDE (encounter_ts), {order} AS record_id,
                    TIMESTAMPTZ '2025-01-01 00:00:00+00' AS received_ts FROM '{folder}/bronze_internal_raw/*.parquet'""")
    con.execute(f"CREATE VIEW street_words AS SELECT * FROM '{sf_small}/street_words.parquet'")
    view = read("gold_hcp_view")
    assert {tuple(r) for r in view.select("ingest_date", "build_id").distinct().collect()} == {(dt.date(2025, 2, 1), "b7")}
    assert_same(view.drop("ingest_date", "build_id"), con, GOLD_VIEW_STANDARDIZED_SQL)
    assert read("gold_provider_site_xref").count() == view.count() > 0
    assert view.join(read("gold_canonical_providers"), "provider_npi", "left_anti").isEmpty()
    assert view.join(read("gold_canonical_sites"), "practice_site_id", "left_anti").isEmpty()
