"""Batch-merged tables equal a single full computation, across stops, restarts and late rows."""

import pytest
from pyspark.sql import functions as F

from provmesh import queries as Q
from provmesh.operators import history as H
from provmesh.plans import incremental
from provmesh.plans.incremental import (BatchTable, ingest_deliveries, merge_link_days,
                                        merge_registry_batches, merge_scd2_batches)
from provmesh.sources import tables as T
from provmesh.sources.storage import replace_partitions

from oracle import assert_same, duck, rows_of


@pytest.fixture
def root(tmp_path):
    return str(tmp_path / "table")


def test_registry_batches_with_restart_equal_reference(spark, sf_small, root):
    reg, chg = T.registry(spark, sf_small), T.registry_changes(spark, sf_small)
    merge_registry_batches(spark, reg, chg.where("batch_id <= 3"), root)
    final = merge_registry_batches(spark, reg, chg, root)
    assert_same(final, duck(sf_small), H.REGISTRY_UPSERT_SQL)
    steps = BatchTable(spark, root).step
    again = merge_registry_batches(spark, reg, chg, root)
    assert rows_of(again) == rows_of(final)
    assert BatchTable(spark, root).step == steps


def test_history_merged_by_batch_with_restart_equals_reference(spark, sf_small, root):
    reg, chg = T.registry(spark, sf_small), T.registry_changes(spark, sf_small)
    weeks = chg.where("batch_id <= 20")
    merge_scd2_batches(spark, reg, weeks.where("batch_id <= 3"), root)
    final = merge_scd2_batches(spark, reg, weeks, root)
    assert rows_of(final) == rows_of(H.scd2_versions(H.registry_events(reg, weeks)))


def test_a_day_delivered_in_two_parts_is_merged_whole(spark, sf_small, root):
    enc = T.encounters(spark, sf_small)
    noon = F.lit("2024-03-05T12:00:00Z").cast("timestamp")
    merge_link_days(spark, enc.where(F.col("received_ts") < noon), root)
    final = merge_link_days(spark, enc, root)
    assert rows_of(final) == rows_of(Q.link_first_last_encounter(spark, sf_small))
    assert BatchTable(spark, root).sizes["2024-03-05"] == enc.where("date(received_ts) = '2024-03-05'").count()


def test_merging_no_encounters_gives_no_links(spark, sf_small, root):
    assert merge_link_days(spark, T.encounters(spark, sf_small).limit(0), root).collect() == []


def test_a_batch_that_a_stop_cut_short_replaces_only_itself(spark, root):
    first = BatchTable(spark, root)
    first.merge(spark.range(3), {"a": 3})
    replace_partitions(spark.range(7, 9).withColumn("batch", F.lit("step 2")), f"{root}/rows", "batch")  # never noted
    again = BatchTable(spark, root)
    assert again.pending({"a": 3, "b": 2}) == {"b": 2} and again.pending({"a": 4}) == {"a": 4}
    again.merge(spark.range(3, 5), {"b": 2})
    assert sorted(r.id for r in BatchTable(spark, root).read().collect()) == [0, 1, 2, 3, 4]


def test_registry_tables_start_empty(spark, sf_small, root):
    reg, chg = T.registry(spark, sf_small).limit(0), T.registry_changes(spark, sf_small).limit(0)
    assert merge_registry_batches(spark, reg, chg, root).collect() == []
    assert merge_scd2_batches(spark, reg, chg, f"{root}-history").collect() == []


def test_many_waiting_days_land_in_few_parts(spark, root, monkeypatch):
    """Made-up deliveries of thirty days, of which one had landed before."""
    lines = spark.createDataFrame(
        [(i, "registry", f"landing/registry/dt=2023-01-{i // 2 + 1:02d}/reg.jsonl", i % 2 + 1, "{}") for i in range(60)],
        "line_id long, feed string, file_name string, line_no int, line string")
    ingest_deliveries(spark, lines.where("line_id < 2"), root)
    parts = []
    monkeypatch.setattr(incremental, "replace_partitions", lambda *a: (parts.append(a), replace_partitions(*a)))
    landed = ingest_deliveries(spark, lines, root)
    assert rows_of(landed.select("file_name", "line_no")) == rows_of(lines.select("file_name", "line_no"))
    assert len(parts) <= incremental.LANDING_PARTS
    parts.clear()
    ingest_deliveries(spark, lines, root)
    assert not parts
