"""The view kept current batch by batch equals the view built at once."""

import datetime as dt

from provmesh.operators import links as L
from provmesh.operators import publish as P
from provmesh.operators import resolve as R
from provmesh.operators.history import current_registry, latest_events, registry_events
from provmesh.plans import gold_refresh as GR
from provmesh.plans.incremental import BatchTable
from provmesh.sources import observations as O
from provmesh.sources import tables as T

from oracle import rows_of


def _built_at_once(spark, folder, events):
    """gold_view over the current registry, its records in the order of their NPIs."""
    by_npi = O.REGISTRY.with_order("npi", "CAST(NULL AS TIMESTAMP)")
    enc = O.observations(T.encounters(spark, folder),
                         O.ENCOUNTERS.with_order("lpad(CAST(record_id AS STRING), 20, '0')", "received_ts"))
    obs = O.observations(current_registry(latest_events(events)), by_npi).unionByName(enc)
    return P.gold_view(L.provider_site_links(enc), R.resolve_providers(obs), R.resolve_sites(obs))


def test_equals_the_view_built_at_once(spark, data_root, tmp_path):
    folder = f"{data_root}/odd"
    registry, changes, encounters = (t(spark, folder) for t in (T.registry, T.registry_changes, T.encounters))
    events = registry_events(registry, changes)
    batches = [("record_id % 3 = 0", "event_id % 2 = 0"), ("record_id % 3 > 0", "event_id % 5 = 0"),
               ("record_id % 2 = 0", "true")]  # the last batch repeats rows of both earlier ones
    for step, (seen, known) in enumerate(batches):
        table = BatchTable(spark, str(tmp_path))  # opened anew, as after a stop
        GR.apply_batch(table, {str(step): 1}, encounters.where(seen), events.where(known))
    assert rows_of(GR.current_view(table)) == rows_of(_built_at_once(spark, folder, events))


def test_a_batch_stores_only_links_that_it_changes(spark, tmp_path):
    address = "struct<line1: string, line2: string, city: string, state: string, postal_code: string>"
    record = f"npi string, provider_name string, primary_specialty string, practice_name string, practice_address {address}"
    registry = spark.createDataFrame([], f"{record}, row_id long, updated_ts timestamp")
    changes = spark.createDataFrame([], f"{record}, change_id long, batch_id long, change_type string, changed_ts timestamp")
    place = {"line1": "1 Elm St", "line2": None, "city": "Troy", "state": "NY", "postal_code": "12180"}
    # Made up for the test: a visit a month to three providers in turn.
    rows = [(i, f"{i % 3}", f"Name {i % 3}", "Clinic", place, dt.datetime(2022 + i // 12, i % 12 + 1, 5)) for i in range(36)]
    encounters = spark.createDataFrame(rows, "record_id long, treating_provider_npi string, treating_provider_name string, "
                                       f"encounter_location_name string, encounter_location_address {address}, received_ts timestamp")
    refreshed = GR.refresh_gold(spark, registry, changes, encounters, str(tmp_path))
    assert {(r["provider_npi"], r["canonical_provider_name"]) for r in refreshed.collect()} == {(f"{n}", f"Name {n}") for n in range(3)}
    table = BatchTable(spark, str(tmp_path))
    assert len(table.sizes) == 13 and table.step == 4  # the extract, and twelve quarters in two parts
    assert table.read().where("link IS NOT NULL").count() == 3
