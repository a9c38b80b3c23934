"""Each step of the pipeline on a few made-up rows with expected rows worked out by hand."""

import datetime as dt

import pytest

from provmesh import queries as Q

ADDRESS = "struct<line1:string,line2:string,city:string,state:string,postal_code:string>"
NOON = dt.datetime(2024, 1, 1, 12)
RAW, UPPER = (" 5 Elm St ", None, "Troy", "ny", "12180"), ("5 ELM ST", "", "TROY", "NY", "12180")
REG, ENC = "NPI Registry", "InternalPatientSystem"
ELM, NO_SITE = "84f12078951bb503", "500fdcc0491c0a59"
REGISTRY = [(1, "11", "Ann", None, " Elm Clinic ", RAW, REG, NOON), (2, "11", "Anna", "Dentist", None, None, REG, NOON),
            (3, None, "X", "Y", "Z", UPPER, REG, NOON)]
ENCOUNTERS = [(7, "p", "11", "Dr Ann", None, "elm", UPPER, NOON, NOON, ENC), (8, "p", None, "Bo", None, None, None, NOON, NOON, ENC),
              (9, "q", "22", None, None, "Oak", RAW, NOON, NOON, ENC)]
SITES = [("5 ELM ST", None, "TROY", "NY", "12180", " Elm Clinic ", REG), (None,) * 6 + (REG,), ("5 ELM ST", "", "TROY", "NY", "12180", "Z", REG),
         ("5 ELM ST", "", "TROY", "NY", "12180", "elm", ENC), (None,) * 6 + (ENC,), ("5 ELM ST", None, "TROY", "NY", "12180", "Oak", ENC)]
LINKS = [("11", ELM, "provider_at", ENC, "Ann", "Dentist"), ("22", ELM, "provider_at", ENC, None, None)]
PLACE = (" Elm Clinic ", "5 ELM ST", "", "TROY", "NY", "12180")
EXPECTED = {
    "parquet_scan": REGISTRY,
    "parquet_overwrite": ENCOUNTERS,
    "source_passthrough": REGISTRY,
    "registry_provider_rows": [("11", "Ann", None, REG), ("11", "Anna", "Dentist", REG), (None, "X", "Y", REG)],
    "encounter_provider_rows": [("11", "Dr Ann", None, ENC), (None, "Bo", None, ENC), ("22", None, None, ENC)],
    "union_provider_rows": [("11", "Ann", None, REG, None, None), ("11", "Anna", "Dentist", REG, None, None), (None, "X", "Y", REG, None, None),
                            ("11", None, None, ENC, "Dr Ann", None), (None, None, None, ENC, "Bo", None), ("22", None, None, ENC, None, None)],
    "registry_site_rows": SITES[:3],
    "encounter_site_rows": SITES[3:],
    "union_site_rows": SITES,
    "flatten_address": [(REG, 1, None, *RAW), (REG, 2, None, *[None] * 5), (REG, 3, None, *UPPER),
                        (ENC, 7, NOON, *UPPER), (ENC, 8, NOON, *[None] * 5), (ENC, 9, NOON, *RAW)],
    "source_tag": [(REG, 0, "11", ELM), (REG, 0, "11", NO_SITE), (REG, 0, None, ELM), (ENC, 1, "11", ELM), (ENC, 1, None, NO_SITE), (ENC, 1, "22", ELM)],
    "first_non_null": [("11", "Ann", "Dentist"), (None, "X", "Y"), ("22", None, None)],
    "last_seen_source": [("11", REG), (None, REG), ("22", ENC)],
    "link_provider_join": LINKS,
    "link_site_join": [(site, npi, *rest, *PLACE) for npi, site, *rest in LINKS],
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(REGISTRY, f"row_id long, npi string, provider_name string, primary_specialty string, practice_name string, "
                          f"practice_address {ADDRESS}, source_system string, updated_ts timestamp").write.parquet(f"{path}/npi_registry.parquet")
    spark.createDataFrame(ENCOUNTERS, f"record_id long, internal_patient_id string, treating_provider_npi string, treating_provider_name string, "
                          f"treating_specialty string, encounter_location_name string, encounter_location_address {ADDRESS}, "
                          f"encounter_ts timestamp, received_ts timestamp, source_system string").write.parquet(f"{path}/encounters.parquet")
    return path


@pytest.mark.parametrize("step", EXPECTED)
def test_rows_of_step(spark, folder, step):
    assert sorted(map(tuple, getattr(Q, step)(spark, folder).collect()), key=repr) == sorted(EXPECTED[step], key=repr)
