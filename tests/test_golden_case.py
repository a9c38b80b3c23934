"""A hand-worked case: four registry records and six encounters through silver and gold."""

import datetime as dt

import pytest

from provmesh.operators import links as L
from provmesh.operators import publish as P
from provmesh.operators import resolve as R
from provmesh.sources import observations as O

ADDR = "struct<line1:string,line2:string,city:string,state:string,postal_code:string>"

# Made-up registry records and encounters; row ids fix the observation order.
REGISTRY = [
    (1, "1234567893", "SMITH, JANE", "Cardiology", "Heart Center", ("100 Main St", None, "Austin", "TX", "78701")),
    (2, "1234567893", "Jane Smith", "Geriatrics", None, ("100 Main St", "Suite 2", "Austin", "TX", "78701")),
    (3, "1000000002", None, "Oncology", None, ("9 Oak Ave", None, "Boston", "MA", "02110")),
    (4, "1000000003", "LEE, SAM", None, "Elm Practice", ("5 Elm Rd", None, "Dallas", "TX", "75201")),
]
ENCOUNTERS = [
    (1, "P1", "1234567893", "Dr. Smith", "Heart Ctr", (" 100 main st ", "", "austin", "tx", "78701")),
    (2, "P2", "1234567893", "Dr. Smith", "Heart Ctr", ("100  Main St", None, "Austin", "TX", "78701")),
    (3, "P3", "1234567893", "Dr. Smith", "Heart Ctr", ("100   Main St", None, "Austin", "TX", "78701")),
    (4, "P4", "1000000002", "Dr. Patel", "Oak Clinic", ("9 Oak Ave", None, "Boston", "MA", "02110")),
    (5, "P5", None, "Dr. Lee", "Elm Clinic", ("5 Elm Rd", None, "Dallas", "TX", "75201")),
    (6, "P6", "1000000004", "Dr. Kim", None, None),
]


@pytest.fixture(scope="module")
def feeds(spark):
    reg = spark.createDataFrame(
        [r + ("NPI Registry", dt.datetime(2024, 1, 1)) for r in REGISTRY],
        f"row_id long, npi string, provider_name string, primary_specialty string, "
        f"practice_name string, practice_address {ADDR}, source_system string, updated_ts timestamp")
    enc = spark.createDataFrame(
        [e + (dt.datetime(2024, 1, e[0], 9), dt.datetime(2024, 1, e[0], 10), None, "InternalPatientSystem")
         for e in ENCOUNTERS],
        f"record_id long, internal_patient_id string, treating_provider_npi string, "
        f"treating_provider_name string, encounter_location_name string, "
        f"encounter_location_address {ADDR}, encounter_ts timestamp, received_ts timestamp, "
        f"treating_specialty string, source_system string")
    obs = O.feed_observations(reg, enc)
    enc_obs = O.observations(enc, O.ENCOUNTERS)
    return R.resolve_providers(obs), R.resolve_sites(obs), L.provider_site_links(enc_obs)


def test_gold_providers(feeds):
    providers, _, _ = feeds
    got = {tuple(r) for r in P.gold_providers(providers).collect()}
    assert got == {
        ("1234567893", "SMITH, JANE", "Cardiology", "NPI Registry"),
        ("1000000002", "Dr. Patel", "Oncology", "NPI Registry"),
        ("1000000003", "LEE, SAM", None, "NPI Registry"),
        ("1000000004", "Dr. Kim", None, "InternalPatientSystem"),
        (None, "Dr. Lee", None, "InternalPatientSystem"),
    }


def test_gold_sites(feeds):
    _, sites, _ = feeds
    got = {tuple(r) for r in P.gold_sites(sites).collect()}
    assert got == {
        ("57bf5aa6441ddac4", "Heart Center", "100 MAIN ST", "", "AUSTIN", "TX", "78701", "NPI Registry"),
        ("b8c2ab800e9536d3", None, "100 MAIN ST", "SUITE 2", "AUSTIN", "TX", "78701", "NPI Registry"),
        ("1dc1ebd5ce3b265e", "Heart Ctr", "100   MAIN ST", None, "AUSTIN", "TX", "78701", "InternalPatientSystem"),
        ("60c9ad401f4d9d11", "Oak Clinic", "9 OAK AVE", None, "BOSTON", "MA", "02110", "NPI Registry"),
        ("699f73e27c5bd349", "Elm Practice", "5 ELM RD", None, "DALLAS", "TX", "75201", "NPI Registry"),
        ("500fdcc0491c0a59", None, None, None, None, None, None, "InternalPatientSystem"),
    }


def test_links_and_view(feeds):
    providers, sites, links = feeds
    want = {
        ("1234567893", "57bf5aa6441ddac4", "provider_at", "InternalPatientSystem"),
        ("1234567893", "1dc1ebd5ce3b265e", "provider_at", "InternalPatientSystem"),
        ("1000000002", "60c9ad401f4d9d11", "provider_at", "InternalPatientSystem"),
        ("1000000004", "500fdcc0491c0a59", "provider_at", "InternalPatientSystem"),
    }
    assert {tuple(r) for r in P.gold_xref(links).collect()} == want
    view = P.gold_view(links, providers, sites)
    assert {(r[0], r[3]) for r in view.collect()} == {(a, b) for a, b, _, _ in want}


def test_address_fallback_matches_the_npi_less_encounter(spark, feeds):
    from pyspark.sql import functions as F
    from provmesh.functions.address import site_id_of_struct
    reg = spark.createDataFrame(
        [r for r in REGISTRY],
        f"row_id long, npi string, provider_name string, primary_specialty string, "
        f"practice_name string, practice_address {ADDR}")
    enc = spark.createDataFrame(
        [(e[0], dt.datetime(2024, 1, e[0], 10), e[2], e[5]) for e in ENCOUNTERS],
        f"record_id long, received_ts timestamp, npi string, a {ADDR}")
    rows = enc.select("record_id", "received_ts", "npi",
                      site_id_of_struct("a").alias("practice_site_id"))
    candidates = L.registry_site_candidates(O.observations(
        reg, O.REGISTRY.with_event_time(None)))
    got = {r["record_id"]: (r["match_method"], r["matched_npi"], r["candidate_count"])
           for r in L.address_fallback(rows, candidates).collect()}
    assert got[5] == ("address", "1000000003", 1)
    assert got[6] == ("npi", "1000000004", 0)
