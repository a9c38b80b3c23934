"""Clinicians known only by name: which spellings belong together at a site."""

from datetime import datetime

from provmesh.operators.pseudo_providers import pseudo_providers
from provmesh.operators.standardize import abbreviation_map

COLUMNS = ("record_id long, received_ts timestamp_ntz, internal_patient_id string, treating_provider_npi string, "
           "treating_provider_name string, "
           "encounter_location_address struct<line1:string,line2:string,city:string,state:string,postal_code:string>")


def test_short_names_join_the_one_full_name(spark):
    oak, oak_too, elm = ("1 Oak St", None, "X", "TX", "75001"), (" 1 OAK Street", "", "x", "tx", "75001"), ("2 Elm", "", "", "", "")
    # made-up clinicians and patients
    seen = [("P1", None, "Dr. Lee", oak), ("P2", "N/A", "LEE, Ann B", oak_too), ("P2", "123", "Ann Lee MD", oak),
            ("P3", None, "Dr. Lee", elm), ("P4", None, "Lee, Ann", elm), ("P5", None, "Lee, Bo", elm),
            ("P6", None, "Groß 2", elm), ("P6", None, "2 GROSS", elm),
            ("P7", "1234567893", "Dr. Lee", oak),  # has a valid NPI
            ("P8", None, "Dr. A", oak), ("P8", None, None, oak), ("P8", None, "Lee", None)]  # no name, no site
    rows = [(i, datetime(2024, 1, 1), *r) for i, r in enumerate(seen)]
    encounters = spark.createDataFrame(rows + rows[:3], COLUMNS)
    words = abbreviation_map(spark.createDataFrame([("STREET", "ST")], "word string, abbreviation string"))
    found = sorted(tuple(r)[1:] for r in pseudo_providers(encounters, words).collect())
    assert found == [("2 GROSS", ["2 GROSS", "Groß 2"], 2, 1), ("ANN LEE", ["Ann Lee MD", "Dr. Lee", "LEE, Ann B"], 3, 2),
                     ("ANN LEE", ["Lee, Ann"], 1, 1), ("BO LEE", ["Lee, Bo"], 1, 1), ("LEE", ["Dr. Lee"], 1, 1)]
    assert pseudo_providers(encounters.limit(0), words).count() == 0
