"""Patients over time and weekly volumes against direct computation on small made-up or stored tables."""

import datetime as dt
import itertools
import math

import numpy as np
from pyspark.sql import functions as F

from provmesh import queries as Q
from provmesh.operators import patients as PT
from provmesh.operators import site_volume as SV
from provmesh.operators import standardize as ST
from provmesh.sources import tables as T

from oracle import duck, duck_rows, rows_of


def test_patients_of_any_period(spark, sf_mid, tmp_path):
    enc = T.encounters(spark, sf_mid)
    spring = F.col("received_ts") < F.lit("2024-03-10T00:00:00Z").cast("timestamp")
    PT.add_daily_patients(spark, enc.where(spring), str(tmp_path))
    table = PT.add_daily_patients(spark, enc, str(tmp_path))
    step = table.step
    assert PT.add_daily_patients(spark, enc, str(tmp_path)).step == step
    found = rows_of(PT.patients_in_periods(table.read(), Q.PERIODS))
    periods = ", ".join(f"(DATE '{a}', DATE '{b}')" for a, b in Q.PERIODS)
    exact = duck_rows(duck(sf_mid), f"""
        SELECT treating_provider_npi, a, b, count(DISTINCT internal_patient_id) FROM encounters, (VALUES {periods}) p(a, b)
        WHERE treating_provider_npi IS NOT NULL AND CAST(timezone('UTC', encounter_ts) AS DATE) BETWEEN a AND b GROUP BY ALL""")
    assert found == exact  # so few patients are counted exactly


def test_large_patient_counts_do_not_depend_on_parts(spark):
    rows = spark.range(60_000).select(F.lit("1").alias("treating_provider_npi"), F.col("id").cast("string").alias("internal_patient_id"),
                                      F.timestamp_seconds(F.col("id") % 3 * 86400).alias("encounter_ts"))
    period = [(dt.date(1970, 1, 1), dt.date(1970, 1, 2))]
    at_once = PT.patients_in_periods(PT.daily_patients(rows), period).collect()
    parts = [PT.daily_patients(rows.where(F.col("internal_patient_id") % 5 == k)) for k in range(5)]
    again = PT.patients_in_periods(parts[0].union(parts[1]).union(parts[2]).union(parts[3]).union(parts[4]).union(parts[0]), period)
    assert at_once == again.collect() and abs(at_once[0]["approx_patients"] / 40_000 - 1) < 0.05


def test_pathways_match_brute_force(spark):
    npis = {"A": "1234567893", "B": "1245319599", "C": "1003000126"}
    ways = ["ABA", "AB", "AAB", "CAB", "BC", "C", "ABCA", ""]  # made-up patients by the specialties they saw
    start = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    enc = [(10 * p + i, f"p{p}", f" {npis[s]}", start + dt.timedelta(days=i), start)
           for p, way in enumerate(ways) for i, s in enumerate(way)] + [(900, None, npis["A"], start, start), (901, "p9", "x", start, start)]
    registry = [(1, npis["A"], " a"), (0, npis["A"], ""), (2, npis["B"], "b"), (3, npis["B"], "z"), (4, npis["C"], "C")]
    found = PT.care_pathways(
        spark.createDataFrame(enc, "record_id long, internal_patient_id string, treating_provider_npi string, encounter_ts timestamp, received_ts timestamp"),
        spark.createDataFrame(registry, "row_id long, npi string, primary_specialty string"), 2 / 7)
    walked = ["".join(k for k, _ in itertools.groupby(w)) for w in ways if w]
    passes = lambda way, path: all(s in rest for rest in [iter(way)] for s in path)
    paths = ("".join(p) for n in range(2, 5) for p in itertools.product("ABC", repeat=n))
    want = {tuple(p): sum(passes(w, p) for w in walked) for p in paths}
    assert {tuple(r["pathway"]): r["patient_count"] for r in found.collect()} == {p: n for p, n in want.items() if n >= 2}


def test_tokens_follow_the_secret(spark, sf_small):
    enc, words = T.encounters(spark, sf_small), ST.abbreviation_map(T.street_words(spark, sf_small))
    one, same, other = (PT.deidentified_encounters(enc, words, s) for s in ("s1", "s1", "s2"))
    assert rows_of(one) == rows_of(same)
    tokens = {r[0] for r in one.select("patient_token").collect()}
    assert not tokens & {r[0] for r in other.select("patient_token").where("patient_token IS NOT NULL").collect()}
    con = duck(sf_small)
    assert len(tokens - {None}) == con.execute("SELECT count(DISTINCT internal_patient_id) FROM (SELECT DISTINCT ON (record_id) * FROM encounters ORDER BY record_id, received_ts DESC)").fetchone()[0]
    spans = lambda rows: sorted((b - a).total_seconds() for a, b in rows if a)
    moved = one.where("patient_token IS NOT NULL").groupBy("patient_token").agg(F.min("shifted_ts"), F.max("shifted_ts")).drop("patient_token")
    cur = "SELECT DISTINCT ON (record_id) * FROM encounters ORDER BY record_id, received_ts DESC"
    assert spans(moved.collect()) == spans(con.execute(
        f"SELECT min(encounter_ts), max(encounter_ts) FROM ({cur}) WHERE internal_patient_id IS NOT NULL GROUP BY internal_patient_id").fetchall())


def _shifts_by_hand(counts, start=0):
    n, term = len(counts), lambda a, k: a * math.log(a / k) if a else 0.0
    splits = [(2 * (term(sum(counts[:k]), k) + term(sum(counts[k:]), n - k) - term(sum(counts), n)), k) for k in range(4, n - 3)]
    if not splits or max(splits)[0] < 10:
        return []
    score, k = next(s for s in splits if s[0] > max(splits)[0] - 1e-9)
    here = (start + k, sum(counts[:k]) / k, sum(counts[k:]) / (n - k), score)
    return sorted([here, *_shifts_by_hand(counts[:k], start), *_shifts_by_hand(counts[k:], start + k)])


def test_volume_shifts_match_the_definition(spark):
    pick = np.random.default_rng(2)
    series = [pick.poisson(np.repeat(pick.choice([0, 1, 4, 20], 4), 13)) for _ in range(40)] + [np.zeros(52, int), np.array([30] * 4 + [0] * 48)]
    for counts in series:
        assert np.allclose(SV.shifts(counts), _shifts_by_hand(counts.tolist()))
    monday = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    visits = [("s", monday + dt.timedelta(days=7 * w, hours=i)) for w, n in enumerate([9] * 6 + [0] * 6) for i in range(n)]
    visits += [("s", monday - dt.timedelta(seconds=1)), ("s", monday + dt.timedelta(days=84))]  # outside of the weeks
    found = SV.site_volume_shifts(spark.createDataFrame(visits, "std_site_id string, encounter_ts timestamp"), dt.date(2024, 1, 1), dt.date(2024, 3, 18))
    assert [tuple(r)[:4] for r in found.collect()] == [("s", dt.date(2024, 2, 12), 9.0, 0.0)]
