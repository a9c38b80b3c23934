"""Hand-built edge cases for sessions and type-2 history, against plain-Python models."""

import datetime as dt
from collections import defaultdict

from provmesh.operators.activity import activity_sessions
from provmesh.operators.history import scd2_versions

ADDR = "struct<line1:string,line2:string,city:string,state:string,postal_code:string>"
T0 = dt.datetime(2024, 3, 1, 0, 0)
H = dt.timedelta(hours=1)
US = dt.timedelta(microseconds=1)


def _sessions_model(rows, gap=4 * H):
    by_npi = defaultdict(list)
    for npi, ts, site in rows:
        by_npi[npi].append((ts, site))
    out = set()
    for npi, evs in by_npi.items():
        evs.sort()
        cur = None
        for ts, site in evs:
            if cur is None or ts - cur["end"] > gap:
                if cur:
                    out.add((npi, cur["start"], cur["end"], cur["n"], len(cur["sites"])))
                cur = {"start": ts, "end": ts, "n": 0, "sites": set()}
            cur["end"], cur["n"] = ts, cur["n"] + 1
            cur["sites"].add(site)
        out.add((npi, cur["start"], cur["end"], cur["n"], len(cur["sites"])))
    return out


def test_sessions_edge_cases(spark):
    # made-up encounter times for three providers
    times = {
        "A": [T0, T0 + 4 * H, T0 + 8 * H + US, T0 + 8 * H + US, T0 + 20 * H],   # exact gap, 1us over, repeat time
        "B": [T0 + i * 3 * H for i in range(40)],                           # one session over many buckets
        "C": [T0 + 3 * H + 59 * 60 * 1_000_000 * US, T0 + 4 * H, T0 + 12 * H],  # straddles a bucket edge
    }
    rows, rid = [], 0
    for npi, ts_list in times.items():
        for i, ts in enumerate(ts_list):
            rid += 1
            rows.append((rid, npi, ts, ts + H, (f"{i % 3} Main St", None, "X", "TX", "75001")))
    enc = spark.createDataFrame(rows, f"record_id long, treating_provider_npi string, encounter_ts timestamp, "
                                      f"received_ts timestamp, encounter_location_address {ADDR}")
    got = {tuple(r) for r in activity_sessions(enc).collect()}
    want = _sessions_model([(r[1], r[2], r[4][0]) for r in rows])
    assert got == want
    assert len([s for s in got if s[0] == "B"]) == 1


def _versions_model(events):
    """events: (npi, ts, rank, id, is_delete, attrs, opened_by) in any order."""
    out = []
    by_npi = defaultdict(list)
    for e in events:
        by_npi[e[0]].append(e)
    for npi, evs in by_npi.items():
        evs.sort(key=lambda e: (e[1], e[2], e[3]))
        open_v = None
        for _, ts, _, _, is_delete, attrs, opened_by in evs:
            if is_delete:
                if open_v:
                    open_v["end"] = ts
                    out.append(open_v)
                    open_v = None
            elif open_v is None or open_v["attrs"] != attrs:
                if open_v:
                    open_v["end"] = ts
                    out.append(open_v)
                open_v = {"npi": npi, "attrs": attrs, "start": ts, "end": None, "by": opened_by}
        if open_v:
            out.append(open_v)
    return {(v["npi"], *v["attrs"], v["start"], v["end"], v["end"] is None, v["by"]) for v in out}


def test_scd2_edge_cases(spark):
    a, b = ("Ann", "Cardio", "Heart", None), ("Ann", "Oncology", "Heart", None)
    # made-up registry events: repeats, delete then re-add, double delete, same-time events
    events = [
        ("N1", T0, 0, 1, False, a, "registry:1"),
        ("N1", T0 + H, 1, 10, False, a, "change:10"),         # identical upsert: no new version
        ("N1", T0 + 2 * H, 1, 11, False, b, "change:11"),
        ("N1", T0 + 3 * H, 1, 12, True, (None,) * 4, "change:12"),
        ("N1", T0 + 4 * H, 1, 13, True, (None,) * 4, "change:13"),  # delete with nothing open
        ("N1", T0 + 5 * H, 1, 14, False, b, "change:14"),          # re-added after a delete
        ("N2", T0, 0, 2, False, a, "registry:2"),
        ("N2", T0, 1, 20, False, b, "change:20"),                  # same time: zero-length version
        ("N2", T0 - H, 1, 21, False, (None, None, None, None), "change:21"),  # late, older change
    ]
    rows = [(e[0], e[4], *e[5][:3], None, e[1], e[2], e[3], None, e[6]) for e in events]
    df = spark.createDataFrame(rows, f"npi string, is_delete boolean, provider_name string, "
                                     f"primary_specialty string, practice_name string, "
                                     f"practice_address {ADDR}, event_ts timestamp, event_rank int, "
                                     f"event_id long, change_id long, opened_by string")
    got = {(r["npi"], r["provider_name"], r["primary_specialty"], r["practice_name"],
            r["practice_address"], r["record_start_ts"], r["record_end_ts"], r["is_current"],
            r["opened_by"]) for r in scd2_versions(df).collect()}
    assert got == _versions_model(events)
