"""Keys, dimensions, building history and lookups on small hand-made rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from urbanlake.operators import scd2
from urbanlake.operators.keys import consecutive_keys
from urbanlake.operators.lookups import lookup_as_of, lookup_unique

SNAP = ("snapshot_date date, building_id string, building_name string, zone_id string, "
        "building_type string, owner_name string, address string, lat double, lon double, "
        "status string")


def _snap(day, bid, name="Hall", zone="Z1", btype="Office", owner="Ann", status="Active"):
    return (dt.date(2026, 2, day) if day < 29 else dt.date(2026, 3, day - 28), bid, name, zone,
            btype, owner, "1 Road", 30.0000005, 31.1234564, status)


def test_consecutive_keys_paths_agree(spark):
    keys = spark.createDataFrame([(f"K{i}",) for i in range(200)], "k string")
    small = consecutive_keys(keys, [F.col("k")], "sk", start=11)
    large = consecutive_keys(keys, [F.col("k")], "sk", start=11, partitions=7,
                             single_task_rows=0)
    a = sorted(tuple(r) for r in small.collect())
    b = sorted(tuple(r) for r in large.collect())
    assert a == b
    ordered = sorted(r["k"] for r in small.collect())
    assert {r["k"]: r["sk"] for r in small.collect()} == {k: i + 11 for i, k in enumerate(ordered)}


def _history_rows(df):
    return sorted((r["building_id"], r["valid_from"], r["valid_to"], r["is_current"],
                   r["building_name"], r["status"], r["owner_name"]) for r in df.collect())


def test_scd2_history_cases(spark):
    # Made-up register snapshots covering each kind of change.
    rows = [
        _snap(25, "B1"), _snap(25, "B2"), _snap(25, "B3"), _snap(25, "B4"), _snap(25, "B5"),
        _snap(25, " B6 "), _snap(25, "B6"),
        _snap(38, "B1"),                               # unchanged
        _snap(38, "B2", name="New Hall"),              # tracked change
        _snap(38, "B3", owner="Bob", btype="Shop"),    # untracked change only
        _snap(38, "B4", status=None),                  # change to NULL
        _snap(38, "B7"),                               # new building; B5 absent
        _snap(38, "B8", name="X"), _snap(38, "B8", name="Y"),  # differing copies: skipped
        _snap(48, "B4", status=None),                  # NULL equals NULL
        _snap(48, "B8", name="Y"),
        _snap(48, "", name="blank id dropped"),
    ]
    snaps = spark.createDataFrame(rows, SNAP)
    hist = scd2.scd2_history(snaps)
    start = dt.datetime(1900, 1, 1)
    m10, m20 = dt.datetime(2026, 3, 10), dt.datetime(2026, 3, 20)
    got = {(r["building_id"], r["valid_from"]): r for r in hist.collect()}
    assert got[("B1", start)]["is_current"] and got[("B1", start)]["valid_to"] is None
    assert got[("B2", start)]["valid_to"] == m10 and not got[("B2", start)]["is_current"]
    assert got[("B2", m10)]["building_name"] == "New Hall" and got[("B2", m10)]["is_current"]
    assert got[("B3", start)]["owner_name"] == "Ann" and ("B3", m10) not in got
    assert got[("B4", m10)]["status"] is None and ("B4", m20) not in got
    assert got[("B5", start)]["is_current"]
    assert ("B7", start) in got and got[("B8", start)]["building_name"] == "Y"
    assert got[("B6", start)]["is_current"] and len([k for k in got if k[0] == "B6"]) == 1
    assert all(k[0] for k in got)
    sks = sorted(r["building_sk"] for r in hist.collect())
    assert sks == list(range(1, len(sks) + 1))
    assert str(got[("B1", start)]["lat"]) == "30.000001"
    # One current version per building, and versions never overlap.
    per = {}
    for r in hist.collect():
        per.setdefault(r["building_id"], []).append(r)
    for versions in per.values():
        assert sum(v["is_current"] for v in versions) == 1
        spans = sorted((v["valid_from"], v["valid_to"] or dt.datetime.max) for v in versions)
        assert all(a[1] <= b[0] for a, b in zip(spans, spans[1:]))


def test_incremental_snapshots_equal_history(spark):
    # Made-up snapshots applied one at a time must give the one-pass history.
    rows = [_snap(25, "B1"), _snap(25, "B2"), _snap(38, "B1", status="Closed"), _snap(38, "B3"),
            _snap(48, "B1", status="Active"), _snap(48, "B2", owner="Cy")]
    snaps = spark.createDataFrame(rows, SNAP)
    for tracked, stamp in ((scd2.HISTORY_TRACKED, False), (scd2.OWNERSHIP_TRACKED, True)):
        dim = None
        for day in sorted({r[0] for r in rows}):
            dim = scd2.apply_snapshot(dim, snaps.where(F.col("snapshot_date") == day), tracked,
                                      stamp)
            dim = dim.cache()
        batch = scd2.scd2_history(snaps, tracked, stamp)
        assert sorted(map(tuple, dim.collect())) == sorted(map(tuple, batch.collect()))


def test_older_snapshot_is_rejected(spark):
    snaps = spark.createDataFrame([_snap(38, "B1")], SNAP)
    dim = scd2.apply_snapshot(None, snaps)
    dim = scd2.apply_snapshot(dim, spark.createDataFrame([_snap(48, "B1", name="Z")], SNAP))
    older = spark.createDataFrame([_snap(25, "B1")], SNAP)
    try:
        scd2.apply_snapshot(dim, older)
    except ValueError:
        return
    raise AssertionError("an older snapshot must be rejected")


def test_older_snapshot_is_rejected_after_a_first_load(spark):
    dim = scd2.apply_snapshot(None, spark.createDataFrame([_snap(38, "B1")], SNAP))
    older = spark.createDataFrame([_snap(25, "B1", name="Z")], SNAP)
    newer = spark.createDataFrame([_snap(48, "B1", name="Z")], SNAP)
    loaded = dt.date(2026, 3, 10)
    with pytest.raises(ValueError):
        scd2.apply_snapshot(dim, older, last_applied=loaded)
    assert scd2.apply_snapshot(dim, newer, last_applied=loaded).count() == 2


def test_ownership_entry_dates(spark):
    rows = [_snap(25, "B1"), _snap(38, "B1", zone="Z9"), _snap(48, "B1", owner="N/A")]
    hist = scd2.scd2_history(spark.createDataFrame(rows, SNAP), scd2.OWNERSHIP_TRACKED, True)
    got = sorted((r["valid_from"], r["entry_date_key"], r["zone_id"]) for r in hist.collect())
    assert got == [(dt.datetime(1900, 1, 1), 20260320, "Z1"),
                   (dt.datetime(2026, 3, 20), 20260320, "Z1")]


def test_as_of_lookup_edges(spark):
    versions = spark.createDataFrame(
        [("B1", 1, dt.datetime(1900, 1, 1), dt.datetime(2026, 3, 10)),
         ("B1", 2, dt.datetime(2026, 3, 10), None)],
        "building_id string, building_sk long, valid_from timestamp_ntz, valid_to timestamp_ntz")
    calls = spark.createDataFrame(
        [("c1", "B1", dt.datetime(2026, 3, 9, 23, 59)), ("c2", "B1", dt.datetime(2026, 3, 10)),
         ("c3", None, dt.datetime(2026, 3, 1)), ("c4", "B9", dt.datetime(2026, 3, 1)),
         ("c5", "B1", None)],
        "call_id string, building_id string, reported_at timestamp_ntz")
    got = sorted((r["call_id"], r["building_sk"]) for r in
                 lookup_as_of(calls, versions, "building_id", "building_sk",
                              "reported_at").collect())
    assert got == [("c1", 1), ("c2", 2)]
    kept = sorted((r["call_id"], r["building_sk"]) for r in
                  lookup_unique(calls, versions, "building_id", "building_sk").collect())
    assert kept == [("c1", 2), ("c2", 2), ("c3", None), ("c4", None), ("c5", 2)]


def test_detect_changes_and_time_grid(spark):
    from urbanlake.operators.lookups import detect_changes
    from urbanlake.operators.quality import time_grid

    current = spark.createDataFrame([("B1", "A", None), ("B2", "B", "x")],
                                    "id string, name string, status string")
    source = spark.createDataFrame([("B1", "A", None), ("B2", "B", None), ("B3", "C", "y")],
                                   "id string, name string, status string")
    got = {r["id"]: r["change"] for r in
           detect_changes(source, current, "id", ["name", "status"]).collect()}
    assert got == {"B1": "unchanged", "B2": "changed", "B3": "new"}
    grid = time_grid(spark.createDataFrame([("M1",), ("M2",)], "m string"), "m",
                     "2026-03-01 00:00:00", "2026-03-01 23:00:00")
    assert grid.count() == 48 and grid.select("m").distinct().count() == 2
