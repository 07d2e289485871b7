"""Planning reports and rejected readings: against SQL, and on made-up calls."""

import datetime as dt

import pytest

from tests.oracle import assert_matches
from urbanlake.operators.planning_reports import peak_open_calls
from urbanlake.plans import planning, warehouse

CASES = [(planning.emergency_peak_load, planning.EMERGENCY_PEAK_LOAD_SQL), (planning.device_health, planning.DEVICE_HEALTH_SQL),
         (planning.building_efficiency, planning.BUILDING_EFFICIENCY_SQL), (warehouse.fact_load_rejects, warehouse.FACT_LOAD_REJECTS_SQL)]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, query, sql, folder):
    assert_matches(query(spark, f"{data_root}/{folder}"), sql, f"{data_root}/{folder}")


def test_rejected_and_loaded_readings_add_up(spark, sf001):
    rejected = {r.table_name: r["count"] for r in warehouse.fact_load_rejects(spark, sf001).groupBy("table_name").count().collect()}
    facts = {"traffic_readings": warehouse.fact_traffic_load, "emergency_calls": warehouse.fact_emergency_calls_load}
    for table, load in facts.items():
        assert rejected[table] + load(spark, sf001).count() == spark.read.parquet(f"{sf001}/{table}.parquet").count()


def test_calls_past_midnight_and_calls_that_only_touch(spark):
    at = lambda day, hour: dt.datetime(2026, 3, day, hour)
    calls = [("Z1", at(1, 22), at(3, 0)), ("Z1", at(1, 23), at(2, 1)), ("Z1", at(2, 1), at(2, 2)), ("Z2", at(1, 5), at(1, 5)), (None, at(1, 1), at(1, 2))]
    found = peak_open_calls(spark.createDataFrame(calls, "zone_id string, reported_at timestamp_ntz, resolved_at timestamp_ntz"))
    assert sorted(map(tuple, found.collect())) == [("Z1", dt.date(2026, 3, 1), 2, at(1, 23)), ("Z1", dt.date(2026, 3, 2), 2, at(2, 0))]
