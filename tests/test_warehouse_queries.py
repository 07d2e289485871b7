"""Warehouse dimensions and facts against their SQL statements."""

import pytest

from tests.oracle import assert_matches
from urbanlake.plans import jobs
from urbanlake.plans import warehouse as W

CASES = [
    (W.dimension_keys, W.DIMENSION_KEYS_SQL, False),
    (W.calendar_dimension, W.CALENDAR_DIMENSION_SQL, False),
    (jobs.silver_deduplicated_readings, jobs.SILVER_DEDUPLICATED_READINGS_SQL, False),
    (W.buildings_scd2_history, W.BUILDINGS_SCD2_HISTORY_SQL, False),
    (W.buildings_scd2_ownership, W.BUILDINGS_SCD2_OWNERSHIP_SQL, False),
    (W.fact_traffic_load, W.FACT_TRAFFIC_LOAD_SQL, False),
    (W.fact_energy_load, W.FACT_ENERGY_LOAD_SQL, False),
    (W.fact_bus_gps_load, W.FACT_BUS_GPS_LOAD_SQL, False),
    (W.fact_emergency_calls_load, W.FACT_EMERGENCY_CALLS_LOAD_SQL, False),
    (W.fact_waste_load, W.FACT_WASTE_LOAD_SQL, False),
    (W.fact_traffic_keep_unmatched, W.FACT_TRAFFIC_KEEP_UNMATCHED_SQL, False),
    (W.silver_cleaning, W.SILVER_CLEANING_SQL, False),
    (W.traffic_by_zone_name, W.TRAFFIC_BY_ZONE_NAME_SQL, True),
    (W.energy_by_building_type, W.ENERGY_BY_BUILDING_TYPE_SQL, True),
]


@pytest.mark.parametrize("query,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, query, sql, ordered, folder):
    data_dir = f"{data_root}/{folder}"
    assert_matches(query(spark, data_dir), sql, data_dir, ordered=ordered)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_building_changes_match_sql(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    assert_matches(W.building_changes_by_snapshot(spark, data_dir),
                   W.BUILDING_CHANGES_BY_SNAPSHOT_SQL, data_dir, ordered=True)
