"""Sensor reports, enrichment and features against their SQL statements."""

import pytest

from tests.oracle import assert_matches
from urbanlake.plans import sensor_features as SF
from urbanlake.plans import sensor_reports as SR

CASES = [
    (SR.energy_stats, SR.ENERGY_STATS_SQL, False),
    (SR.traffic_stats, SR.TRAFFIC_STATS_SQL, False),
    (SR.traffic_by_zone, SR.TRAFFIC_BY_ZONE_SQL, True),
    (SR.traffic_by_hour, SR.TRAFFIC_BY_HOUR_SQL, True),
    (SR.traffic_rush_comparison, SR.TRAFFIC_RUSH_COMPARISON_SQL, True),
    (SR.bus_stats, SR.BUS_STATS_SQL, False),
    (SR.bus_by_route, SR.BUS_BY_ROUTE_SQL, True),
    (SR.bus_by_period, SR.BUS_BY_PERIOD_SQL, True),
    (SR.bus_crowding, SR.BUS_CROWDING_SQL, True),
    (SR.waste_stats, SR.WASTE_STATS_SQL, False),
    (SR.waste_urgent_by_zone, SR.WASTE_URGENT_BY_ZONE_SQL, True),
    (SR.waste_zone_priority, SR.WASTE_ZONE_PRIORITY_SQL, True),
    (SR.waste_collection_times, SR.WASTE_COLLECTION_TIMES_SQL, True),
    (SR.critical_containers, SR.CRITICAL_CONTAINERS_SQL, False),
    (SR.emergency_stats, SR.EMERGENCY_STATS_SQL, False),
    (SR.emergency_by_type, SR.EMERGENCY_BY_TYPE_SQL, True),
    (SR.emergency_by_zone, SR.EMERGENCY_BY_ZONE_SQL, True),
    (SR.emergency_by_priority, SR.EMERGENCY_BY_PRIORITY_SQL, True),
    (SR.emergency_hotspots, SR.EMERGENCY_HOTSPOTS_SQL, True),
    (SR.emergency_by_hour, SR.EMERGENCY_BY_HOUR_SQL, True),
    (SR.top_delayed_zones, SR.TOP_DELAYED_ZONES_SQL, True),
    (SR.peak_emergency_hours, SR.PEAK_EMERGENCY_HOURS_SQL, True),
    (SR.top_critical_event_types, SR.TOP_CRITICAL_EVENT_TYPES_SQL, True),
    (SF.energy_enrichment, SF.ENERGY_ENRICHMENT_SQL, False),
    (SF.traffic_enrichment, SF.TRAFFIC_ENRICHMENT_SQL, False),
    (SF.bus_enrichment, SF.BUS_ENRICHMENT_SQL, False),
    (SF.waste_enrichment, SF.WASTE_ENRICHMENT_SQL, False),
    (SF.emergency_enrichment, SF.EMERGENCY_ENRICHMENT_SQL, False),
    (SF.energy_features, SF.ENERGY_FEATURES_SQL, False),
    (SF.traffic_features, SF.TRAFFIC_FEATURES_SQL, False),
    (SF.bus_features, SF.BUS_FEATURES_SQL, False),
    (SF.waste_features, SF.WASTE_FEATURES_SQL, False),
    (SF.emergency_features, SF.EMERGENCY_FEATURES_SQL, False),
]


@pytest.mark.parametrize("query,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, query, sql, ordered, folder):
    data_dir = f"{data_root}/{folder}"
    assert_matches(query(spark, data_dir), sql, data_dir, ordered=ordered)


ADDED = [
    (SR.topic_delivery_quality, SR.TOPIC_DELIVERY_QUALITY_SQL),
    (SR.energy_hourly_consumption, SR.ENERGY_HOURLY_CONSUMPTION_SQL),
    (SR.energy_readings_deduplicated, SR.ENERGY_READINGS_DEDUPLICATED_SQL),
]


@pytest.mark.parametrize("query,sql", ADDED, ids=[c[0].__name__ for c in ADDED])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_added_queries_match_sql(spark, data_root, query, sql, folder):
    data_dir = f"{data_root}/{folder}"
    assert_matches(query(spark, data_dir), sql, data_dir)
