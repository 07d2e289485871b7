"""Reports over the decoded sensor topics (energy, traffic, buses, bins and
emergency calls), read straight from the landed reading tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from urbanlake.operators import sensor_reports as R
from urbanlake.sources.tables import read_table


def _energy(spark, data_dir):
    return read_table(spark, data_dir, "energy_readings")


def _traffic(spark, data_dir):
    return read_table(spark, data_dir, "traffic_readings")


def _bus(spark, data_dir):
    return read_table(spark, data_dir, "bus_pings")


def _bins(spark, data_dir):
    return read_table(spark, data_dir, "bin_readings")


def _calls(spark, data_dir):
    return read_table(spark, data_dir, "emergency_calls")


def energy_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, range and sample deviation of kWh over good-quality readings."""
    return R.energy_stats(_energy(spark, data_dir))


ENERGY_STATS_SQL = """
SELECT avg(kwh) AS avg_kwh, min(kwh) AS min_kwh, max(kwh) AS max_kwh,
       stddev_samp(kwh) AS std_kwh
FROM energy_readings WHERE quality_flag = 'GOOD'
"""


def traffic_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicle count summary and mean speed of readings with a count."""
    return R.traffic_stats(_traffic(spark, data_dir))


TRAFFIC_STATS_SQL = """
SELECT avg(vehicle_count) AS avg_vehicles, min(vehicle_count) AS min_vehicles,
       max(vehicle_count) AS max_vehicles, avg(avg_speed_kmh) AS avg_speed
FROM traffic_readings WHERE vehicle_count IS NOT NULL
"""


def traffic_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw zone id: mean vehicles, mean speed and readings, busiest first."""
    return R.traffic_by_zone(_traffic(spark, data_dir))


TRAFFIC_BY_ZONE_SQL = """
SELECT zone_id, avg(vehicle_count) AS avg_vehicles, avg(avg_speed_kmh) AS avg_speed,
       count(*) AS readings
FROM traffic_readings WHERE vehicle_count IS NOT NULL
GROUP BY zone_id ORDER BY avg_vehicles DESC NULLS LAST, zone_id ASC NULLS LAST
"""


def traffic_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour of day: mean vehicles and mean speed."""
    return R.traffic_by_hour(_traffic(spark, data_dir))


TRAFFIC_BY_HOUR_SQL = """
SELECT try_cast(substr(time_key, 1, 2) AS INTEGER) AS hour,
       avg(vehicle_count) AS avg_vehicles, avg(avg_speed_kmh) AS avg_speed
FROM traffic_readings WHERE vehicle_count IS NOT NULL
GROUP BY 1 ORDER BY 1 ASC NULLS LAST
"""


def traffic_rush_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings inside and outside rush hours compared."""
    return R.traffic_rush_comparison(_traffic(spark, data_dir))


TRAFFIC_RUSH_COMPARISON_SQL = """
WITH t AS (
  SELECT *, try_cast(substr(time_key, 1, 2) AS INTEGER) AS hour
  FROM traffic_readings WHERE vehicle_count IS NOT NULL)
SELECT CASE WHEN hour BETWEEN 7 AND 9 OR hour BETWEEN 17 AND 19 THEN 1 ELSE 0 END
         AS is_rush_hour,
       avg(vehicle_count) AS avg_vehicles, avg(avg_speed_kmh) AS avg_speed,
       count(*) AS readings
FROM t GROUP BY 1 ORDER BY 1
"""


def bus_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean occupancy, mean speed and delayed pings."""
    return R.bus_stats(_bus(spark, data_dir))


BUS_STATS_SQL = """
SELECT avg(occupancy_est) AS avg_occupancy, avg(speed_kmh) AS avg_speed,
       CAST(count_if(speed_kmh < 15) AS BIGINT) AS total_delays
FROM bus_pings WHERE occupancy_est IS NOT NULL
"""


def bus_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per route: occupancy, speed, delays and pings, most occupied first."""
    return R.bus_by_route(_bus(spark, data_dir))


BUS_BY_ROUTE_SQL = """
SELECT route_id, avg(occupancy_est) AS avg_occupancy, avg(speed_kmh) AS avg_speed,
       CAST(count_if(speed_kmh < 15) AS BIGINT) AS total_delays, count(*) AS readings
FROM bus_pings WHERE occupancy_est IS NOT NULL
GROUP BY route_id ORDER BY avg_occupancy DESC NULLS LAST, route_id ASC NULLS LAST
"""


def bus_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per five-way period of the day: mean occupancy and speed."""
    return R.bus_by_period(_bus(spark, data_dir))


BUS_BY_PERIOD_SQL = """
WITH b AS (
  SELECT *, try_cast(substr(time_key, 1, 2) AS INTEGER) AS hour
  FROM bus_pings WHERE occupancy_est IS NOT NULL)
SELECT CASE WHEN hour < 6 THEN 0 WHEN hour < 10 THEN 1 WHEN hour < 16 THEN 2
            WHEN hour < 20 THEN 3 ELSE 4 END AS time_period,
       avg(occupancy_est) AS avg_occupancy, avg(speed_kmh) AS avg_speed
FROM b GROUP BY 1 ORDER BY 1
"""


def bus_crowding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crowded pings (occupancy above 80) per route and hour."""
    return R.bus_crowding(_bus(spark, data_dir))


BUS_CROWDING_SQL = """
SELECT route_id, try_cast(substr(time_key, 1, 2) AS INTEGER) AS hour, count(*) AS count
FROM bus_pings WHERE occupancy_est > 80
GROUP BY 1, 2 ORDER BY count DESC, route_id ASC NULLS LAST, hour ASC NULLS LAST
"""


def waste_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean fill, readings needing collection and critical readings."""
    return R.waste_stats(_bins(spark, data_dir))


WASTE_STATS_SQL = """
SELECT avg(fill_level_percent) AS avg_fill,
       CAST(count_if(fill_level_percent > 80) AS BIGINT) AS needs_collection,
       CAST(count_if(fill_level_percent > 90) AS BIGINT) AS critical_count
FROM bin_readings WHERE fill_level_percent IS NOT NULL
"""


def waste_urgent_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Urgent readings (fill above 80) per zone, most urgent first."""
    return R.waste_urgent_by_zone(_bins(spark, data_dir))


WASTE_URGENT_BY_ZONE_SQL = """
SELECT zone_id, count(*) AS urgent_containers, avg(fill_level_percent) AS avg_fill
FROM bin_readings WHERE fill_level_percent > 80
GROUP BY zone_id ORDER BY urgent_containers DESC, zone_id ASC NULLS LAST
"""


def waste_zone_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zones ranked for collection by mean fill and share of urgent readings."""
    return R.waste_zone_priority(_bins(spark, data_dir))


WASTE_ZONE_PRIORITY_SQL = """
WITH z AS (
  SELECT zone_id, avg(fill_level_percent) AS avg_fill,
         CAST(count_if(fill_level_percent > 80) AS BIGINT) AS urgent,
         count(*) AS total_containers
  FROM bin_readings WHERE fill_level_percent IS NOT NULL GROUP BY zone_id)
SELECT zone_id, avg_fill, urgent, total_containers,
       avg_fill * 0.4 + CAST(urgent AS DOUBLE) / total_containers * 60.0 AS priority_score
FROM z ORDER BY priority_score DESC NULLS LAST, zone_id ASC NULLS LAST
"""


def waste_collection_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone and hour pairs whose mean fill exceeds 70 percent."""
    return R.waste_collection_times(_bins(spark, data_dir))


WASTE_COLLECTION_TIMES_SQL = """
SELECT zone_id, try_cast(substr(time_key, 1, 2) AS INTEGER) AS hour,
       avg(fill_level_percent) AS avg_fill
FROM bin_readings WHERE fill_level_percent IS NOT NULL
GROUP BY 1, 2 HAVING avg(fill_level_percent) > 70
ORDER BY zone_id ASC NULLS LAST, avg_fill DESC, hour ASC NULLS LAST
"""


def critical_containers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading above 90 percent fill, fullest first."""
    return R.critical_containers(_bins(spark, data_dir))


CRITICAL_CONTAINERS_SQL = """
SELECT zone_id, building_id, container_id, fill_level_percent
FROM bin_readings WHERE fill_level_percent > 90
ORDER BY fill_level_percent DESC, container_id ASC NULLS LAST
"""


def emergency_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Response time summary of resolved calls and calls delayed over 20 minutes."""
    return R.emergency_stats(_calls(spark, data_dir))


EMERGENCY_STATS_SQL = """
SELECT avg(response_time_minutes) AS avg_response, min(response_time_minutes) AS min_response,
       max(response_time_minutes) AS max_response,
       CAST(count_if(response_time_minutes > 20) AS BIGINT) AS delayed_count
FROM emergency_calls WHERE response_time_minutes IS NOT NULL
"""


def emergency_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event type: calls, mean response, delays and delay rate."""
    return R.emergency_by_type(_calls(spark, data_dir))


EMERGENCY_BY_TYPE_SQL = """
WITH g AS (
  SELECT event_type_id, count(*) AS total_calls, avg(response_time_minutes) AS avg_response,
         CAST(count_if(response_time_minutes > 20) AS BIGINT) AS delayed_count
  FROM emergency_calls WHERE response_time_minutes IS NOT NULL GROUP BY event_type_id)
SELECT event_type_id, total_calls, avg_response, delayed_count,
       CAST(round(CAST(CAST(CAST(delayed_count AS DECIMAL(20, 0)) * 100 / total_calls AS VARCHAR)
                       AS DECIMAL(38, 12)), 1) AS DOUBLE) AS delay_rate
FROM g ORDER BY total_calls DESC, event_type_id ASC NULLS LAST
"""


def emergency_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per zone: calls, mean response and Critical calls."""
    return R.emergency_by_zone(_calls(spark, data_dir))


EMERGENCY_BY_ZONE_SQL = """
SELECT zone_id, count(*) AS total_calls, avg(response_time_minutes) AS avg_response,
       CAST(count_if(priority_level = 'Critical') AS BIGINT) AS critical_count
FROM emergency_calls WHERE response_time_minutes IS NOT NULL
GROUP BY zone_id ORDER BY total_calls DESC, zone_id ASC NULLS LAST
"""


def emergency_by_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per priority level as stored: calls and response range."""
    return R.emergency_by_priority(_calls(spark, data_dir))


EMERGENCY_BY_PRIORITY_SQL = """
SELECT priority_level, count(*) AS count, avg(response_time_minutes) AS avg_response,
       min(response_time_minutes) AS min_response, max(response_time_minutes) AS max_response
FROM emergency_calls WHERE response_time_minutes IS NOT NULL
GROUP BY priority_level ORDER BY count DESC, priority_level ASC NULLS LAST
"""


def emergency_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Critical calls per zone and event type."""
    return R.emergency_hotspots(_calls(spark, data_dir))


EMERGENCY_HOTSPOTS_SQL = """
SELECT zone_id, event_type_id, count(*) AS count
FROM emergency_calls
WHERE response_time_minutes IS NOT NULL AND priority_level = 'Critical'
GROUP BY 1, 2 ORDER BY count DESC, zone_id ASC NULLS LAST, event_type_id ASC NULLS LAST
"""


def emergency_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls and mean response per hour of day."""
    return R.emergency_by_hour(_calls(spark, data_dir))


EMERGENCY_BY_HOUR_SQL = """
SELECT try_cast(substr(time_key, 1, 2) AS INTEGER) AS hour, count(*) AS count,
       avg(response_time_minutes) AS avg_response
FROM emergency_calls WHERE response_time_minutes IS NOT NULL
GROUP BY 1 ORDER BY 1 ASC NULLS LAST
"""


def top_delayed_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five zones with the most responses over 20 minutes."""
    return R.top_delayed_zones(_calls(spark, data_dir))


TOP_DELAYED_ZONES_SQL = """
SELECT zone_id, count(*) AS delayed_calls
FROM emergency_calls WHERE response_time_minutes > 20
GROUP BY zone_id ORDER BY delayed_calls DESC, zone_id ASC NULLS LAST LIMIT 5
"""


def peak_emergency_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five hours with the most calls."""
    return R.peak_emergency_hours(_calls(spark, data_dir))


PEAK_EMERGENCY_HOURS_SQL = """
SELECT try_cast(substr(time_key, 1, 2) AS INTEGER) AS hour, count(*) AS calls
FROM emergency_calls WHERE response_time_minutes IS NOT NULL
GROUP BY 1 ORDER BY calls DESC, hour ASC NULLS LAST LIMIT 5
"""


def top_critical_event_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three commonest event types among Critical calls."""
    return R.top_critical_event_types(_calls(spark, data_dir))


TOP_CRITICAL_EVENT_TYPES_SQL = """
SELECT event_type_id, count(*) AS calls
FROM emergency_calls
WHERE response_time_minutes IS NOT NULL AND priority_level = 'Critical'
GROUP BY event_type_id ORDER BY calls DESC, event_type_id ASC NULLS LAST LIMIT 3
"""


def topic_delivery_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor topic: messages, redelivered copies, undecoded and late messages."""
    from urbanlake.schemas import TOPIC_TABLES

    parts = [R.delivery_quality(read_table(spark, data_dir, t), topic)
             for topic, t in TOPIC_TABLES.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _quality_sql(topic: str, table: str, fields: list[str]) -> str:
    cols = ", ".join(fields)
    all_null = " AND ".join(f"{c} IS NULL" for c in fields)
    lag = ("(epoch_us(kafka_ts) - epoch_us(try_strptime(ts, '%Y-%m-%dT%H:%M:%S'))) "
           "/ 3600000000.0")
    return f"""SELECT '{topic}' AS topic, count(*) AS messages,
       (SELECT count(*) - count(DISTINCT ({cols})) FROM {table} WHERE NOT ({all_null}))
         AS redelivered,
       CAST(count_if({all_null}) AS BIGINT) AS undecoded,
       CAST(count_if({lag} > 1) AS BIGINT) AS late, max({lag}) AS max_lag_hours
FROM {table}"""


def _message_fields(table: str) -> list[str]:
    from urbanlake.schemas import SCHEMAS

    return [f.name for f in SCHEMAS[table].fields if f.name not in R.HEAD]


TOPIC_DELIVERY_QUALITY_SQL = "\nUNION ALL\n".join(
    _quality_sql(topic, table, _message_fields(table)) for topic, table in
    [("energy", "energy_readings"), ("traffic", "traffic_readings"), ("bus_gps", "bus_pings"),
     ("waste", "bin_readings"), ("emergency", "emergency_calls")])


def energy_hourly_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly kWh roll-up per building over good-quality readings."""
    return R.energy_hourly(_energy(spark, data_dir))


ENERGY_HOURLY_CONSUMPTION_SQL = """
SELECT building_id, date_trunc('hour', try_strptime(ts, '%Y-%m-%dT%H:%M:%S')) AS hour_start,
       count(*) AS readings,
       CAST(round(sum(CAST(CAST(kwh AS VARCHAR) AS DECIMAL(28, 10))), 4) AS DOUBLE) AS total_kwh,
       CAST(round(CAST(CAST(sum(CAST(CAST(kwh AS VARCHAR) AS DECIMAL(28, 10))) / count(kwh)
            AS VARCHAR) AS DECIMAL(38, 12)), 4) AS DOUBLE) AS avg_kwh
FROM energy_readings
WHERE quality_flag = 'GOOD' AND building_id IS NOT NULL
  AND try_strptime(ts, '%Y-%m-%dT%H:%M:%S') IS NOT NULL
GROUP BY 1, 2 ORDER BY 1, 2
"""


def energy_readings_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Energy messages with redelivered copies removed (earliest delivery kept)."""
    return R.deduplicate_messages(_energy(spark, data_dir))


def _dedup_sql(table: str) -> str:
    fields = _message_fields(table)
    cols = ", ".join(fields)
    all_null = " AND ".join(f"{c} IS NULL" for c in fields)
    head = "kafka_partition, kafka_offset, kafka_ts"
    return f"""
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY {cols}
                               ORDER BY kafka_ts, kafka_partition, kafka_offset) AS rn
  FROM {table} WHERE NOT ({all_null}))
SELECT {head}, {cols} FROM r WHERE rn = 1
UNION ALL
SELECT {head}, {cols} FROM {table} WHERE {all_null}
"""


ENERGY_READINGS_DEDUPLICATED_SQL = _dedup_sql("energy_readings")
