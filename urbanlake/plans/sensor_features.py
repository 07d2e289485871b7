"""Per-message enrichment and model features of the sensor topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from urbanlake.operators import features as FT
from urbanlake.sources.tables import read_table
from urbanlake.streaming import enrich as EN

_KEY = ["kafka_partition", "kafka_offset"]


def energy_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour, peak-hour flag, high-consumption flag and voltage status per message."""
    df = EN.enrich_energy(read_table(spark, data_dir, "energy_readings"))
    return df.select(*_KEY, "kwh", "voltage", "hour", "is_peak_hour", "is_high_consumption",
                     "voltage_status")


_HOUR = "try_cast(substr(time_key, 1, 2) AS INTEGER)"

ENERGY_ENRICHMENT_SQL = f"""
SELECT kafka_partition, kafka_offset, kwh, voltage, {_HOUR} AS hour,
       CASE WHEN {_HOUR} BETWEEN 8 AND 18 THEN 1 ELSE 0 END AS is_peak_hour,
       CASE WHEN kwh > 15 THEN 1 ELSE 0 END AS is_high_consumption,
       CASE WHEN voltage < 210 THEN 'LOW' WHEN voltage > 250 THEN 'HIGH' ELSE 'NORMAL' END
         AS voltage_status
FROM energy_readings
"""


def traffic_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour, congestion level and rush-hour flag per message."""
    df = EN.enrich_traffic(read_table(spark, data_dir, "traffic_readings"))
    return df.select(*_KEY, "vehicle_count", "hour", "congestion_level", "is_rush_hour")


TRAFFIC_ENRICHMENT_SQL = f"""
SELECT kafka_partition, kafka_offset, vehicle_count, {_HOUR} AS hour,
       CASE WHEN vehicle_count > 100 THEN 'HEAVY' WHEN vehicle_count > 60 THEN 'MODERATE'
            ELSE 'LIGHT' END AS congestion_level,
       CASE WHEN {_HOUR} BETWEEN 7 AND 9 OR {_HOUR} BETWEEN 17 AND 19 THEN 1 ELSE 0 END
         AS is_rush_hour
FROM traffic_readings
"""


def bus_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour, occupancy level and delay flag per ping."""
    df = EN.enrich_bus(read_table(spark, data_dir, "bus_pings"))
    return df.select(*_KEY, "occupancy_est", "speed_kmh", "hour", "occupancy_level", "is_delayed")


BUS_ENRICHMENT_SQL = f"""
SELECT kafka_partition, kafka_offset, occupancy_est, speed_kmh, {_HOUR} AS hour,
       CASE WHEN occupancy_est > 80 THEN 'FULL' WHEN occupancy_est > 50 THEN 'CROWDED'
            WHEN occupancy_est > 20 THEN 'MODERATE' ELSE 'EMPTY' END AS occupancy_level,
       CASE WHEN speed_kmh < 15 THEN 1 ELSE 0 END AS is_delayed
FROM bus_pings
"""


def waste_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour, collection-needed flag and fill status per bin reading."""
    df = EN.enrich_waste(read_table(spark, data_dir, "bin_readings"))
    return df.select(*_KEY, "fill_level_percent", "hour", "collection_needed", "fill_status")


WASTE_ENRICHMENT_SQL = f"""
SELECT kafka_partition, kafka_offset, fill_level_percent, {_HOUR} AS hour,
       CASE WHEN fill_level_percent > 80 THEN 1 ELSE 0 END AS collection_needed,
       CASE WHEN fill_level_percent > 90 THEN 'CRITICAL' WHEN fill_level_percent > 70 THEN 'HIGH'
            WHEN fill_level_percent > 40 THEN 'MEDIUM' ELSE 'LOW' END AS fill_status
FROM bin_readings
"""


def emergency_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour, response status and critical flag per call message."""
    df = EN.enrich_emergency(read_table(spark, data_dir, "emergency_calls"))
    return df.select(*_KEY, "response_time_minutes", "priority_level", "hour", "response_status",
                     "is_critical")


EMERGENCY_ENRICHMENT_SQL = f"""
SELECT kafka_partition, kafka_offset, response_time_minutes, priority_level, {_HOUR} AS hour,
       CASE WHEN response_time_minutes <= 5 THEN 'EXCELLENT'
            WHEN response_time_minutes <= 15 THEN 'GOOD'
            WHEN response_time_minutes <= 30 THEN 'ACCEPTABLE' ELSE 'DELAYED' END
         AS response_status,
       CASE WHEN priority_level = 'Critical' THEN 1 ELSE 0 END AS is_critical
FROM emergency_calls
"""


# ---- model features ------------------------------------------------------

def energy_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time parts, calendar flags, normalised voltage and power factor of good readings."""
    df = FT.energy_features(read_table(spark, data_dir, "energy_readings"))
    return df.select(*_KEY, "hour", "minute", "day_of_week", "is_peak_hour", "is_evening_peak",
                     "is_night", "is_weekend", "voltage_normalized", "power_factor")


_MINUTE = "try_cast(substr(time_key, 3, 2) AS INTEGER)"
_DOW = "(dayofweek(try_strptime(CAST(date_key AS VARCHAR), '%Y%m%d')) + 1)"

ENERGY_FEATURES_SQL = f"""
WITH e AS (
  SELECT *, {_HOUR} AS hour, {_MINUTE} AS minute, {_DOW} AS day_of_week
  FROM energy_readings WHERE quality_flag = 'GOOD')
SELECT kafka_partition, kafka_offset, hour, minute, CAST(day_of_week AS INTEGER) AS day_of_week,
       CASE WHEN hour BETWEEN 8 AND 18 THEN 1 ELSE 0 END AS is_peak_hour,
       CASE WHEN hour BETWEEN 18 AND 22 THEN 1 ELSE 0 END AS is_evening_peak,
       CASE WHEN hour BETWEEN 0 AND 5 THEN 1 ELSE 0 END AS is_night,
       CASE WHEN day_of_week IN (1, 7) THEN 1 ELSE 0 END AS is_weekend,
       voltage / 230 AS voltage_normalized,
       CASE WHEN voltage * current > 0 THEN kwh * 1000 / (voltage * current) ELSE 1.0 END
         AS power_factor
FROM e
"""


def traffic_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time parts, calendar flags and congestion label of readings with a count."""
    df = FT.traffic_features(read_table(spark, data_dir, "traffic_readings"))
    return df.select(*_KEY, "hour", "minute", "day_of_week", "is_rush_hour", "is_weekend",
                     "is_night", "time_of_day", "congestion_label")


TRAFFIC_FEATURES_SQL = f"""
WITH t AS (
  SELECT *, {_HOUR} AS hour, {_MINUTE} AS minute, {_DOW} AS day_of_week
  FROM traffic_readings WHERE vehicle_count IS NOT NULL)
SELECT kafka_partition, kafka_offset, hour, minute, CAST(day_of_week AS INTEGER) AS day_of_week,
       CASE WHEN hour BETWEEN 7 AND 9 OR hour BETWEEN 17 AND 19 THEN 1 ELSE 0 END AS is_rush_hour,
       CASE WHEN day_of_week IN (1, 7) THEN 1 ELSE 0 END AS is_weekend,
       CASE WHEN hour >= 22 OR hour <= 5 THEN 1 ELSE 0 END AS is_night,
       CASE WHEN hour < 6 THEN 0 WHEN hour < 12 THEN 1 WHEN hour < 18 THEN 2 ELSE 3 END
         AS time_of_day,
       CASE WHEN vehicle_count > 100 THEN 2 WHEN vehicle_count > 60 THEN 1 ELSE 0 END
         AS congestion_label
FROM t
"""


def bus_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time parts, calendar flags, delay flag and occupancy level of pings."""
    df = FT.bus_features(read_table(spark, data_dir, "bus_pings"))
    return df.select(*_KEY, "hour", "minute", "day_of_week", "is_rush_hour", "is_weekend",
                     "time_period", "is_delayed", "occupancy_level")


BUS_FEATURES_SQL = f"""
WITH b AS (
  SELECT *, {_HOUR} AS hour, {_MINUTE} AS minute, {_DOW} AS day_of_week
  FROM bus_pings WHERE occupancy_est IS NOT NULL)
SELECT kafka_partition, kafka_offset, hour, minute, CAST(day_of_week AS INTEGER) AS day_of_week,
       CASE WHEN hour BETWEEN 7 AND 9 OR hour BETWEEN 17 AND 19 THEN 1 ELSE 0 END AS is_rush_hour,
       CASE WHEN day_of_week IN (1, 7) THEN 1 ELSE 0 END AS is_weekend,
       CASE WHEN hour < 6 THEN 0 WHEN hour < 10 THEN 1 WHEN hour < 16 THEN 2
            WHEN hour < 20 THEN 3 ELSE 4 END AS time_period,
       CASE WHEN speed_kmh < 15 THEN 1 ELSE 0 END AS is_delayed,
       CASE WHEN occupancy_est > 80 THEN 2 WHEN occupancy_est > 50 THEN 1 ELSE 0 END
         AS occupancy_level
FROM b
"""


def waste_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time parts, calendar flags and fill labels of bin readings."""
    df = FT.waste_features(read_table(spark, data_dir, "bin_readings"))
    return df.select(*_KEY, "hour", "day_of_week", "is_weekend", "time_period",
                     "needs_collection", "is_critical", "fill_category")


WASTE_FEATURES_SQL = f"""
WITH w AS (
  SELECT *, {_HOUR} AS hour, {_DOW} AS day_of_week
  FROM bin_readings WHERE fill_level_percent IS NOT NULL)
SELECT kafka_partition, kafka_offset, hour, CAST(day_of_week AS INTEGER) AS day_of_week,
       CASE WHEN day_of_week IN (1, 7) THEN 1 ELSE 0 END AS is_weekend,
       CASE WHEN hour < 6 THEN 0 WHEN hour < 12 THEN 1 WHEN hour < 18 THEN 2 ELSE 3 END
         AS time_period,
       CASE WHEN fill_level_percent > 80 THEN 1 ELSE 0 END AS needs_collection,
       CASE WHEN fill_level_percent > 90 THEN 1 ELSE 0 END AS is_critical,
       CASE WHEN fill_level_percent > 90 THEN 3 WHEN fill_level_percent > 70 THEN 2
            WHEN fill_level_percent > 40 THEN 1 ELSE 0 END AS fill_category
FROM w
"""


def emergency_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time parts, calendar flags, priority rank and response labels of calls."""
    df = FT.emergency_features(read_table(spark, data_dir, "emergency_calls"))
    return df.select(*_KEY, "hour", "day_of_week", "is_weekend", "is_night", "time_period",
                     "priority_numeric", "is_delayed", "response_category")


EMERGENCY_FEATURES_SQL = f"""
WITH c AS (
  SELECT *, {_HOUR} AS hour, {_DOW} AS day_of_week
  FROM emergency_calls WHERE response_time_minutes IS NOT NULL)
SELECT kafka_partition, kafka_offset, hour, CAST(day_of_week AS INTEGER) AS day_of_week,
       CASE WHEN day_of_week IN (1, 7) THEN 1 ELSE 0 END AS is_weekend,
       CASE WHEN hour >= 22 OR hour <= 5 THEN 1 ELSE 0 END AS is_night,
       CASE WHEN hour < 6 THEN 0 WHEN hour < 12 THEN 1 WHEN hour < 18 THEN 2 ELSE 3 END
         AS time_period,
       CASE priority_level WHEN 'Critical' THEN 4 WHEN 'High' THEN 3 WHEN 'Medium' THEN 2
            ELSE 1 END AS priority_numeric,
       CASE WHEN response_time_minutes > 20 THEN 1 ELSE 0 END AS is_delayed,
       CASE WHEN response_time_minutes <= 5 THEN 0 WHEN response_time_minutes <= 15 THEN 1
            WHEN response_time_minutes <= 30 THEN 2 ELSE 3 END AS response_category
FROM c
"""
