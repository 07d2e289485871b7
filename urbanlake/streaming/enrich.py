"""Per-message enrichment of the five sensor topics.

Every function is a plain column transform, so the same code runs on a batch
DataFrame and on a streaming one.  No row is dropped; a NULL measure takes the
last branch of its band, so a broken message is labelled NORMAL, LIGHT, EMPTY,
LOW or DELAYED.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urbanlake.functions.bands import band, flag
from urbanlake.functions.time import hour_in, hour_of

# Peak hours of energy use and rush hours of traffic, inclusive.
PEAK_HOURS = ((8, 18),)
RUSH_HOURS = ((7, 9), (17, 19))

# kWh above which a reading counts as high consumption.
HIGH_KWH = 15
VOLTAGE_STATUS = [("<", 210, "LOW"), (">", 250, "HIGH")]
CONGESTION_LEVELS = [(">", 100, "HEAVY"), (">", 60, "MODERATE")]
OCCUPANCY_LEVELS = [(">", 80, "FULL"), (">", 50, "CROWDED"), (">", 20, "MODERATE")]
DELAY_SPEED_KMH = 15
COLLECTION_FILL = 80
FILL_STATUS = [(">", 90, "CRITICAL"), (">", 70, "HIGH"), (">", 40, "MEDIUM")]
RESPONSE_STATUS = [("<=", 5, "EXCELLENT"), ("<=", 15, "GOOD"), ("<=", 30, "ACCEPTABLE")]


def enrich_energy(df: DataFrame) -> DataFrame:
    hour = hour_of("time_key")
    return df.withColumns({
        "hour": hour,
        "is_peak_hour": hour_in(hour, *PEAK_HOURS),
        "is_high_consumption": flag(F.col("kwh") > HIGH_KWH),
        "voltage_status": band("voltage", VOLTAGE_STATUS, "NORMAL"),
    })


def enrich_traffic(df: DataFrame) -> DataFrame:
    hour = hour_of("time_key")
    return df.withColumns({
        "hour": hour,
        "congestion_level": band("vehicle_count", CONGESTION_LEVELS, "LIGHT"),
        "is_rush_hour": hour_in(hour, *RUSH_HOURS),
    })


def enrich_bus(df: DataFrame) -> DataFrame:
    return df.withColumns({
        "hour": hour_of("time_key"),
        "occupancy_level": band("occupancy_est", OCCUPANCY_LEVELS, "EMPTY"),
        "is_delayed": flag(F.col("speed_kmh") < DELAY_SPEED_KMH),
    })


def enrich_waste(df: DataFrame) -> DataFrame:
    return df.withColumns({
        "hour": hour_of("time_key"),
        "collection_needed": flag(F.col("fill_level_percent") > COLLECTION_FILL),
        "fill_status": band("fill_level_percent", FILL_STATUS, "LOW"),
    })


def enrich_emergency(df: DataFrame) -> DataFrame:
    return df.withColumns({
        "hour": hour_of("time_key"),
        "response_status": band("response_time_minutes", RESPONSE_STATUS, "DELAYED"),
        "is_critical": flag(F.col("priority_level") == "Critical"),
    })


ENRICHERS = {
    "energy": enrich_energy,
    "traffic": enrich_traffic,
    "bus_gps": enrich_bus,
    "waste": enrich_waste,
    "emergency": enrich_emergency,
}

# Bands of the live operations console; labels are display text.
LIVE_KWH = [(">", 30, "VERY HIGH"), (">", 15, "HIGH")]
LIVE_VOLTAGE = [("<", 210, "LOW"), (">", 250, "HIGH")]
LIVE_OCCUPANCY = [(">", 80, "FULL"), (">", 50, "CROWDED")]
LIVE_FILL = [(">", 90, "CRITICAL"), (">", 70, "HIGH")]


def live_status(df: DataFrame, domain: str) -> DataFrame:
    """Console view of one topic: display bands and rounded measures.

    Bands use the unrounded values.
    """
    if domain == "energy":
        return df.select(
            "kafka_partition", "kafka_offset", "building_id", "device_id",
            F.round("kwh", 2).alias("kwh"), F.round("voltage", 1).alias("voltage"),
            band("kwh", LIVE_KWH, "Normal").alias("kwh_status"),
            band("voltage", LIVE_VOLTAGE, "OK").alias("voltage_band"))
    if domain == "traffic":
        return df.select(
            "kafka_partition", "kafka_offset", "zone_id", "device_id", "vehicle_count",
            F.round("avg_speed_kmh", 1).alias("avg_speed_kmh"),
            band("vehicle_count", CONGESTION_LEVELS, "LIGHT").alias("congestion_level"))
    if domain == "bus_gps":
        return df.select(
            "kafka_partition", "kafka_offset", "bus_id", "route_id", "occupancy_est",
            F.round("speed_kmh", 1).alias("speed_kmh"),
            band("occupancy_est", LIVE_OCCUPANCY, "AVAILABLE").alias("occupancy_status"))
    if domain == "waste":
        return df.select(
            "kafka_partition", "kafka_offset", "zone_id", "container_id", "fill_level_percent",
            band("fill_level_percent", LIVE_FILL, "OK").alias("fill_status"))
    if domain == "emergency":
        return df.select(
            "kafka_partition", "kafka_offset", "call_id", "zone_id", "priority_level",
            "response_time_minutes",
            band("priority_level", [("==", "Critical", "!!!"), ("==", "High", "!!"),
                                    ("==", "Medium", "!")], "-").alias("priority_marker"))
    raise ValueError(f"unknown domain: {domain}")
