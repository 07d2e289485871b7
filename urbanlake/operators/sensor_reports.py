"""Operational reports over the sensor readings.

All reports are exact aggregates that Spark plans as a partial aggregation in
each task followed by a final one after the shuffle, so a hot zone or route
costs no more than a cold one.  Groups use the ids as stored.  Ties are broken
on the group key, ascending with NULL last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urbanlake.functions.numbers import percent
from urbanlake.functions.time import day_period, hour_in, hour_of, parse_local_time
from urbanlake.operators.features import BUS_PERIOD_CUTS, usable_rows
from urbanlake.streaming.enrich import RUSH_HOURS

URGENT_FILL = 80
CRITICAL_FILL = 90
COLLECTION_FILL_AVG = 70
CROWDED_OCCUPANCY = 80
DELAY_SPEED_KMH = 15
DELAYED_MINUTES = 20


def _asc(name: str):
    return F.col(name).asc_nulls_last()


def _desc(name: str):
    return F.col(name).desc_nulls_last()


# ---- energy -------------------------------------------------------------

def energy_stats(readings: DataFrame) -> DataFrame:
    good = usable_rows(readings, "energy")
    return good.agg(
        F.avg("kwh").alias("avg_kwh"), F.min("kwh").alias("min_kwh"),
        F.max("kwh").alias("max_kwh"), F.stddev_samp("kwh").alias("std_kwh"))


# ---- traffic ------------------------------------------------------------

def traffic_stats(readings: DataFrame) -> DataFrame:
    return usable_rows(readings, "traffic").agg(
        F.avg("vehicle_count").alias("avg_vehicles"),
        F.min("vehicle_count").alias("min_vehicles"),
        F.max("vehicle_count").alias("max_vehicles"),
        F.avg("avg_speed_kmh").alias("avg_speed"))


def traffic_by_zone(readings: DataFrame) -> DataFrame:
    return (usable_rows(readings, "traffic").groupBy("zone_id")
            .agg(F.avg("vehicle_count").alias("avg_vehicles"),
                 F.avg("avg_speed_kmh").alias("avg_speed"),
                 F.count(F.lit(1)).alias("readings"))
            .orderBy(_desc("avg_vehicles"), _asc("zone_id")))


def traffic_by_hour(readings: DataFrame) -> DataFrame:
    return (usable_rows(readings, "traffic").withColumn("hour", hour_of("time_key"))
            .groupBy("hour")
            .agg(F.avg("vehicle_count").alias("avg_vehicles"),
                 F.avg("avg_speed_kmh").alias("avg_speed"))
            .orderBy(_asc("hour")))


def traffic_rush_comparison(readings: DataFrame) -> DataFrame:
    return (usable_rows(readings, "traffic")
            .withColumn("is_rush_hour", hour_in(hour_of("time_key"), *RUSH_HOURS))
            .groupBy("is_rush_hour")
            .agg(F.avg("vehicle_count").alias("avg_vehicles"),
                 F.avg("avg_speed_kmh").alias("avg_speed"),
                 F.count(F.lit(1)).alias("readings"))
            .orderBy(_asc("is_rush_hour")))


# ---- buses --------------------------------------------------------------

def _delayed():
    return F.count_if(F.col("speed_kmh") < DELAY_SPEED_KMH)


def bus_stats(pings: DataFrame) -> DataFrame:
    return usable_rows(pings, "bus_gps").agg(
        F.avg("occupancy_est").alias("avg_occupancy"),
        F.avg("speed_kmh").alias("avg_speed"),
        _delayed().alias("total_delays"))


def bus_by_route(pings: DataFrame) -> DataFrame:
    return (usable_rows(pings, "bus_gps").groupBy("route_id")
            .agg(F.avg("occupancy_est").alias("avg_occupancy"),
                 F.avg("speed_kmh").alias("avg_speed"),
                 _delayed().alias("total_delays"),
                 F.count(F.lit(1)).alias("readings"))
            .orderBy(_desc("avg_occupancy"), _asc("route_id")))


def bus_by_period(pings: DataFrame) -> DataFrame:
    return (usable_rows(pings, "bus_gps")
            .withColumn("time_period", day_period(hour_of("time_key"), BUS_PERIOD_CUTS))
            .groupBy("time_period")
            .agg(F.avg("occupancy_est").alias("avg_occupancy"),
                 F.avg("speed_kmh").alias("avg_speed"))
            .orderBy(_asc("time_period")))


def bus_crowding(pings: DataFrame) -> DataFrame:
    return (pings.where(F.col("occupancy_est") > CROWDED_OCCUPANCY)
            .withColumn("hour", hour_of("time_key"))
            .groupBy("route_id", "hour").agg(F.count(F.lit(1)).alias("count"))
            .orderBy(_desc("count"), _asc("route_id"), _asc("hour")))


# ---- waste --------------------------------------------------------------

def waste_stats(bins: DataFrame) -> DataFrame:
    fill = F.col("fill_level_percent")
    return usable_rows(bins, "waste").agg(
        F.avg(fill).alias("avg_fill"),
        F.count_if(fill > URGENT_FILL).alias("needs_collection"),
        F.count_if(fill > CRITICAL_FILL).alias("critical_count"))


def waste_urgent_by_zone(bins: DataFrame) -> DataFrame:
    return (bins.where(F.col("fill_level_percent") > URGENT_FILL).groupBy("zone_id")
            .agg(F.count(F.lit(1)).alias("urgent_containers"),
                 F.avg("fill_level_percent").alias("avg_fill"))
            .orderBy(_desc("urgent_containers"), _asc("zone_id")))


def waste_zone_priority(bins: DataFrame) -> DataFrame:
    fill = F.col("fill_level_percent")
    grouped = (usable_rows(bins, "waste").groupBy("zone_id")
               .agg(F.avg(fill).alias("avg_fill"),
                    F.count_if(fill > URGENT_FILL).alias("urgent"),
                    F.count(F.lit(1)).alias("total_containers")))
    score = (F.col("avg_fill") * F.lit(0.4)
             + F.col("urgent").cast("double") / F.col("total_containers") * F.lit(60.0))
    return (grouped.withColumn("priority_score", score)
            .orderBy(_desc("priority_score"), _asc("zone_id")))


def waste_collection_times(bins: DataFrame) -> DataFrame:
    return (usable_rows(bins, "waste").withColumn("hour", hour_of("time_key"))
            .groupBy("zone_id", "hour").agg(F.avg("fill_level_percent").alias("avg_fill"))
            .where(F.col("avg_fill") > COLLECTION_FILL_AVG)
            .select("zone_id", "hour", "avg_fill")
            .orderBy(_asc("zone_id"), _desc("avg_fill"), _asc("hour")))


def critical_containers(bins: DataFrame) -> DataFrame:
    return (bins.where(F.col("fill_level_percent") > CRITICAL_FILL)
            .select("zone_id", "building_id", "container_id", "fill_level_percent")
            .orderBy(_desc("fill_level_percent"), _asc("container_id")))


# ---- emergency calls ----------------------------------------------------

def _resp():
    return F.col("response_time_minutes")


def emergency_stats(calls: DataFrame) -> DataFrame:
    return usable_rows(calls, "emergency").agg(
        F.avg(_resp()).alias("avg_response"), F.min(_resp()).alias("min_response"),
        F.max(_resp()).alias("max_response"),
        F.count_if(_resp() > DELAYED_MINUTES).alias("delayed_count"))


def emergency_by_type(calls: DataFrame) -> DataFrame:
    grouped = (usable_rows(calls, "emergency").groupBy("event_type_id")
               .agg(F.count(F.lit(1)).alias("total_calls"),
                    F.avg(_resp()).alias("avg_response"),
                    F.count_if(_resp() > DELAYED_MINUTES).alias("delayed_count")))
    rate = percent("delayed_count", "total_calls", 1)
    return (grouped.withColumn("delay_rate", rate)
            .orderBy(_desc("total_calls"), _asc("event_type_id")))


def emergency_by_zone(calls: DataFrame) -> DataFrame:
    return (usable_rows(calls, "emergency").groupBy("zone_id")
            .agg(F.count(F.lit(1)).alias("total_calls"),
                 F.avg(_resp()).alias("avg_response"),
                 F.count_if(F.col("priority_level") == "Critical").alias("critical_count"))
            .orderBy(_desc("total_calls"), _asc("zone_id")))


def emergency_by_priority(calls: DataFrame) -> DataFrame:
    return (usable_rows(calls, "emergency").groupBy("priority_level")
            .agg(F.count(F.lit(1)).alias("count"), F.avg(_resp()).alias("avg_response"),
                 F.min(_resp()).alias("min_response"), F.max(_resp()).alias("max_response"))
            .orderBy(_desc("count"), _asc("priority_level")))


def _critical(calls: DataFrame) -> DataFrame:
    return usable_rows(calls, "emergency").where(F.col("priority_level") == "Critical")


def emergency_hotspots(calls: DataFrame) -> DataFrame:
    return (_critical(calls).groupBy("zone_id", "event_type_id")
            .agg(F.count(F.lit(1)).alias("count"))
            .orderBy(_desc("count"), _asc("zone_id"), _asc("event_type_id")))


def emergency_by_hour(calls: DataFrame) -> DataFrame:
    return (usable_rows(calls, "emergency").withColumn("hour", hour_of("time_key"))
            .groupBy("hour").agg(F.count(F.lit(1)).alias("count"),
                                 F.avg(_resp()).alias("avg_response"))
            .orderBy(_asc("hour")))


def top_delayed_zones(calls: DataFrame, n: int = 5) -> DataFrame:
    return (calls.where(_resp() > DELAYED_MINUTES).groupBy("zone_id")
            .agg(F.count(F.lit(1)).alias("delayed_calls"))
            .orderBy(_desc("delayed_calls"), _asc("zone_id")).limit(n))


def peak_emergency_hours(calls: DataFrame, n: int = 5) -> DataFrame:
    return (usable_rows(calls, "emergency").withColumn("hour", hour_of("time_key"))
            .groupBy("hour").agg(F.count(F.lit(1)).alias("calls"))
            .orderBy(_desc("calls"), _asc("hour")).limit(n))


def top_critical_event_types(calls: DataFrame, n: int = 3) -> DataFrame:
    return (_critical(calls).groupBy("event_type_id")
            .agg(F.count(F.lit(1)).alias("calls"))
            .orderBy(_desc("calls"), _asc("event_type_id")).limit(n))


# ---- delivery quality and hourly roll-ups --------------------------------

HEAD = ("kafka_partition", "kafka_offset", "kafka_ts")
LATE_AFTER_HOURS = 1


def delivery_quality(readings: DataFrame, topic: str) -> DataFrame:
    """One row per topic: messages, redelivered copies, undecoded messages,
    messages arriving more than an hour after their event time, and the
    largest arrival delay in hours.

    A redelivered copy repeats every message field of an earlier message;
    copies are found with a distinct count over the message fields.
    """
    fields = [c for c in readings.columns if c not in HEAD]
    lag = (F.col("kafka_ts") - parse_local_time("ts")).cast("interval second")
    lag_hours = (lag.cast("decimal(20,6)") * 1_000_000).cast("bigint") / F.lit(3_600_000_000)
    all_null = None
    for c in fields:
        part = F.col(c).isNull()
        all_null = part if all_null is None else all_null & part
    decoded = readings.where(~all_null)
    per_row = readings.agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(all_null).alias("undecoded"),
        F.count_if(lag_hours > LATE_AFTER_HOURS).alias("late"),
        F.max(lag_hours).alias("max_lag_hours"))
    distinct = decoded.agg(F.count(F.lit(1)).alias("_decoded"),
                           F.count_distinct(F.struct(*fields)).alias("_unique"))
    return per_row.crossJoin(distinct).select(
        F.lit(topic).alias("topic"), "messages",
        (F.col("_decoded") - F.col("_unique")).alias("redelivered"),
        "undecoded", "late", "max_lag_hours")


def energy_hourly(readings: DataFrame) -> DataFrame:
    """Per building and event hour: good readings, total and mean kWh (exact, 4 places)."""
    good = usable_rows(readings, "energy").where(F.col("building_id").isNotNull())
    hour = F.window(parse_local_time("ts"), "1 hour")["start"]
    kwh = F.col("kwh").cast("string").cast("decimal(28,10)")
    return (good.withColumn("hour_start", hour).where(F.col("hour_start").isNotNull())
            .groupBy("building_id", "hour_start")
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.round(F.sum(kwh), 4).cast("double").alias("total_kwh"),
                 F.round(F.avg(kwh), 4).cast("double").alias("avg_kwh"))
            .orderBy("building_id", "hour_start"))


def deduplicate_messages(readings: DataFrame, copies: str | None = None) -> DataFrame:
    """One row per distinct decoded message, keeping its earliest delivery.

    A redelivered copy repeats every message field with a new offset and a
    later arrival.  Messages whose fields all failed to decode cannot be told
    apart and are kept as they are.  The choice is a grouped minimum, so a
    message delivered any number of times is reduced inside each task first.
    ``copies`` names an added column with the deliveries that each row stands for.
    """
    fields = [c for c in readings.columns if c not in HEAD]
    all_null = None
    for c in fields:
        part = F.col(c).isNull()
        all_null = part if all_null is None else all_null & part
    decoded = readings.where(~all_null)
    count = copies or "_copies"
    first = decoded.groupBy(*fields).agg(
        F.min(F.struct("kafka_ts", "kafka_partition", "kafka_offset")).alias("_first"),
        F.count(F.lit(1)).alias(count)).select(*fields, "_first.*", count)
    kept = readings.columns + ([copies] if copies else [])
    undecoded = readings.where(all_null).withColumn(count, F.lit(1).cast("bigint"))
    return first.select(*kept).unionByName(undecoded.select(*kept))
