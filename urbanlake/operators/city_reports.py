"""Reports that bring several departments' readings together."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from urbanlake.functions.bands import band
from urbanlake.functions.time import parse_local_time
from urbanlake.operators.keys import places_within
from urbanlake.operators.lookups import bounded_broadcast

COLLECT_ABOVE_PERCENT = 70
SLOW_BUS_KMH = 15
URGENT_FILL_PERCENT = 80


def sums_before(points: DataFrame, readings: DataFrame, place: str, at: str, minutes: int, measures: list[str]) -> DataFrame:
    """For each point, how many readings its place had in the ``minutes`` up to ``at``, both
    ends included, and the sum and number of each measure's values.

    Time is cut into buckets as long as the range, so that every range is the end of one
    bucket and the beginning of the next.  Readings and points of one place and bucket meet
    in a window of their own, where running sums serve all points in one pass: no pairs are
    formed, and a busy place is spread over its buckets.  ``readings`` have ``place`` and
    ``event_time``; points keep their columns, also those without a place or time.
    """
    length = F.make_dt_interval(mins=F.lit(minutes))
    size = f"{minutes} minutes"
    bucket = lambda time: F.window(time, size)["start"]
    found = {"_n": F.lit(1).cast("long")} | {f"_{f}_{m}": c for m in measures for f, c in
                                             (("sum", F.col(m).cast("double")), ("count", F.col(m).isNotNull().cast("long")))}
    point = F.struct(*points.columns)
    asked = points.where(F.col(place).isNotNull() & F.col(at).isNotNull())
    parts = [readings.where(F.col(place).isNotNull() & F.col("event_time").isNotNull()).select(
        place, F.col("event_time").alias("_time"), F.lit(None).cast(points.schema).alias("_point"), F.lit(0).alias("_side"),
        *[c.alias(n) for n, c in found.items()])]
    for side, time in ((1, F.col(at)), (2, F.col(at) - length)):
        parts.append(asked.select(place, time.alias("_time"), point.alias("_point"), F.lit(side).alias("_side"),
                                  *[F.lit(None).cast("double" if n.startswith("_sum") else "long").alias(n) for n in found]))
    rows = reduce(DataFrame.unionByName, parts).withColumn("_bucket", bucket(F.col("_time")))
    own = Window.partitionBy(place, "_bucket").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    until, since = own.orderBy("_time"), own.orderBy(F.desc("_time"))
    summed = rows.select("_point", "_side", *[F.when(F.col("_side") == 1, F.sum(n).over(until)).otherwise(F.sum(n).over(since)).alias(n) for n in found])
    both = summed.where("_side > 0").unionByName(
        points.select(point.alias("_point"), F.lit(0).alias("_side")), allowMissingColumns=True)
    return both.groupBy("_point").agg(*[F.coalesce(F.sum(n), F.lit(0)).alias(n) for n in found]).select("_point.*", *found)


def traffic_before_calls(calls: DataFrame, traffic: DataFrame, minutes: int = 30) -> DataFrame:
    """Each call with the traffic of its zone during the time before it was reported."""
    points = calls.where("reported_at is not null").select(
        "kafka_partition", "kafka_offset", "call_id", "zone_id", "response_time_minutes", "reported_at")
    readings = traffic.select("zone_id", parse_local_time("ts").alias("event_time"), "vehicle_count", "avg_speed_kmh")
    near = sums_before(points, readings, "zone_id", "reported_at", minutes, ["vehicle_count", "avg_speed_kmh"])
    mean = lambda m: F.try_divide(F.col(f"_sum_{m}"), F.col(f"_count_{m}"))
    near = near.withColumns({"nearby_readings": F.col("_n"), "avg_vehicles": mean("vehicle_count"), "avg_speed": mean("avg_speed_kmh")})
    level = F.when(F.col("avg_vehicles").isNotNull(), band("avg_vehicles", [(">", 100, "HEAVY"), (">", 60, "MODERATE")], "LIGHT"))
    return near.select("kafka_partition", "kafka_offset", "call_id", "zone_id", "response_time_minutes",
                       "nearby_readings", "avg_vehicles", "avg_speed", level.alias("congestion_level"))


def collection_round(readings: DataFrame, above: int = COLLECT_ABOVE_PERCENT) -> DataFrame:
    """The containers whose latest reading is above a fill level, numbered within their
    zone, fullest first."""
    usable = readings.withColumn("measured_at", parse_local_time("ts")).where(
        "container_id is not null and fill_level_percent is not null and measured_at is not null")
    latest = F.max_by(F.struct("zone_id", "building_id", "fill_level_percent", "measured_at"),
                      F.struct("measured_at", "kafka_ts", "kafka_partition", "kafka_offset"))
    full = usable.groupBy("container_id").agg(latest.alias("r")).select("container_id", "r.*").where(F.col("fill_level_percent") > above)
    stops = places_within(full, ["zone_id"], [F.col("fill_level_percent").desc(), F.col("container_id").asc()], "stop")
    return stops.withColumn("stop", F.col("stop").cast("int"))


def daily_scorecard(readings: dict[str, DataFrame], buildings: DataFrame, zones: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """One row per zone and day with the figures of all departments, also without readings.

    Every reading becomes a row with the columns of its department; the rows of all
    departments and of the complete grid then meet in a single grouping.  ``buildings``
    gives the zone of energy readings."""
    current = bounded_broadcast(buildings.where("is_current").select("building_id", "zone_id"))
    urgent = readings["bin_readings"].where((F.col("fill_level_percent") > URGENT_FILL_PERCENT) & F.col("container_id").isNotNull())
    one = F.lit(1).cast("long")
    days = F.explode(F.sequence(F.lit(first), F.lit(last)))
    grid = zones.select("zone_id", days.alias("_day")).select("zone_id", F.date_format("_day", "yyyyMMdd").cast("int").alias("date_key"), one.alias("in_grid"))
    columns: list[tuple[DataFrame, dict[str, Column]]] = [
        (readings["energy_readings"].join(current, "building_id"), {"kwh": F.col("kwh")}),
        (readings["traffic_readings"], {"vehicles": F.col("vehicle_count"), "speed": F.col("avg_speed_kmh")}),
        (readings["bus_pings"], {"pings": one, "delayed": (F.col("speed_kmh") < SLOW_BUS_KMH).cast("long")}),
        (urgent.select("zone_id", "date_key", "container_id").distinct(), {"urgent": one}),
        (readings["emergency_calls"], {"calls": one, "response": F.col("response_time_minutes")})]
    rows = [df.select("zone_id", "date_key", *[c.alias(n) for n, c in added.items()]) for df, added in columns]
    merged = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), rows, grid).groupBy("zone_id", "date_key")
    total = lambda name, zero=0: F.coalesce(F.sum(name), F.lit(zero))
    return merged.agg(
        F.max("in_grid").alias("in_grid"), total("kwh", 0.0).alias("energy_kwh"), F.avg("vehicles").alias("avg_vehicles"), F.avg("speed").alias("avg_speed"),
        total("pings").alias("bus_pings"), total("delayed").alias("delayed_pings"), total("urgent").alias("urgent_bins"),
        total("calls").alias("emergency_calls"), F.avg("response").alias("avg_response")).where("in_grid = 1").drop("in_grid").withColumnRenamed("date_key", "date_sk")
