"""Reports by which the city plans crews, maintenance and savings.

Readings of one zone, device or building can be a large share of all.  So each report
first reduces them to one row per moment, then works day by day, and only puts the
results of days together at the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from urbanlake.operators.keys import places_within
from urbanlake.operators.lookups import bounded_broadcast

#: Volts outside which a meter's supply is faulty.
VOLTAGE_RANGE = (210, 250)


def peak_open_calls(calls: DataFrame) -> DataFrame:
    """Per zone and day, the most emergency calls open at one moment and the first such moment.

    A call is open from ``reported_at`` until just before ``resolved_at``, and counts on every
    day it is open.  Calls without a zone or a positive duration are left out."""
    last_day = F.to_date(F.col("resolved_at") - F.expr("INTERVAL 1 MICROSECOND"))
    days = (calls.where("zone_id IS NOT NULL AND reported_at < resolved_at")
            .select("zone_id", "reported_at", "resolved_at", F.explode(F.sequence(F.to_date("reported_at"), last_day)).alias("day")))
    opened = F.greatest("reported_at", F.col("day").cast("timestamp_ntz"))
    closed = F.when(F.to_date("resolved_at") == F.col("day"), F.col("resolved_at"))
    steps = days.select("zone_id", "day", F.explode(F.create_map(F.lit(1), opened, F.lit(-1), closed)).alias("step", "at"))
    moments = steps.where("at IS NOT NULL").groupBy("zone_id", "day", "at").agg(F.sum("step").alias("step"))
    calls_open = moments.withColumn("open", F.sum("step").over(Window.partitionBy("zone_id", "day").orderBy("at")))
    return calls_open.groupBy("zone_id", "day").agg(F.max("open").alias("peak_calls"), F.min_by("at", F.struct(-F.col("open"), "at")).alias("peak_at"))


def device_health(devices: DataFrame, device_key: str, readings: DataFrame) -> DataFrame:
    """Each registered device with its readings, the last of them, the longest silence in
    seconds between two in a row and the number of voltage faults.

    ``readings`` have ``device_id``, ``seen_at`` and ``voltage`` (null for sensors without
    one); those without an id or time don't count.  ``device_key`` names the column of
    ``devices`` to match them by."""
    low, high = VOLTAGE_RANGE
    fault = F.count_if((F.col("voltage") < low) | (F.col("voltage") > high))
    seconds = lambda since, until: F.timestamp_diff("SECOND", since, until)
    moments = (readings.where("device_id IS NOT NULL AND seen_at IS NOT NULL").groupBy("device_id", "seen_at")
               .agg(F.count("*").alias("n"), fault.alias("faults")).withColumn("day", F.to_date("seen_at")))
    before = F.lag("seen_at").over(Window.partitionBy("device_id", "day").orderBy("seen_at"))
    days = moments.withColumn("silence", seconds(before, F.col("seen_at"))).groupBy("device_id", "day").agg(
        F.sum("n").alias("n"), F.sum("faults").alias("faults"), F.max("silence").alias("silence"), F.min("seen_at").alias("first"), F.max("seen_at").alias("last"))
    night = seconds(F.lag("last").over(Window.partitionBy("device_id").orderBy("day")), F.col("first"))
    found = days.withColumn("silence", F.greatest("silence", night)).groupBy(F.col("device_id").alias("_id")).agg(
        F.sum("n").alias("readings"), F.max("last").alias("last_seen"), F.max("silence").alias("_silence"), F.sum("faults").alias("voltage_faults"))
    return devices.join(found, F.col(device_key) == F.col("_id"), "left").select(
        "device_id", "device_type", "status", F.coalesce("readings", F.lit(0)).alias("readings"), "last_seen",
        F.when(F.col("readings") > 1, F.coalesce("_silence", F.lit(0))).cast("long").alias("longest_silence"),
        F.coalesce("voltage_faults", F.lit(0)).alias("voltage_faults"))


def building_use(readings: DataFrame) -> DataFrame:
    """Each building's number of readings with a ``kwh`` and their mean, exact to four
    decimals, so that equal use gives equal places."""
    use = readings.where("kwh IS NOT NULL").groupBy("building_id").agg(
        F.count("*").alias("readings"), (F.sum(F.col("kwh").cast("decimal(10,4)")) * 10000).cast("long").alias("_sum"))
    mean = F.expr("CAST(sign(_sum) * ((2 * abs(_sum) + readings) DIV (2 * readings)) AS DECIMAL(20,0)) * 0.0001BD")
    return use.select("building_id", "readings", mean.cast("decimal(10,4)").alias("avg_kwh"))


def building_efficiency(use: DataFrame, buildings: DataFrame) -> DataFrame:
    """Each building's mean energy use beside the median of its type, and its place there.

    ``use`` has the columns of ``building_use``; ``buildings`` are current versions, and the
    others are left out.  Both are read several times, so store them first."""
    typed = use.join(bounded_broadcast(buildings.select("building_id", "building_type")), "building_id")
    ranked = places_within(typed, ["building_type"], [F.col("avg_kwh").desc(), F.col("building_id").asc()], "type_rank")
    sizes = typed.groupBy(F.col("building_type").alias("_type")).agg(F.count("*").alias("_n"))
    own_type = F.col("building_type").eqNullSafe(F.col("_type"))
    middle = (ranked.join(sizes, own_type).where("type_rank IN ((_n + 1) DIV 2, (_n + 2) DIV 2)").groupBy("_type")
              .agg(((F.min("avg_kwh") + F.max("avg_kwh")) * F.expr("0.5BD")).cast("decimal(11,5)").alias("type_median")))
    return ranked.join(middle, own_type).select(
        "building_id", "building_type", "readings", "avg_kwh", "type_median",
        F.try_divide(F.col("avg_kwh").cast("double"), F.col("type_median").cast("double")).alias("ratio"), "type_rank")
