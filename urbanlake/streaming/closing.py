"""Energy windows that close, for a stream that never ends.

A window closes a fixed time after its end.  A reading that reached the topic by then is
on time, and any later one is kept apart.  Each trigger adds its readings to the windows
that are still open, appends those whose time is over, once, and keeps only the others as
state.  The clock is the latest arrival seen.

State and output belong to the trigger that wrote them and are written anew if it is
repeated after a failure, so nothing is lost or counted twice.  Files that are read in
another order than they were written can bring on-time readings for a closed window; they
are appended as a further part of it, and ``closed_windows`` adds the parts up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from urbanlake.functions.money import exact_decimal
from urbanlake.sources.tables import read_lake_or_fallback

WINDOW_SECONDS = 30
GRACE_SECONDS = 3600

KEYS = ["window_start", "building_id"]
SUMS = {"readings": "bigint", "kwh_sum": "decimal(38,10)", "kwh_count": "bigint", "voltage_sum": "decimal(38,10)", "voltage_count": "bigint"}
PARTS_SCHEMA = "window_start timestamp_ntz, building_id string, " + ", ".join(f"{c} {t}" for c, t in SUMS.items()) + ", max_kwh double"


CLOCK_SCHEMA = "clock timestamp_ntz, number bigint"


def _after_start(seconds: int) -> Column:
    return F.col("window_start") + F.make_dt_interval(secs=F.lit(seconds))


def in_windows(readings: DataFrame, grace_seconds: int = GRACE_SECONDS) -> DataFrame:
    """Readings with an event time and a building, their window's start and whether they
    came after it closed.  A reading without an arrival time counts as on time."""
    placed = readings.where("event_time is not null and building_id is not null").withColumn(
        "window_start", F.window("event_time", f"{WINDOW_SECONDS} seconds")["start"])
    late = F.col("kafka_ts") > _after_start(WINDOW_SECONDS + grace_seconds)
    return placed.withColumn("is_late", F.coalesce(late, F.lit(False)))


def window_parts(on_time: DataFrame) -> DataFrame:
    """Exact sums per window and building, which add up over triggers."""
    return on_time.groupBy(*KEYS).agg(
        F.count("*").alias("readings"), F.sum(exact_decimal("kwh")).cast("decimal(38,10)").alias("kwh_sum"), F.count("kwh").alias("kwh_count"),
        F.sum(exact_decimal("voltage")).cast("decimal(38,10)").alias("voltage_sum"), F.count("voltage").alias("voltage_count"), F.max("kwh").alias("max_kwh"))


def added_up(parts: DataFrame) -> DataFrame:
    return parts.groupBy(*KEYS).agg(*[F.sum(c).cast(t).alias(c) for c, t in SUMS.items()], F.max("max_kwh").alias("max_kwh"))


def write_closing_windows(readings: DataFrame, root: str, name: str, grace_seconds: int = GRACE_SECONDS,
                          available_now: bool = True, interval: str = "15 seconds") -> StreamingQuery:
    """Start the stream.  ``root`` gets the windows as they close (``closed``), the late
    readings (``late``), the open windows of the last two triggers and the checkpoint."""
    spark = readings.sparkSession

    def trigger(batch: DataFrame, number: int) -> None:
        now, before = number % 2, (number + 1) % 2
        rows = in_windows(batch, grace_seconds).persist()
        rows.where("is_late").drop("is_late").write.mode("overwrite").parquet(f"{root}/late/batch={number}")
        parts, clocks = window_parts(rows.where("not is_late")), batch.select(F.col("kafka_ts").alias("clock"))
        if number:
            parts = added_up(parts.unionByName(spark.read.schema(PARTS_SCHEMA).parquet(f"{root}/open/{before}")))
            clocks = clocks.unionByName(spark.read.schema(CLOCK_SCHEMA).parquet(f"{root}/clock/{before}").select("clock"))
        clocks.agg(F.max("clock").alias("clock"), F.lit(number).cast("bigint").alias("number")).write.mode("overwrite").parquet(f"{root}/clock/{now}")
        clock = spark.read.parquet(f"{root}/clock/{now}").first()[0]
        over = F.coalesce(_after_start(WINDOW_SECONDS + grace_seconds) < F.lit(str(clock)).try_cast("timestamp_ntz"), F.lit(False))
        parts = parts.withColumn("over", over).persist()
        parts.where("over").drop("over").write.mode("overwrite").parquet(f"{root}/closed/batch={number}")
        parts.where("not over").drop("over").write.mode("overwrite").parquet(f"{root}/open/{now}")
        parts.unpersist()
        rows.unpersist()

    writer = readings.writeStream.foreachBatch(trigger).option("checkpointLocation", f"{root}/checkpoint").queryName(name)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)).start()


def present(parts: DataFrame, late: DataFrame) -> DataFrame:
    """Rounded figures of on-time readings; windows with late ones only have none."""
    def mean(column: str, scale: int) -> Column:
        exact = F.col(f"{column}_sum").cast("decimal(28,10)") / F.nullif(F.col(f"{column}_count"), F.lit(0)).cast("decimal(10,0)")
        return F.round(exact, scale).cast("double")

    return parts.join(late, KEYS, "full").select(
        "window_start", _after_start(WINDOW_SECONDS).alias("window_end"), "building_id", F.coalesce("readings", F.lit(0)).alias("readings"),
        mean("kwh", 2).alias("avg_kwh"), F.round("max_kwh", 2).alias("max_kwh"), mean("voltage", 1).alias("avg_voltage"),
        F.coalesce("late_readings", F.lit(0)).alias("late_readings"))


def closed_windows(spark: SparkSession, root: str, ended: bool = False) -> DataFrame:
    """The closed windows with the number of their late readings.  ``ended`` closes those
    still open too, for a stream that has no more readings."""
    def written(folder: str, schema: str, reader=None) -> DataFrame:
        path = f"{root}/{folder}"
        return read_lake_or_fallback(spark, path, lambda: spark.createDataFrame([], schema),
                                     reader=lambda: spark.read.schema(schema).parquet(path))

    parts = written("closed/batch=*", PARTS_SCHEMA)
    last = written("clock/*", CLOCK_SCHEMA).agg(F.max("number")).first()[0]
    if ended and last is not None:
        parts = parts.unionByName(written(f"open/{last % 2}", PARTS_SCHEMA))
    late = written("late/batch=*", "window_start timestamp_ntz, building_id string").groupBy(*KEYS).agg(F.count("*").alias("late_readings"))
    return present(added_up(parts), late)
