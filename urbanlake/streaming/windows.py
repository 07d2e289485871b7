"""Tumbling-window views of the energy and traffic streams.

Windows are 30 seconds by default, aligned to whole multiples since the
epoch.  The time column is a parameter: event time parsed from ``ts`` gives
results that do not depend on arrival, while the broker's arrival time gives
the console's live behaviour.  Without a watermark every late row still
counts, at the price of keeping every window's state; a watermark bounds the
state for long-running jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from urbanlake.functions.numbers import mean_rounded
from urbanlake.functions.time import parse_local_time

DEFAULT_WINDOW = "30 seconds"


def event_time(df: DataFrame, column: str = "ts") -> DataFrame:
    """Add ``event_time`` parsed from the ISO text (NULL when it does not parse)."""
    return df.withColumn("event_time", parse_local_time(column))


def _windowed(df: DataFrame, key: str, time_col: str, size: str,
              watermark: str | None) -> DataFrame:
    rows = df.where(F.col(time_col).isNotNull() & F.col(key).isNotNull())
    if watermark:
        rows = rows.withWatermark(time_col, watermark)
    return rows.groupBy(F.window(time_col, size).alias("window"), key)


def energy_window(df: DataFrame, time_col: str = "event_time", size: str = DEFAULT_WINDOW,
                  watermark: str | None = None) -> DataFrame:
    """Per window and building: readings, mean and peak kWh, mean voltage."""
    return _windowed(df, "building_id", time_col, size, watermark).agg(
        F.count(F.lit(1)).alias("readings"), mean_rounded("kwh", 2).alias("avg_kwh"),
        F.max("kwh").alias("max_kwh"), mean_rounded("voltage", 1).alias("avg_voltage"))


def traffic_window(df: DataFrame, time_col: str = "event_time", size: str = DEFAULT_WINDOW,
                   watermark: str | None = None) -> DataFrame:
    """Per window and zone: mean vehicles, mean speed and peak vehicle count."""
    return _windowed(df, "zone_id", time_col, size, watermark).agg(
        mean_rounded("vehicle_count", 0).alias("avg_vehicles"),
        mean_rounded("avg_speed_kmh", 1).alias("avg_speed"),
        F.max("vehicle_count").alias("max_vehicles"))


def present_energy_window(agg: DataFrame) -> DataFrame:
    return agg.select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
        "building_id", "readings", "avg_kwh", F.round("max_kwh", 2).alias("max_kwh"),
        "avg_voltage")


def present_traffic_window(agg: DataFrame) -> DataFrame:
    return agg.select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
        "zone_id", "avg_vehicles", "avg_speed", "max_vehicles")


def write_window_updates(agg: DataFrame, path: str, checkpoint: str, name: str,
                         available_now: bool = True, interval: str = "15 seconds"
                         ) -> StreamingQuery:
    """Append, per trigger, only the windows that changed, tagged with the batch id.

    In update mode each micro-batch carries just the windows its rows touched,
    so a trigger costs what its new data costs rather than rewriting every
    window.  Writing is idempotent per batch (the batch's folder is replaced on
    a retry), and ``latest_windows`` reads the newest version of each window.
    """
    def publish(batch: DataFrame, epoch: int) -> None:
        (batch.withColumn("_batch", F.lit(epoch).cast("bigint"))
         .write.mode("overwrite").parquet(f"{path}/batch={epoch}"))

    writer = (agg.writeStream.outputMode("update").foreachBatch(publish)
              .option("checkpointLocation", checkpoint).queryName(name))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=interval)
    return writer.start()


def latest_windows(spark, path: str, keys: list[str]) -> DataFrame:
    """The newest version of every (window, key) written by ``write_window_updates``."""
    versions = spark.read.option("basePath", path).parquet(f"{path}/batch=*")
    payload = [c for c in versions.columns if c not in keys + ["window", "_batch", "batch"]]
    latest = versions.groupBy("window", *keys).agg(
        F.max_by(F.struct(*payload), F.col("_batch")).alias("_row"))
    return latest.select("window", *keys, "_row.*")


def write_snapshots(agg: DataFrame, path: str, checkpoint: str, name: str,
                    available_now: bool = True, interval: str = "15 seconds") -> StreamingQuery:
    """Keep the complete windowed result in a Parquet folder, rewritten each trigger.

    The aggregation state lives in the checkpoint, so a restart resumes the
    same windows.
    """
    def publish(batch: DataFrame, _epoch: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    writer = (agg.writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", checkpoint).queryName(name))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=interval)
    return writer.start()
