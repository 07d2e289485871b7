"""Streaming jobs over the sensor topics, run to completion on the data present.

Each job reads its reading tables as streams, keeps its state and output in a
fresh folder under the shared checkpoint folder and returns what it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanlake.operators.quality import table_row_counts
from urbanlake.schemas import TOPIC_TABLES
from urbanlake.session import scratch_path
from urbanlake.sources.tables import read_lake_or_fallback
from urbanlake.streaming import windows as WN
from urbanlake.streaming.closing import closed_windows, write_closing_windows
from urbanlake.streaming.enrich import live_status
from urbanlake.streaming.ingest import ingest_topics
from urbanlake.streaming.live import write_live_view
from urbanlake.streaming.sources import read_table_stream


def lake_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the five topics, enriched, as date-partitioned Parquet; read back counts."""
    root = scratch_path(spark, "lake")
    sources = {topic: (lambda t=table: read_table_stream(spark, data_dir, t))
               for topic, table in TOPIC_TABLES.items()}
    queries = ingest_topics(sources, root)
    for q in queries.values():
        q.awaitTermination()
    landed = {topic: read_lake_or_fallback(spark, f"{root}/{topic}",
                                           lambda: spark.range(0).select())
              for topic in queries}
    counts = table_row_counts(landed)
    return counts.select(F.col("table_name").alias("topic"), "record_count")


LAKE_STREAM_INGEST_SQL = "\nUNION ALL\n".join(
    f"SELECT '{topic}' AS topic, count(*) AS record_count FROM {table}"
    for topic, table in TOPIC_TABLES.items())


def live_energy_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Console view of every energy reading with its bands, as a named live query."""
    root = scratch_path(spark, "live")
    view = live_status(read_table_stream(spark, data_dir, "energy_readings"), "energy")
    q = write_live_view(view, "live_energy_status", sink="parquet", path=f"{root}/view",
                        checkpoint=f"{root}/_checkpoint", available_now=True)
    q.awaitTermination()
    return spark.read.schema(view.schema).parquet(f"{root}/view")


LIVE_ENERGY_STATUS_SQL = """
SELECT kafka_partition, kafka_offset, building_id, device_id,
       CAST(round(CAST(CAST(kwh AS VARCHAR) AS DECIMAL(38, 12)), 2) AS DOUBLE) AS kwh,
       CAST(round(CAST(CAST(voltage AS VARCHAR) AS DECIMAL(38, 12)), 1) AS DOUBLE) AS voltage,
       CASE WHEN kwh > 30 THEN 'VERY HIGH' WHEN kwh > 15 THEN 'HIGH' ELSE 'Normal' END
         AS kwh_status,
       CASE WHEN voltage < 210 THEN 'LOW' WHEN voltage > 250 THEN 'HIGH' ELSE 'OK' END
         AS voltage_band
FROM energy_readings
"""


def _run_window(spark, data_dir, table, build, name, key):
    root = scratch_path(spark, "live")
    agg = build(WN.event_time(read_table_stream(spark, data_dir, table)))
    q = WN.write_window_updates(agg, f"{root}/view", f"{root}/_checkpoint", name)
    q.awaitTermination()
    return read_lake_or_fallback(
        spark, f"{root}/view", lambda: spark.createDataFrame([], agg.schema),
        reader=lambda: WN.latest_windows(spark, f"{root}/view", [key]))


def live_energy_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """30-second tumbling windows per building over the energy stream."""
    agg = _run_window(spark, data_dir, "energy_readings", WN.energy_window, "live_energy_window",
                      "building_id")
    return WN.present_energy_window(agg).orderBy(
        F.col("window_start").desc(), F.col("avg_kwh").desc_nulls_last(),
        F.col("building_id").asc())


_BUCKET = ("make_timestamp(CAST(floor(epoch_us(try_strptime(ts, '%Y-%m-%dT%H:%M:%S')) "
           "/ 30000000) * 30000000 AS BIGINT))")


def _r(expr: str, places: int) -> str:
    return f"CAST(round(CAST(CAST({expr} AS VARCHAR) AS DECIMAL(38, 12)), {places}) AS DOUBLE)"


LIVE_ENERGY_WINDOW_SQL = f"""
WITH e AS (
  SELECT {_BUCKET} AS window_start, building_id, kwh, voltage FROM energy_readings
  WHERE try_strptime(ts, '%Y-%m-%dT%H:%M:%S') IS NOT NULL AND building_id IS NOT NULL)
SELECT window_start, window_start + INTERVAL 30 SECOND AS window_end, building_id,
       count(*) AS readings, {_r('sum(CAST(CAST(kwh AS VARCHAR) AS DECIMAL(28, 10))) / count(kwh)', 2)} AS avg_kwh, {_r('max(kwh)', 2)} AS max_kwh,
       {_r('sum(CAST(CAST(voltage AS VARCHAR) AS DECIMAL(28, 10))) / count(voltage)', 1)} AS avg_voltage
FROM e GROUP BY window_start, building_id
ORDER BY window_start DESC, avg_kwh DESC NULLS LAST, building_id
"""


def live_energy_window_bounded(spark: SparkSession, data_dir: str) -> DataFrame:
    """The energy windows with one hour to close, and the readings that came later."""
    root = scratch_path(spark, "live")
    readings = WN.event_time(read_table_stream(spark, data_dir, "energy_readings"))
    write_closing_windows(readings, root, "live_energy_window_bounded").awaitTermination()
    return closed_windows(spark, root, ended=True)


LIVE_ENERGY_WINDOW_BOUNDED_SQL = f"""
WITH e AS (
  SELECT {_BUCKET} AS window_start, building_id, kwh, voltage,
         coalesce(kafka_ts > {_BUCKET} + INTERVAL 3630 SECOND, false) AS late FROM energy_readings
  WHERE try_strptime(ts, '%Y-%m-%dT%H:%M:%S') IS NOT NULL AND building_id IS NOT NULL),
o AS (SELECT window_start, building_id, CASE WHEN NOT late THEN kwh END AS kwh,
             CASE WHEN NOT late THEN voltage END AS voltage, late FROM e)
SELECT window_start, window_start + INTERVAL 30 SECOND AS window_end, building_id, count(*) FILTER (NOT late) AS readings,
       {_r('sum(CAST(CAST(kwh AS VARCHAR) AS DECIMAL(28, 10))) / count(kwh)', 2)} AS avg_kwh, {_r('max(kwh)', 2)} AS max_kwh,
       {_r('sum(CAST(CAST(voltage AS VARCHAR) AS DECIMAL(28, 10))) / count(voltage)', 1)} AS avg_voltage,
       count(*) FILTER (late) AS late_readings
FROM o GROUP BY window_start, building_id
"""


def live_traffic_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """30-second tumbling windows per zone over the traffic stream."""
    agg = _run_window(spark, data_dir, "traffic_readings", WN.traffic_window,
                      "live_traffic_window", "zone_id")
    return WN.present_traffic_window(agg).orderBy(
        F.col("window_start").desc(), F.col("zone_id").asc())


LIVE_TRAFFIC_WINDOW_SQL = f"""
WITH t AS (
  SELECT {_BUCKET} AS window_start, zone_id, vehicle_count, avg_speed_kmh FROM traffic_readings
  WHERE try_strptime(ts, '%Y-%m-%dT%H:%M:%S') IS NOT NULL AND zone_id IS NOT NULL)
SELECT window_start, window_start + INTERVAL 30 SECOND AS window_end, zone_id,
       {_r('sum(CAST(vehicle_count AS DECIMAL(28, 10))) / count(vehicle_count)', 0)} AS avg_vehicles,
       {_r('sum(CAST(CAST(avg_speed_kmh AS VARCHAR) AS DECIMAL(28, 10))) / count(avg_speed_kmh)', 1)} AS avg_speed,
       max(vehicle_count) AS max_vehicles
FROM t GROUP BY window_start, zone_id
ORDER BY window_start DESC, zone_id
"""
