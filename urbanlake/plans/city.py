"""Jobs and reports over several departments of the city."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanlake.functions.text import clean_strings, clean_text
from urbanlake.operators import city_reports as C
from urbanlake.operators import demand as E
from urbanlake.operators import dimensions as D
from urbanlake.operators import scd2
from urbanlake.operators.sensor_reports import HEAD, deduplicate_messages
from urbanlake.plans.warehouse import BUILDINGS_SCD2_HISTORY_SQL, CALENDAR_DIMENSION_SQL, DIMENSION_KEYS_SQL, _clean
from urbanlake.schemas import READING_TABLES, SCHEMAS
from urbanlake.session import scratch_path
from urbanlake.sources.lake import materialize
from urbanlake.sources.tables import read_table

FORECAST_START, FORECAST_HOURS = "2026-03-01 00:00:00", 672
FORECAST_FROM = "2026-03-22 00:00:00"
HOURS_AHEAD = 2


def once(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """A cleaned reading table without redelivered copies."""
    return clean_strings(deduplicate_messages(read_table(spark, data_dir, table)))


def _once_sql(table: str) -> str:
    fields = [c for c in SCHEMAS[table].names if c not in HEAD]
    cleaned = ", ".join(f"{_clean(f.name)} AS {f.name}" if f.dataType.simpleString() == "string" else f.name for f in SCHEMAS[table])
    return f"""(SELECT {cleaned} FROM (SELECT *, row_number() OVER (PARTITION BY {', '.join(fields)} ORDER BY {', '.join(HEAD[2:] + HEAD[:2])}) AS place
  FROM {table}) WHERE place = 1 OR coalesce({', '.join(f'CAST({c} AS VARCHAR)' for c in fields)}) IS NULL)"""


def emergency_traffic_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emergency calls with their zone's traffic in the half hour before, to see whether
    congestion slows the response.  Call ids stay as delivered."""
    calls = deduplicate_messages(read_table(spark, data_dir, "emergency_calls")).withColumn("zone_id", clean_text("zone_id"))
    return C.traffic_before_calls(calls, once(spark, data_dir, "traffic_readings"))


EMERGENCY_TRAFFIC_CONTEXT_SQL = f"""
WITH c AS (SELECT o.*, e.call_id AS raw_id FROM {_once_sql('emergency_calls')} o JOIN emergency_calls e USING (kafka_partition, kafka_offset)),
t AS (SELECT zone_id, try_strptime(ts, '%Y-%m-%dT%H:%M:%S') AS at, vehicle_count, avg_speed_kmh FROM {_once_sql('traffic_readings')}),
m AS (
  SELECT c.kafka_partition, c.kafka_offset, raw_id AS call_id, c.zone_id, response_time_minutes, count(t.at) AS nearby_readings,
         avg(vehicle_count) AS avg_vehicles, avg(avg_speed_kmh) AS avg_speed
  FROM c LEFT JOIN t ON t.zone_id = c.zone_id AND t.at BETWEEN reported_at - INTERVAL 30 MINUTE AND reported_at
  WHERE reported_at IS NOT NULL GROUP BY ALL)
SELECT *, CASE WHEN avg_vehicles > 100 THEN 'HEAVY' WHEN avg_vehicles > 60 THEN 'MODERATE' WHEN avg_vehicles IS NOT NULL THEN 'LIGHT' END AS congestion_level
FROM m
"""


def collection_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """The waste containers to empty now, by zone, fullest first."""
    return C.collection_round(clean_strings(read_table(spark, data_dir, "bin_readings")))


_BINS = ", ".join(f"{_clean(c)} AS {c}" for c in ("container_id", "zone_id", "building_id"))
COLLECTION_ROUND_SQL = f"""
WITH b AS (SELECT {_BINS}, fill_level_percent, try_strptime(ts, '%Y-%m-%dT%H:%M:%S') AS measured_at, kafka_ts, kafka_partition, kafka_offset FROM bin_readings),
l AS (
  SELECT *, row_number() OVER (PARTITION BY container_id ORDER BY measured_at DESC, kafka_ts DESC, kafka_partition DESC, kafka_offset DESC) AS place
  FROM b WHERE container_id IS NOT NULL AND fill_level_percent IS NOT NULL AND measured_at IS NOT NULL)
SELECT container_id, zone_id, building_id, fill_level_percent, measured_at,
       CAST(row_number() OVER (PARTITION BY zone_id ORDER BY fill_level_percent DESC, container_id) AS INTEGER) AS stop
FROM l WHERE place = 1 AND fill_level_percent > 70
"""


def _buildings(spark: SparkSession, data_dir: str) -> DataFrame:
    history = scd2.scd2_history(read_table(spark, data_dir, "building_snapshots"))
    return materialize(history, f"{scratch_path(spark, 'city')}/buildings")


def city_daily_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Energy, traffic, buses, waste and emergencies per zone and day, side by side."""
    zones = D.dimension_source(D.CODE_DIMENSIONS["zones"], city_codes=read_table(spark, data_dir, "city_codes"))
    calendar = D.calendar_from_readings([read_table(spark, data_dir, t) for t in READING_TABLES])
    first, last = calendar.agg(F.min("date"), F.max("date")).first()
    readings = {t: once(spark, data_dir, t) for t in READING_TABLES}
    return C.daily_scorecard(readings, _buildings(spark, data_dir), zones, first, last)


CITY_DAILY_SCORECARD_SQL = f"""
WITH g AS (SELECT business_key AS zone_id, date_sk FROM ({DIMENSION_KEYS_SQL}), ({CALENDAR_DIMENSION_SQL}) WHERE dimension = 'zones'),
e AS (SELECT b.zone_id, date_key, sum(kwh) AS kwh FROM {_once_sql('energy_readings')} r JOIN ({BUILDINGS_SCD2_HISTORY_SQL}) b
      ON b.building_id = r.building_id AND is_current GROUP BY 1, 2),
t AS (SELECT zone_id, date_key, avg(vehicle_count) AS v, avg(avg_speed_kmh) AS s FROM {_once_sql('traffic_readings')} GROUP BY 1, 2),
p AS (SELECT zone_id, date_key, count(*) AS n, count(*) FILTER (speed_kmh < 15) AS d FROM {_once_sql('bus_pings')} GROUP BY 1, 2),
w AS (SELECT zone_id, date_key, count(DISTINCT container_id) AS n FROM {_once_sql('bin_readings')} WHERE fill_level_percent > 80 GROUP BY 1, 2),
c AS (SELECT zone_id, date_key, count(*) AS n, avg(response_time_minutes) AS r FROM {_once_sql('emergency_calls')} GROUP BY 1, 2)
SELECT g.zone_id, g.date_sk, coalesce(kwh, 0) AS energy_kwh, t.v AS avg_vehicles, t.s AS avg_speed, coalesce(p.n, 0) AS bus_pings,
       coalesce(p.d, 0) AS delayed_pings, coalesce(w.n, 0) AS urgent_bins, coalesce(c.n, 0) AS emergency_calls, c.r AS avg_response
FROM g LEFT JOIN e ON (e.zone_id, e.date_key) = (g.zone_id, g.date_sk) LEFT JOIN t ON (t.zone_id, t.date_key) = (g.zone_id, g.date_sk)
LEFT JOIN p ON (p.zone_id, p.date_key) = (g.zone_id, g.date_sk) LEFT JOIN w ON (w.zone_id, w.date_key) = (g.zone_id, g.date_sk)
LEFT JOIN c ON (c.zone_id, c.date_key) = (g.zone_id, g.date_sk)
"""


def energy_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each zone's hourly energy demand forecast two hours ahead, for the hours after those
    that the model is fitted on."""
    good = deduplicate_messages(read_table(spark, data_dir, "energy_readings")).where("quality_flag = 'GOOD'")
    demand = E.hourly_demand(clean_strings(good), _buildings(spark, data_dir), FORECAST_START, FORECAST_HOURS)
    root = scratch_path(spark, "forecast")
    rows = materialize(E.with_history(demand, HOURS_AHEAD), f"{root}/rows")
    known = F.col("hour_start") < F.lit(FORECAST_FROM).cast("timestamp_ntz")
    if rows.where(known).isEmpty():
        return rows.select("zone_id", "hour_start", F.col("kwh").alias("actual_kwh"), F.lit(None).cast("double").alias("forecast_kwh"))
    model = E.fit_forecast(rows.where(known), f"{root}/model")
    return model.transform(rows.where(~known)).select("zone_id", "hour_start", F.col("kwh").alias("actual_kwh"), F.col("prediction").alias("forecast_kwh"))
