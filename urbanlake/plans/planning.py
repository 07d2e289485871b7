"""Planning reports: crews for emergencies, maintenance of devices, energy savings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanlake.functions.text import clean_text
from urbanlake.functions.time import parse_local_time
from urbanlake.operators import planning_reports as P
from urbanlake.operators import scd2
from urbanlake.operators.sensor_reports import deduplicate_messages
from urbanlake.plans.city import _once_sql, once
from urbanlake.plans.warehouse import BUILDINGS_SCD2_HISTORY_SQL, _clean
from urbanlake.session import scratch_path
from urbanlake.sources.lake import materialize
from urbanlake.sources.tables import read_table


def emergency_peak_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most emergency calls open at once, per zone and day."""
    return P.peak_open_calls(once(spark, data_dir, "emergency_calls"))


#: Compares every call's begin, and every midnight, with all calls open then.
EMERGENCY_PEAK_LOAD_SQL = f"""
WITH c AS (SELECT zone_id, reported_at AS a, resolved_at AS b FROM {_once_sql('emergency_calls')} WHERE zone_id IS NOT NULL AND reported_at < resolved_at),
d AS (SELECT zone_id, a, b, unnest(generate_series(date_trunc('day', a), date_trunc('day', b - INTERVAL 1 MICROSECOND), INTERVAL 1 DAY)) AS day FROM c),
m AS (SELECT DISTINCT zone_id, CAST(day AS DATE) AS day, greatest(a, day) AS moment FROM d),
n AS (SELECT m.zone_id, day, moment, count(*) AS calls FROM m JOIN c ON c.zone_id = m.zone_id AND a <= moment AND moment < b GROUP BY ALL)
SELECT zone_id, day, calls AS peak_calls, moment AS peak_at FROM n QUALIFY row_number() OVER (PARTITION BY zone_id, day ORDER BY calls DESC, moment) = 1
"""


def device_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every registered device's last reading, longest silence and voltage faults."""
    devices = read_table(spark, data_dir, "devices").withColumn("_key", clean_text("device_id"))
    energy, traffic = (once(spark, data_dir, t).withColumn("seen_at", parse_local_time("ts")) for t in ("energy_readings", "traffic_readings"))
    readings = energy.select("device_id", "seen_at", "voltage").unionByName(
        traffic.select("device_id", "seen_at", F.lit(None).cast("double").alias("voltage")))
    return P.device_health(devices, "_key", readings)


DEVICE_HEALTH_SQL = f"""
WITH r AS (
  SELECT device_id, try_strptime(ts, '%Y-%m-%dT%H:%M:%S') AS seen, voltage FROM {_once_sql('energy_readings')}
  UNION ALL SELECT device_id, try_strptime(ts, '%Y-%m-%dT%H:%M:%S'), NULL FROM {_once_sql('traffic_readings')}),
g AS (SELECT *, date_diff('second', lag(seen) OVER (PARTITION BY device_id ORDER BY seen), seen) AS gap FROM r WHERE seen IS NOT NULL)
SELECT d.device_id, any_value(device_type) AS device_type, any_value(status) AS status, count(seen) AS readings, max(seen) AS last_seen,
       max(gap) AS longest_silence, count(*) FILTER (voltage < 210 OR voltage > 250) AS voltage_faults
FROM (SELECT *, row_number() OVER () AS row FROM devices) d LEFT JOIN g ON g.device_id = {_clean('d.device_id')} GROUP BY row, d.device_id
"""


def building_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each building's energy use against the others of its type."""
    good = deduplicate_messages(read_table(spark, data_dir, "energy_readings")).where("quality_flag = 'GOOD'")
    root = scratch_path(spark, "planning")
    history = materialize(scd2.scd2_history(read_table(spark, data_dir, "building_snapshots")), f"{root}/buildings")
    use = materialize(P.building_use(good.select(clean_text("building_id").alias("building_id"), "kwh")), f"{root}/use")
    return P.building_efficiency(use, history.where("is_current"))


BUILDING_EFFICIENCY_SQL = f"""
WITH r AS (SELECT DISTINCT * EXCLUDE (kafka_partition, kafka_offset, kafka_ts) FROM energy_readings WHERE quality_flag = 'GOOD' AND kwh IS NOT NULL),
u AS (
  SELECT b.building_id, building_type, count(*) AS readings, sum(CAST(kwh AS DECIMAL(10, 4))) AS s
  FROM r JOIN ({BUILDINGS_SCD2_HISTORY_SQL}) b ON b.building_id = {_clean('r.building_id')} AND is_current GROUP BY ALL),
a AS (SELECT * EXCLUDE (s), CAST(CAST((CAST(s * 10000 AS HUGEINT) * 2 + readings) // (2 * readings) AS DECIMAL(20, 0)) / 10000 AS DECIMAL(10, 4)) AS avg_kwh FROM u),
m AS (SELECT *, median(CAST(avg_kwh AS DOUBLE)) OVER (PARTITION BY building_type) AS mid FROM a)
SELECT building_id, building_type, readings, avg_kwh, CAST(mid AS DECIMAL(11, 5)) AS type_median, CASE WHEN mid != 0 THEN avg_kwh / mid END AS ratio,
       row_number() OVER (PARTITION BY building_type ORDER BY avg_kwh DESC, building_id) AS type_rank
FROM m
"""
