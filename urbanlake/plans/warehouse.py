"""City warehouse: insert-only dimensions, building history and the five facts.

Each function reads the source tables, cleans them the way the silver layer
does, builds what it needs, writes its gold output to a fresh folder under the
session's shared checkpoint folder and returns the written rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanlake.functions.text import clean_strings
from urbanlake.operators import dimensions as D
from urbanlake.operators import facts as FA
from urbanlake.operators import scd2
from urbanlake.operators.lookups import bounded_broadcast
from urbanlake.schemas import READING_TABLES
from urbanlake.session import scratch_path
from urbanlake.sources.lake import materialize
from urbanlake.sources.tables import read_table

# Load date of the warehouse runs, as a timestamp and as a yyyyMMdd key.
LOAD_AS_OF = "2026-04-01 00:00:00"
LOAD_DATE_KEY = 20260401


def silver(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """A source table with every text column cleaned."""
    return clean_strings(read_table(spark, data_dir, table))


def load_dimensions(spark: SparkSession, data_dir: str, names: list[str],
                    calendar_tables: list[str] | None = None) -> dict[str, DataFrame]:
    """Build the named dimensions from empty, each written once and read back."""
    dims: dict[str, DataFrame] = {}
    for name in names:
        if name == "calendar":
            readings = [read_table(spark, data_dir, t) for t in calendar_tables]
            dims[name] = D.calendar_from_readings(readings)
        elif name == "buildings":
            dims[name] = scd2.scd2_history(read_table(spark, data_dir, "building_snapshots"))
        elif name == "devices":
            src = D.dimension_source(D.DEVICE_DIMENSION,
                                     devices=read_table(spark, data_dir, "devices"))
            dims[name] = D.load_insert_only_dim(None, src, D.DEVICE_DIMENSION)
        else:
            spec = D.CODE_DIMENSIONS[name]
            src = D.dimension_source(spec, city_codes=read_table(spark, data_dir, "city_codes"))
            dims[name] = D.load_insert_only_dim(None, src, spec)
    root = scratch_path(spark, "gold")
    return {name: materialize(df, f"{root}/dim_{name}") for name, df in dims.items()}


def fact_with_dimensions(spark: SparkSession, data_dir: str, name: str,
                         extra: tuple[str, ...] = ()) -> tuple[DataFrame, dict[str, DataFrame]]:
    """The (unwritten) fact and the dimensions it was looked up in."""
    spec = FA.FACTS[name]
    needed = sorted({lk.dimension for lk in spec.lookups} | set(extra))
    dims = load_dimensions(spark, data_dir, needed, calendar_tables=[spec.source])
    return FA.build_fact(silver(spark, data_dir, spec.source), dims, spec), dims


def _fact(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    fact, _ = fact_with_dimensions(spark, data_dir, name)
    table = FA.FACTS[name].table
    return materialize(fact, f"{scratch_path(spark, 'gold')}/{table}", ["date_sk"])


def dimension_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surrogate keys of the five insert-only dimensions, loaded from empty."""
    names = ["devices", "zones", "bus_routes", "trucks", "event_types"]
    return D.dimension_keys(load_dimensions(spark, data_dir, names))


_T = "' ' || chr(9)"


def _clean(col: str) -> str:
    return f"nullif(trim({col}, {_T}), '')"


_CODE_KEYS_SQL = f"""
  SELECT DISTINCT {_clean('code_type')} AS code_type, {_clean('code')} AS code FROM city_codes
"""

DIMENSION_KEYS_SQL = f"""
WITH codes AS ({_CODE_KEYS_SQL}),
keys AS (
  SELECT DISTINCT 'devices' AS dimension, {_clean('device_id')} AS business_key FROM devices
  UNION ALL SELECT DISTINCT 'zones', code FROM codes WHERE code_type = 'zone'
  UNION ALL SELECT DISTINCT 'bus_routes', code FROM codes WHERE code_type = 'route'
  UNION ALL SELECT DISTINCT 'trucks', code FROM codes WHERE code_type = 'truck'
  UNION ALL SELECT DISTINCT 'event_types', code FROM codes WHERE code_type = 'event_type')
SELECT dimension, business_key,
       CAST(row_number() OVER (PARTITION BY dimension ORDER BY business_key) AS BIGINT) AS sk
FROM keys WHERE business_key IS NOT NULL
"""


def calendar_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """The calendar in which facts look up their dates: a row per day of the readings."""
    return load_dimensions(spark, data_dir, ["calendar"], list(READING_TABLES))["calendar"]


_READING_DATES_SQL = " UNION ALL ".join(
    f"SELECT try_strptime(CAST(date_key AS VARCHAR), '%Y%m%d') AS d FROM {t} "
    "WHERE date_key BETWEEN 10000101 AND 99991231" for t in READING_TABLES)

CALENDAR_DIMENSION_SQL = f"""
WITH days AS (
  SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS date
  FROM ({_READING_DATES_SQL}))
SELECT CAST(strftime(date, '%Y%m%d') AS INTEGER) AS date_sk,
       CAST(strftime(date, '%Y%m%d') AS INTEGER) AS date_key, date,
       CAST(day(date) AS INTEGER) AS day, CAST(month(date) AS INTEGER) AS month,
       monthname(date) AS month_name, CAST(year(date) AS INTEGER) AS year,
       dayname(date) AS week_day, CAST(week(date) AS INTEGER) AS week_number,
       isodow(date) IN (5, 6) AS is_weekend
FROM days
"""


def buildings_scd2_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type-2 building history versioned on name, zone and status."""
    dim = scd2.scd2_history(read_table(spark, data_dir, "building_snapshots"))
    return materialize(dim, f"{scratch_path(spark, 'gold')}/dim_buildings")


def buildings_scd2_ownership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Building history versioned on status, owner and name, stamped with load dates."""
    dim = scd2.scd2_history(read_table(spark, data_dir, "building_snapshots"),
                            tracked=scd2.OWNERSHIP_TRACKED, stamp_entry_date=True)
    return materialize(dim, f"{scratch_path(spark, 'gold')}/dim_buildings_ownership")


def _scd2_sql(tracked: tuple[str, ...], stamp: bool) -> str:
    cols = ["building_name", "zone_id", "building_type", "owner_name", "address", "status"]
    cleaned = ", ".join(f"{_clean(c)} AS {c}" for c in cols)
    lags = ", ".join(f"lag({c}) OVER w AS p_{c}" for c in tracked)
    differs = " OR ".join(f"{c} IS DISTINCT FROM p_{c}" for c in tracked)
    entry = (", CAST(strftime(coalesce(closed_on, snapshot_date), '%Y%m%d') AS INTEGER)"
             " AS entry_date_key") if stamp else ""
    return f"""
WITH c AS (
  SELECT DISTINCT snapshot_date, {_clean('building_id')} AS building_id, {cleaned}, lat, lon
  FROM building_snapshots),
c2 AS (SELECT * FROM c WHERE building_id IS NOT NULL),
cnt AS (SELECT snapshot_date, building_id, count(*) AS n FROM c2 GROUP BY 1, 2),
one AS (SELECT c2.* FROM c2 JOIN cnt USING (snapshot_date, building_id) WHERE n = 1),
lagged AS (
  SELECT *, {lags}, lag(snapshot_date) OVER w AS p_date FROM one
  WINDOW w AS (PARTITION BY building_id ORDER BY snapshot_date)),
v AS (SELECT * FROM lagged WHERE p_date IS NULL OR {differs}),
v2 AS (
  SELECT *, lag(snapshot_date) OVER w AS first_p, lead(snapshot_date) OVER w AS closed_on
  FROM v WINDOW w AS (PARTITION BY building_id ORDER BY snapshot_date))
SELECT CAST(row_number() OVER (ORDER BY snapshot_date, building_id) AS BIGINT) AS building_sk,
       building_id, building_name, zone_id, building_type, owner_name, address,
       CAST(lat AS DECIMAL(9, 6)) AS lat, CAST(lon AS DECIMAL(9, 6)) AS lon, status,
       CASE WHEN first_p IS NULL THEN TIMESTAMP '1900-01-01 00:00:00'
            ELSE CAST(snapshot_date AS TIMESTAMP) END AS valid_from,
       CAST(closed_on AS TIMESTAMP) AS valid_to, closed_on IS NULL AS is_current{entry}
FROM v2
"""


BUILDINGS_SCD2_HISTORY_SQL = _scd2_sql(scd2.HISTORY_TRACKED, False)
BUILDINGS_SCD2_OWNERSHIP_SQL = _scd2_sql(scd2.OWNERSHIP_TRACKED, True)


def fact_energy_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Energy fact: calendar, device and current-building keys; failed lookups drop."""
    return _fact(spark, data_dir, "energy")


def fact_traffic_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traffic fact: calendar, zone and device keys; failed lookups drop."""
    return _fact(spark, data_dir, "traffic")


def fact_bus_gps_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bus position fact: calendar, route and zone keys; failed lookups drop."""
    return _fact(spark, data_dir, "bus_gps")


def fact_emergency_calls_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emergency fact linked to the building version valid when the call came in."""
    return _fact(spark, data_dir, "emergency")


def fact_waste_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Waste fact: calendar, zone, truck and current-building keys."""
    return _fact(spark, data_dir, "waste")


def _real_date(col: str) -> str:
    return f"try_strptime(CAST({col} AS VARCHAR), '%Y%m%d') IS NOT NULL"


def _code_dim_sql(code_type: str, key: str, sk: str) -> str:
    return (f"SELECT code AS {key}, row_number() OVER (ORDER BY code) AS {sk} FROM "
            f"({_CODE_KEYS_SQL}) WHERE code_type = '{code_type}' AND code IS NOT NULL")


_DEVICES_DIM_SQL = (f"SELECT device_id, row_number() OVER (ORDER BY device_id) AS device_sk FROM "
                    f"(SELECT DISTINCT {_clean('device_id')} AS device_id FROM devices) "
                    f"WHERE device_id IS NOT NULL")

_BUILDINGS_CTE = f"bv AS ({BUILDINGS_SCD2_HISTORY_SQL})"

FACT_TRAFFIC_LOAD_SQL = f"""
WITH s AS (
  SELECT date_key, {_clean('zone_id')} AS zone_id, {_clean('device_id')} AS device_id,
         vehicle_count, avg_speed_kmh FROM traffic_readings),
z AS ({_code_dim_sql('zone', 'zone_id', 'zone_sk')}),
d AS ({_DEVICES_DIM_SQL})
SELECT CAST(s.date_key AS INTEGER) AS date_sk, CAST(z.zone_sk AS BIGINT) AS zone_sk,
       CAST(d.device_sk AS BIGINT) AS device_sk, s.vehicle_count,
       CAST(s.avg_speed_kmh AS DECIMAL(5, 2)) AS avg_speed_kmh
FROM s JOIN z USING (zone_id) JOIN d USING (device_id)
WHERE {_real_date('s.date_key')}
"""

FACT_ENERGY_LOAD_SQL = f"""
WITH {_BUILDINGS_CTE},
s AS (
  SELECT date_key, {_clean('building_id')} AS building_id, {_clean('device_id')} AS device_id,
         kwh, voltage, current, {_clean('quality_flag')} AS quality_flag FROM energy_readings),
d AS ({_DEVICES_DIM_SQL})
SELECT CAST(s.date_key AS INTEGER) AS date_sk, bv.building_sk, CAST(d.device_sk AS BIGINT) AS device_sk,
       CAST(s.kwh AS DECIMAL(10, 4)) AS kwh, CAST(s.voltage AS DECIMAL(7, 2)) AS voltage,
       CAST(s.current AS DECIMAL(10, 4)) AS current, s.quality_flag
FROM s JOIN d USING (device_id) JOIN bv ON bv.building_id = s.building_id AND bv.is_current
WHERE {_real_date('s.date_key')}
"""

FACT_BUS_GPS_LOAD_SQL = f"""
WITH s AS (
  SELECT date_key, {_clean('route_id')} AS route_id, {_clean('zone_id')} AS zone_id,
         {_clean('bus_id')} AS bus_id, lat, lon, speed_kmh, occupancy_est FROM bus_pings),
r AS ({_code_dim_sql('route', 'route_id', 'route_sk')}),
z AS ({_code_dim_sql('zone', 'zone_id', 'zone_sk')})
SELECT CAST(s.date_key AS INTEGER) AS date_sk, CAST(r.route_sk AS BIGINT) AS route_sk,
       CAST(z.zone_sk AS BIGINT) AS zone_sk, s.bus_id,
       CAST(s.lat AS DECIMAL(9, 6)) AS lat, CAST(s.lon AS DECIMAL(9, 6)) AS lon,
       CAST(s.speed_kmh AS DECIMAL(5, 2)) AS speed_kmh, s.occupancy_est
FROM s JOIN r USING (route_id) JOIN z USING (zone_id)
WHERE {_real_date('s.date_key')}
"""

FACT_EMERGENCY_CALLS_LOAD_SQL = f"""
WITH {_BUILDINGS_CTE},
s AS (
  SELECT date_key, {_clean('zone_id')} AS zone_id, {_clean('building_id')} AS building_id,
         {_clean('event_type_id')} AS event_type_id, {_clean('call_id')} AS call_id,
         {_clean('priority_level')} AS priority_level, reported_at, response_time_minutes
  FROM emergency_calls),
z AS ({_code_dim_sql('zone', 'zone_id', 'zone_sk')}),
e AS ({_code_dim_sql('event_type', 'event_type_id', 'event_type_sk')})
SELECT CAST(s.date_key AS INTEGER) AS date_sk, CAST(z.zone_sk AS BIGINT) AS zone_sk,
       bv.building_sk, CAST(e.event_type_sk AS BIGINT) AS event_type_sk, s.call_id,
       s.priority_level, s.response_time_minutes
FROM s JOIN z USING (zone_id) JOIN e USING (event_type_id)
JOIN bv ON bv.building_id = s.building_id AND bv.valid_from <= s.reported_at
       AND s.reported_at < coalesce(bv.valid_to, TIMESTAMP '9999-12-31 00:00:00')
WHERE {_real_date('s.date_key')}
"""

FACT_WASTE_LOAD_SQL = f"""
WITH {_BUILDINGS_CTE},
s AS (
  SELECT date_key, {_clean('zone_id')} AS zone_id, {_clean('building_id')} AS building_id,
         {_clean('truck_id')} AS truck_id, {_clean('container_id')} AS container_id,
         fill_level_percent FROM bin_readings),
z AS ({_code_dim_sql('zone', 'zone_id', 'zone_sk')}),
t AS ({_code_dim_sql('truck', 'truck_id', 'truck_sk')})
SELECT CAST(s.date_key AS INTEGER) AS date_sk, CAST(z.zone_sk AS BIGINT) AS zone_sk,
       bv.building_sk, CAST(t.truck_sk AS BIGINT) AS truck_sk, s.container_id,
       s.fill_level_percent
FROM s JOIN z USING (zone_id) JOIN t USING (truck_id)
JOIN bv ON bv.building_id = s.building_id AND bv.is_current
WHERE {_real_date('s.date_key')}
"""


def fact_load_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings that the facts leave out and why, each table's stored whole for repair."""
    needed = sorted({lk.dimension for spec in FA.FACTS.values() for lk in spec.lookups})
    dims = load_dimensions(spark, data_dir, needed, calendar_tables=READING_TABLES)
    root = scratch_path(spark, "rejects")
    return reduce(DataFrame.unionByName, (
        materialize(FA.rejected_readings(read_table(spark, data_dir, spec.source), dims, spec), f"{root}/{spec.source}")
        .select(F.lit(spec.source).alias("table_name"), "kafka_partition", "kafka_offset", "failed_lookups")
        for spec in FA.FACTS.values()))


def _rejects_sql(table: str, **lookups: str) -> str:
    """``lookups`` give, by name in alphabetical order, the condition that each lookup holds."""
    failed = ", ".join(f"CASE WHEN ({holds}) IS NOT TRUE THEN '{name}' END" for name, holds in lookups.items())
    return (f"SELECT '{table}' AS table_name, kafka_partition, kafka_offset, concat_ws(',', {failed}) AS failed_lookups "
            f"FROM {table} r WHERE failed_lookups != ''")


def _code_known(column: str, kind: str) -> str:
    return f"{_clean(column)} IN (SELECT code FROM k WHERE code_type = '{kind}' AND code IS NOT NULL)"


_CURRENT_SQL = f"{_clean('building_id')} IN (SELECT building_id FROM bv WHERE is_current)"
_DEVICE_SQL = f"{_clean('device_id')} IN (SELECT device_id FROM d)"
_ZONE_SQL = _code_known("zone_id", "zone")
_DAY_SQL = _real_date("date_key")

FACT_LOAD_REJECTS_SQL = f"""
WITH {_BUILDINGS_CTE}, d AS ({_DEVICES_DIM_SQL}), k AS ({_CODE_KEYS_SQL})
{_rejects_sql('energy_readings', building=_CURRENT_SQL, calendar=_DAY_SQL, device=_DEVICE_SQL)}
UNION ALL {_rejects_sql('traffic_readings', calendar=_DAY_SQL, device=_DEVICE_SQL, zone=_ZONE_SQL)}
UNION ALL {_rejects_sql('bus_pings', calendar=_DAY_SQL, route=_code_known('route_id', 'route'), zone=_ZONE_SQL)}
UNION ALL {_rejects_sql('bin_readings', building=_CURRENT_SQL, calendar=_DAY_SQL, truck=_code_known('truck_id', 'truck'), zone=_ZONE_SQL)}
UNION ALL {_rejects_sql('emergency_calls', building=f"""EXISTS (SELECT 1 FROM bv WHERE bv.building_id = {_clean('r.building_id')}
  AND bv.valid_from <= r.reported_at AND r.reported_at < coalesce(bv.valid_to, TIMESTAMP '9999-12-31 00:00:00'))""",
  calendar=_DAY_SQL, event_type=_code_known('event_type_id', 'event_type'), zone=_ZONE_SQL)}
"""


def fact_traffic_keep_unmatched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traffic fact keeping every reading, NULL keys where lookups fail."""
    spec = FA.FACTS["traffic"]
    dims = load_dimensions(spark, data_dir, ["calendar", "zones", "devices"],
                           calendar_tables=[spec.source])
    fact = FA.build_fact_keep_unmatched(silver(spark, data_dir, spec.source), dims, spec,
                                        LOAD_DATE_KEY)
    return materialize(fact, f"{scratch_path(spark, 'gold')}/{spec.table}_all")


FACT_TRAFFIC_KEEP_UNMATCHED_SQL = f"""
WITH s AS (
  SELECT date_key, {_clean('zone_id')} AS zone_id, {_clean('device_id')} AS device_id,
         vehicle_count, avg_speed_kmh FROM traffic_readings),
z AS ({_code_dim_sql('zone', 'zone_id', 'zone_sk')}),
d AS ({_DEVICES_DIM_SQL})
SELECT CASE WHEN {_real_date('s.date_key')} THEN CAST(s.date_key AS INTEGER) END AS date_sk,
       CAST(z.zone_sk AS BIGINT) AS zone_sk, CAST(d.device_sk AS BIGINT) AS device_sk,
       s.vehicle_count, CAST(s.avg_speed_kmh AS DECIMAL(5, 2)) AS avg_speed_kmh,
       20260401 AS entry_date_key
FROM s LEFT JOIN z USING (zone_id) LEFT JOIN d USING (device_id)
"""


def silver_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver bin readings: text trimmed of spaces and tabs, blanks as NULL, load time stamped."""
    return silver(spark, data_dir, "bin_readings").withColumn(
        "dwh_create_date", F.lit(LOAD_AS_OF).cast("timestamp_ntz"))


SILVER_CLEANING_SQL = f"""
SELECT kafka_partition, kafka_offset, kafka_ts, date_key, {_clean('time_key')} AS time_key,
       {_clean('zone_id')} AS zone_id, {_clean('building_id')} AS building_id,
       {_clean('container_id')} AS container_id, fill_level_percent,
       {_clean('truck_id')} AS truck_id, {_clean('ts')} AS ts,
       TIMESTAMP '2026-04-01 00:00:00' AS dwh_create_date
FROM bin_readings
"""


def traffic_by_zone_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline star query: traffic facts per zone name, busiest first."""
    facts, dims = fact_with_dimensions(spark, data_dir, "traffic")
    return star_traffic_by_zone_name(facts, dims["zones"])


def star_traffic_by_zone_name(facts: DataFrame, zones: DataFrame) -> DataFrame:
    names = bounded_broadcast(zones).select("zone_sk", "zone_name")
    return (facts.join(names, "zone_sk")
            .groupBy("zone_name")
            .agg(F.count(F.lit(1)).alias("total_readings"),
                 F.avg(F.col("vehicle_count").cast("double")).alias("avg_vehicles"),
                 F.avg(F.col("avg_speed_kmh").cast("double")).alias("avg_speed"))
            .orderBy(F.col("total_readings").desc(), F.col("zone_name").asc_nulls_last()))


TRAFFIC_BY_ZONE_NAME_SQL = f"""
WITH f AS ({FACT_TRAFFIC_LOAD_SQL}),
zn AS (
  SELECT zone_sk, name AS zone_name FROM (
    SELECT code, row_number() OVER (ORDER BY code) AS zone_sk, min(name) AS name FROM (
      SELECT {_clean('code')} AS code, {_clean('name')} AS name FROM city_codes
      WHERE {_clean('code_type')} = 'zone') WHERE code IS NOT NULL GROUP BY code))
SELECT zn.zone_name, count(*) AS total_readings, avg(CAST(f.vehicle_count AS DOUBLE)) AS avg_vehicles,
       avg(CAST(f.avg_speed_kmh AS DOUBLE)) AS avg_speed
FROM f JOIN zn USING (zone_sk)
GROUP BY zn.zone_name ORDER BY total_readings DESC, zone_name ASC NULLS LAST
"""


def energy_by_building_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Energy facts per building type of their building version, most readings first."""
    facts, dims = fact_with_dimensions(spark, data_dir, "energy")
    return star_energy_by_building_type(facts, dims["buildings"])


def star_energy_by_building_type(facts: DataFrame, buildings: DataFrame) -> DataFrame:
    types = bounded_broadcast(buildings).select("building_sk", "building_type")
    return (facts.join(types, "building_sk")
            .groupBy("building_type")
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.sum("kwh").alias("_sum"), F.count("kwh").alias("_n"))
            .select("building_type", "readings",
                    F.round(F.try_divide(F.col("_sum"), F.col("_n")), 2).cast("double")
                    .alias("avg_kwh"))
            .orderBy(F.col("readings").desc(), F.col("building_type").asc_nulls_last()))


ENERGY_BY_BUILDING_TYPE_SQL = f"""
WITH f AS ({FACT_ENERGY_LOAD_SQL}),
b AS ({BUILDINGS_SCD2_HISTORY_SQL})
SELECT b.building_type, count(*) AS readings,
       CAST(round(CAST(sum(f.kwh) AS DECIMAL(38, 4)) / count(f.kwh), 2) AS DOUBLE) AS avg_kwh
FROM f JOIN b USING (building_sk)
GROUP BY b.building_type ORDER BY readings DESC, building_type ASC NULLS LAST
"""


def building_changes_by_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per register snapshot: buildings new, changed, unchanged and skipped by the history load."""
    return scd2.snapshot_changes(read_table(spark, data_dir, "building_snapshots"))


BUILDING_CHANGES_BY_SNAPSHOT_SQL = f"""
WITH c AS (
  SELECT DISTINCT snapshot_date, {_clean('building_id')} AS building_id,
         {_clean('building_name')} AS building_name, {_clean('zone_id')} AS zone_id,
         {_clean('building_type')} AS building_type, {_clean('owner_name')} AS owner_name,
         {_clean('address')} AS address, lat, lon, {_clean('status')} AS status
  FROM building_snapshots),
c2 AS (SELECT * FROM c WHERE building_id IS NOT NULL),
cnt AS (SELECT snapshot_date, building_id, count(*) AS n FROM c2 GROUP BY 1, 2),
one AS (SELECT c2.* FROM c2 JOIN cnt USING (snapshot_date, building_id) WHERE n = 1),
k AS (
  SELECT snapshot_date,
         CASE WHEN lag(snapshot_date) OVER w IS NULL THEN 'new'
              WHEN building_name IS DISTINCT FROM lag(building_name) OVER w
                OR zone_id IS DISTINCT FROM lag(zone_id) OVER w
                OR status IS DISTINCT FROM lag(status) OVER w THEN 'changed'
              ELSE 'unchanged' END AS kind
  FROM one WINDOW w AS (PARTITION BY building_id ORDER BY snapshot_date)),
d AS (SELECT DISTINCT snapshot_date FROM c2)
SELECT d.snapshot_date,
       (SELECT count(*) FROM k WHERE k.snapshot_date = d.snapshot_date AND kind = 'new')
         AS new_buildings,
       (SELECT count(*) FROM k WHERE k.snapshot_date = d.snapshot_date AND kind = 'changed')
         AS changed_buildings,
       (SELECT count(*) FROM k WHERE k.snapshot_date = d.snapshot_date AND kind = 'unchanged')
         AS unchanged_buildings,
       (SELECT count(*) FROM cnt WHERE cnt.snapshot_date = d.snapshot_date AND n > 1)
         AS skipped_buildings
FROM d ORDER BY d.snapshot_date
"""
