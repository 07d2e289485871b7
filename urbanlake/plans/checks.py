"""Data checks over the source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanlake.functions.text import clean_text
from urbanlake.functions.time import parse_local_time
from urbanlake.operators import quality as Q
from urbanlake.schemas import SOURCE_TABLES, TOPIC_TABLES
from urbanlake.session import scratch_path
from urbanlake.sources.lake import materialize
from urbanlake.sources.tables import read_table

# Columns meant to be unique in the registers and call records.
PRIMARY_KEYS = {
    "emergency_calls": "call_id",
    "devices": "device_id",
    "city_codes": "code",
    "shop_customers": "id",
    "people_records": "id",
    "product_catalog": "id",
}

# Hours of the reading period covered by the meter coverage report.
READING_FIRST_HOUR = "2026-03-01 00:00:00"
READING_LAST_HOUR = "2026-03-28 23:00:00"


def primary_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL and repeated values of the key columns that should be unique."""
    parts = [Q.check_primary_key(read_table(spark, data_dir, t), t, k)
             for t, k in PRIMARY_KEYS.items()]
    return Q.union_all(parts)


PRIMARY_KEY_CHECK_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST({k} AS VARCHAR) AS key_value, 'repeated' AS issue, "
    f"count(*) AS occurrences FROM {t} WHERE {k} IS NOT NULL GROUP BY {k} HAVING count(*) > 1\n"
    f"UNION ALL\nSELECT '{t}', NULL, 'null', count(*) FROM {t} WHERE {k} IS NULL "
    f"HAVING count(*) > 0"
    for t, k in PRIMARY_KEYS.items())


def _codes(spark, data_dir, code_type):
    codes = read_table(spark, data_dir, "city_codes")
    return codes.where(clean_text("code_type") == code_type).select(clean_text("code"))


def foreign_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orphan zone, building, device, route, truck and event type references."""
    def t(name):
        return read_table(spark, data_dir, name)

    key_sets = {
        "buildings": t("building_snapshots").select(clean_text("building_id")),
        "devices": t("devices").select(clean_text("device_id")),
        "zones": _codes(spark, data_dir, "zone"),
        "routes": _codes(spark, data_dir, "route"),
        "trucks": _codes(spark, data_dir, "truck"),
        "events": _codes(spark, data_dir, "event_type"),
    }
    root = scratch_path(spark, "reference-keys")
    keys = {name: materialize(Q.reference_keys(df), f"{root}/{name}")
            for name, df in key_sets.items()}
    buildings, devices, zones = keys["buildings"], keys["devices"], keys["zones"]
    routes, trucks, events = keys["routes"], keys["trucks"], keys["events"]
    checks = [
        ("energy_readings", "building_id", buildings), ("energy_readings", "device_id", devices),
        ("traffic_readings", "zone_id", zones), ("traffic_readings", "device_id", devices),
        ("bus_pings", "route_id", routes), ("bus_pings", "zone_id", zones),
        ("bin_readings", "zone_id", zones), ("bin_readings", "building_id", buildings),
        ("bin_readings", "truck_id", trucks),
        ("emergency_calls", "zone_id", zones), ("emergency_calls", "building_id", buildings),
        ("emergency_calls", "event_type_id", events),
    ]
    return Q.union_all([Q.orphan_references(t(table), table, col, valid)
                     for table, col, valid in checks])


_C = "nullif(trim({c}, ' ' || chr(9)), '')"
_FK = [
    ("energy_readings", "building_id", "building_snapshots", "building_id", None),
    ("energy_readings", "device_id", "devices", "device_id", None),
    ("traffic_readings", "zone_id", "city_codes", "code", "zone"),
    ("traffic_readings", "device_id", "devices", "device_id", None),
    ("bus_pings", "route_id", "city_codes", "code", "route"),
    ("bus_pings", "zone_id", "city_codes", "code", "zone"),
    ("bin_readings", "zone_id", "city_codes", "code", "zone"),
    ("bin_readings", "building_id", "building_snapshots", "building_id", None),
    ("bin_readings", "truck_id", "city_codes", "code", "truck"),
    ("emergency_calls", "zone_id", "city_codes", "code", "zone"),
    ("emergency_calls", "building_id", "building_snapshots", "building_id", None),
    ("emergency_calls", "event_type_id", "city_codes", "code", "event_type"),
]

FOREIGN_KEY_CHECK_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, v AS orphan_value, count(*) AS rows "
    f"FROM (SELECT {_C.format(c=c)} AS v FROM {t}) "
    f"WHERE v IS NOT NULL AND v NOT IN (SELECT {_C.format(c=rc)} FROM {rt} WHERE "
    + (f"{_C.format(c='code_type')} = '{ct}' AND " if ct else "")
    + f"{_C.format(c=rc)} IS NOT NULL) GROUP BY v"
    for t, c, rt, rc, ct in _FK)


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of every source table, all rows included."""
    return Q.table_row_counts({t: read_table(spark, data_dir, t) for t in SOURCE_TABLES})


TABLE_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS record_count FROM {t}" for t in SOURCE_TABLES)


def topic_message_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor topic: partitions seen and messages by end offsets, plus a total."""
    return Q.topic_message_counts({topic: read_table(spark, data_dir, table)
                                   for topic, table in TOPIC_TABLES.items()})


TOPIC_MESSAGE_COUNTS_SQL = "WITH per AS (\n" + "\nUNION ALL\n".join(
    f"SELECT '{topic}' AS topic, count(*) AS partitions, CAST(coalesce(sum(e), 0) AS BIGINT) "
    f"AS messages FROM (SELECT kafka_partition, max(kafka_offset) + 1 AS e FROM {table} "
    f"GROUP BY kafka_partition)"
    for topic, table in TOPIC_TABLES.items()) + """)
SELECT * FROM per
UNION ALL SELECT 'total', CAST(sum(partitions) AS BIGINT), CAST(sum(messages) AS BIGINT) FROM per
"""


def catalog_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns, types, nullability and row counts of the registered source tables."""
    for t in SOURCE_TABLES:
        read_table(spark, data_dir, t).createOrReplaceTempView(t)
    return Q.catalog_inventory(spark, SOURCE_TABLES)


CATALOG_INVENTORY_SQL = "WITH counts AS (\n" + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS record_count FROM {t}" for t in SOURCE_TABLES
) + """)
SELECT c.table_name, CAST(c.ordinal_position AS INTEGER) AS ordinal, c.column_name,
       CASE c.data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
            WHEN 'BIGINT' THEN 'bigint' WHEN 'DOUBLE' THEN 'double' WHEN 'DATE' THEN 'date'
            WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(c.data_type) END AS data_type,
       c.is_nullable = 'YES' AS nullable, n.record_count
FROM information_schema.columns c JOIN counts n ON n.table_name = c.table_name
ORDER BY c.table_name, ordinal
"""


def meter_hour_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every meter crossed with every hour of the period and its reading count."""
    devices = read_table(spark, data_dir, "devices")
    meters = devices.where(F.col("device_type") != "traffic_sensor").select("device_id")
    readings = read_table(spark, data_dir, "energy_readings")
    ts = parse_local_time("ts")
    return Q.hourly_coverage(meters, readings, READING_FIRST_HOUR, READING_LAST_HOUR, ts=ts)


METER_HOUR_COVERAGE_SQL = """
WITH m AS (SELECT device_id FROM devices WHERE device_type <> 'traffic_sensor'),
h AS (SELECT unnest(generate_series(TIMESTAMP '2026-03-01 00:00:00',
                                    TIMESTAMP '2026-03-28 23:00:00', INTERVAL 1 HOUR))
        AS hour_start),
r AS (SELECT device_id, date_trunc('hour', try_strptime(ts, '%Y-%m-%dT%H:%M:%S')) AS hour_start,
             count(*) AS n
      FROM energy_readings GROUP BY 1, 2)
SELECT m.device_id, h.hour_start, CAST(coalesce(r.n, 0) AS BIGINT) AS readings
FROM m CROSS JOIN h LEFT JOIN r ON r.device_id = m.device_id AND r.hour_start = h.hour_start
"""
