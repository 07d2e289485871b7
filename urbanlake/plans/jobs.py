"""End-to-end jobs: the layered warehouse load, the direct star load that keeps
unmatched readings, and replication of a source database into the catalog.

Each job returns a small report DataFrame, one row per table written.
"""

from __future__ import annotations

import datetime as dt
import logging
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanlake.functions.text import clean_strings
from urbanlake.operators import dimensions as D
from urbanlake.operators import facts as FA
from urbanlake.operators import scd2
from urbanlake.operators.sensor_reports import HEAD, deduplicate_messages
from urbanlake.schemas import READING_TABLES, SCHEMAS, SOURCE_TABLES
from urbanlake.session import scratch_path
from urbanlake.sources.jdbc import DEFAULT_TABLE_LISTING, read_jdbc
from urbanlake.sources.sinks import append_table, normalise_table_name, overwrite_table
from urbanlake.sources.tables import read_table
from urbanlake.plans.warehouse import LOAD_AS_OF, LOAD_DATE_KEY

log = logging.getLogger(__name__)

# Bronze names of the five reading tables.
BRONZE_READINGS = {
    "energy_readings": "energy_consumption",
    "traffic_readings": "traffic",
    "bus_pings": "bus_gps",
    "bin_readings": "waste_collection",
    "emergency_calls": "emergency_calls",
}
# Bronze code tables split from city_codes by code_type.
BRONZE_CODES = {"zones": "zone", "bus_routes": "route", "trucks": "truck",
                "event_types": "event_type"}
FACT_SOURCES = {"energy": "energy_consumption", "traffic": "traffic", "bus_gps": "bus_gps",
                "waste": "waste_collection", "emergency": "emergency_calls"}

REPORT_SCHEMA = "layer string, table_name string, record_count bigint, seconds double"


# Independent tables of one layer are written as concurrent Spark jobs.
PARALLEL_WRITES = 8


@dataclass
class LoadReport:
    rows: list[tuple[str, str, int, float]]

    def frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.rows, REPORT_SCHEMA)


def _write_one(df: DataFrame, layer: str, table: str, root: str,
               partition_by: list[str] | None) -> tuple[str, str, int, float]:
    start = time.monotonic()
    overwrite_table(df, f"{layer}.{table}", path=f"{root}/{layer}/{table}",
                    partition_by=partition_by)
    count = df.sparkSession.table(f"{layer}.{table}").count()
    elapsed = round(time.monotonic() - start, 3)
    log.info("%s.%s: %d rows in %.3f s", layer, table, count, elapsed)
    return layer, table, count, elapsed


def _write_layer(spark: SparkSession, layer: str, tables: dict[str, DataFrame], root: str,
                 report: LoadReport, partition_by: list[str] | None = None) -> None:
    """Overwrite every table of a layer, submitting the writes concurrently."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer}")
    with ThreadPoolExecutor(max_workers=PARALLEL_WRITES) as pool:
        futures = [pool.submit(_write_one, df, layer, name, root, partition_by)
                   for name, df in tables.items()]
        report.rows.extend(f.result() for f in futures)


def run_medallion(spark: SparkSession, data_dir: str, root: str,
                  as_of: str = LOAD_AS_OF) -> DataFrame:
    """Sources → bronze (copies) → silver (cleaned, stamped) → gold (star schema).

    Returns the load report: layer, table name, rows written and seconds taken.
    """
    report = LoadReport([])
    bronze: dict[str, DataFrame] = {}
    for source, name in BRONZE_READINGS.items():
        bronze[name] = read_table(spark, data_dir, source)
    bronze["buildings"] = read_table(spark, data_dir, "building_snapshots")
    bronze["devices"] = read_table(spark, data_dir, "devices")
    codes = read_table(spark, data_dir, "city_codes")
    for name, code_type in BRONZE_CODES.items():
        bronze[name] = codes.where(F.col("code_type") == code_type)
    _write_layer(spark, "bronze", bronze, root, report)

    stamp = F.lit(as_of).cast("timestamp_ntz")
    cleaned = {name: clean_strings(spark.table(f"bronze.{name}")).withColumn(
        "dwh_create_date", stamp) for name in bronze}
    _write_layer(spark, "silver", cleaned, root, report)
    silver = {name: spark.table(f"silver.{name}") for name in bronze}

    dims: dict[str, DataFrame] = {
        "calendar": D.calendar_from_readings([silver[n] for n in BRONZE_READINGS.values()]),
        "devices": D.load_insert_only_dim(
            None, D.dimension_source(D.DEVICE_DIMENSION, devices=silver["devices"]),
            D.DEVICE_DIMENSION),
        "buildings": scd2.scd2_history(silver["buildings"].drop("dwh_create_date")),
    }
    codes_silver = None
    for name, code_type in BRONZE_CODES.items():
        part = silver[name].drop("dwh_create_date")
        codes_silver = part if codes_silver is None else codes_silver.unionByName(part)
    for name, spec in D.CODE_DIMENSIONS.items():
        dims[name] = D.load_insert_only_dim(
            None, D.dimension_source(spec, city_codes=codes_silver), spec)
    gold_names = {"calendar": "dim_calendar", "buildings": "dim_buildings",
                  **{n: D.DIMENSIONS[n].table for n in D.DIMENSIONS}}
    _write_layer(spark, "gold", {table: dims[name] for name, table in gold_names.items()},
                 root, report)
    stored = {name: spark.table(f"gold.{table}") for name, table in gold_names.items()}

    facts = {}
    for fact_name, source in FACT_SOURCES.items():
        spec = FA.FACTS[fact_name]
        facts[spec.table] = FA.build_fact(silver[source], stored, spec).select(*spec.columns)
    _write_layer(spark, "gold", facts, root, report, ["date_sk"])
    return report.frame(spark)


def warehouse_medallion_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Layered load of the city warehouse; one report row per table written."""
    report = run_medallion(spark, data_dir, scratch_path(spark, "warehouse"))
    return report.select("layer", "table_name", "record_count")


def silver_deduplicated_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver traffic, bus, bin and emergency tables without redelivered copies.

    Each message's earliest delivery stays; the result names it and counts the
    deliveries it stands for.
    """
    stamp = F.lit(LOAD_AS_OF).cast("timestamp_ntz")
    names = {source: f"{name}_deduplicated" for source, name in BRONZE_READINGS.items()
             if source != "energy_readings"}
    tables = {name: clean_strings(deduplicate_messages(read_table(spark, data_dir, source), "copies"))
              .withColumn("dwh_create_date", stamp) for source, name in names.items()}
    _write_layer(spark, "silver", tables, scratch_path(spark, "deduplicated"), LoadReport([]))
    return reduce(DataFrame.unionByName, (
        spark.table(f"silver.{name}").select(F.lit(source).alias("table_name"), *HEAD, "copies")
        for source, name in names.items()))


def _deliveries_sql(table: str) -> str:
    fields = [c for c in SCHEMAS[table].names if c not in HEAD]
    undecoded = " AND ".join(f"{c} IS NULL" for c in fields)
    head = ", ".join(HEAD)
    return f"""
SELECT '{table}' AS table_name, {head}, copies FROM (
  SELECT {head}, count(*) OVER (PARTITION BY {', '.join(fields)}) AS copies,
         row_number() OVER (PARTITION BY {', '.join(fields)}
                            ORDER BY kafka_ts, kafka_partition, kafka_offset) AS place
  FROM {table} WHERE NOT ({undecoded})) WHERE place = 1
UNION ALL SELECT '{table}', {head}, 1 FROM {table} WHERE {undecoded}"""


SILVER_DEDUPLICATED_READINGS_SQL = "\nUNION ALL\n".join(
    _deliveries_sql(t) for t in BRONZE_READINGS if t != "energy_readings")


def run_star_load(spark: SparkSession, data_dir: str, root: str,
                  entry_date_key: int = LOAD_DATE_KEY, mode: str = "overwrite") -> DataFrame:
    """Operational tables straight into the star: seven dimensions, then five facts
    with left lookups that keep unmatched readings.  Stops at the first failed step.

    ``mode='append'`` appends facts instead of replacing them.
    """
    rows: list[tuple[str, str, int, str]] = []
    steps = []
    dims: dict[str, DataFrame] = {}

    def reading(table: str) -> DataFrame:
        return clean_strings(read_table(spark, data_dir, table))

    def dim_step(name: str, build) -> None:
        dims[name] = build()
        table = "dim_calendar" if name == "calendar" else (
            "dim_buildings" if name == "buildings" else D.DIMENSIONS[name].table)
        overwrite_table(dims[name], f"star.{table}", path=f"{root}/{table}")
        dims[name] = spark.table(f"star.{table}")
        rows.append(("dimension", table, dims[name].count(), "success"))

    steps.append(("calendar", lambda: dim_step(
        "calendar", lambda: D.calendar_from_readings([reading(t) for t in READING_TABLES]))))
    steps.append(("buildings", lambda: dim_step(
        "buildings", lambda: scd2.scd2_history(
            read_table(spark, data_dir, "building_snapshots"),
            tracked=scd2.OWNERSHIP_TRACKED, stamp_entry_date=True))))
    steps.append(("devices", lambda: dim_step("devices", lambda: D.load_insert_only_dim(
        None, D.dimension_source(D.DEVICE_DIMENSION,
                                 devices=read_table(spark, data_dir, "devices")),
        D.DEVICE_DIMENSION))))
    for name, spec in D.CODE_DIMENSIONS.items():
        steps.append((name, lambda n=name, s=spec: dim_step(n, lambda: D.load_insert_only_dim(
            None, D.dimension_source(s, city_codes=read_table(spark, data_dir, "city_codes")),
            s))))

    def fact_step(fact_name: str) -> None:
        spec = FA.FACTS[fact_name]
        fact = FA.build_fact_keep_unmatched(reading(spec.source), dims, spec, entry_date_key)
        full = f"star.{spec.table}"
        if mode == "append" and spark.catalog.tableExists(full):
            append_table(fact, full)
        else:
            overwrite_table(fact, full, path=f"{root}/{spec.table}")
        rows.append(("fact", spec.table, spark.table(full).count(), "success"))

    for fact_name in FA.FACTS:
        steps.append((fact_name, lambda f=fact_name: fact_step(f)))
    for name, step in steps:
        try:
            step()
        except Exception as exc:
            log.exception("star load stopped at %s", name)
            rows.append(("failed", name, 0, f"failed: {type(exc).__name__}"))
            break
    return spark.createDataFrame(
        rows, "kind string, table_name string, record_count bigint, status string")


def star_load_keep_unmatched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Direct star load keeping unmatched readings; one status row per step."""
    return run_star_load(spark, data_dir, scratch_path(spark, "star"))


class TableSource(Protocol):
    """A database whose tables can be listed and read."""

    def list_tables(self) -> list[tuple[str, str]]: ...

    def read(self, schema: str, table: str) -> DataFrame: ...


@dataclass
class FolderSource:
    """Tables kept as ``<name>.parquet`` in one folder, seen as one schema."""
    spark: SparkSession
    folder: str
    tables: list[str]
    schema: str = "dbo"

    def list_tables(self) -> list[tuple[str, str]]:
        return [(self.schema, t) for t in self.tables]

    def read(self, schema: str, table: str) -> DataFrame:
        return read_table(self.spark, self.folder, table)


@dataclass
class JdbcSource:
    """A JDBC database; the listing query returns ``table_schema, table_name``."""
    spark: SparkSession
    url: str
    properties: dict[str, str]
    listing: str = DEFAULT_TABLE_LISTING

    def list_tables(self) -> list[tuple[str, str]]:
        rows = read_jdbc(self.spark, self.url, self.listing, self.properties).collect()
        return [(r["table_schema"], r["table_name"]) for r in rows]

    def read(self, schema: str, table: str) -> DataFrame:
        return read_jdbc(self.spark, self.url, f"{schema}.{table}", self.properties)


def discover_tables(source: TableSource, only: list[str] | None = None) -> list[tuple[str, str]]:
    """Source tables, optionally only those named (ignoring case)."""
    wanted = {n.lower() for n in only} if only else None
    return [(s, t) for s, t in source.list_tables() if wanted is None or t.lower() in wanted]


def target_name(schema: str, table: str, default_schema: str = "dbo") -> str:
    base = table if schema == default_schema else f"{schema}_{table}"
    return normalise_table_name(base)


def replicate_database(spark: SparkSession, source: TableSource, database: str, root: str,
                       only: list[str] | None = None) -> DataFrame:
    """Copy every source table (optionally only the named ones, ignoring case) into
    ``database`` with lineage columns; a failed table is reported and skipped."""
    run_at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")

    def copy(schema: str, table: str) -> tuple[str, str, int, str]:
        target = target_name(schema, table)
        try:
            df = source.read(schema, table).withColumns({
                "_etl_timestamp": F.lit(run_at).cast("timestamp_ntz"),
                "_source_schema": F.lit(schema),
                "_source_table": F.lit(table)})
            overwrite_table(df, f"{database}.{target}", path=f"{root}/{target}")
            return table, target, spark.table(f"{database}.{target}").count(), "success"
        except Exception:
            log.exception("replication of %s.%s failed", schema, table)
            return table, target, 0, "failed"

    chosen = discover_tables(source, only)
    with ThreadPoolExecutor(max_workers=PARALLEL_WRITES) as pool:
        rows = list(pool.map(lambda st: copy(*st), chosen))
    failures = sum(1 for r in rows if r[3] == "failed")
    log.info("replicated %d tables, %d failed", len(rows) - failures, failures)
    return spark.createDataFrame(
        rows, "source_table string, target_table string, record_count bigint, status string")


def database_replication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replicate the twelve source tables into the catalog with lineage columns."""
    source = FolderSource(spark, data_dir, SOURCE_TABLES)
    return replicate_database(spark, source, "replica", scratch_path(spark, "replica"))


DATABASE_REPLICATION_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS source_table, '{t}' AS target_table, count(*) AS record_count, "
    f"'success' AS status FROM {t}" for t in SOURCE_TABLES)


def _medallion_sql() -> str:
    from urbanlake.plans import warehouse as W

    parts = []
    sources = {**{name: src for src, name in BRONZE_READINGS.items()},
               "buildings": "building_snapshots", "devices": "devices"}
    for layer in ("bronze", "silver"):
        for name, src in sources.items():
            parts.append(f"SELECT '{layer}' AS layer, '{name}' AS table_name, "
                         f"count(*) AS record_count FROM {src}")
        for name, code_type in BRONZE_CODES.items():
            parts.append(f"SELECT '{layer}', '{name}', count(*) FROM city_codes "
                         f"WHERE code_type = '{code_type}'")
    dates = " UNION ALL ".join(
        f"SELECT try_strptime(CAST(date_key AS VARCHAR), '%Y%m%d') AS d FROM {t}"
        for t in BRONZE_READINGS)
    parts.append(f"SELECT 'gold', 'dim_calendar', CAST(date_diff('day', min(d), max(d)) + 1 "
                 f"AS BIGINT) FROM ({dates})")
    for name in D.DIMENSIONS:
        parts.append(f"SELECT 'gold', '{D.DIMENSIONS[name].table}', count(*) FROM "
                     f"({W.DIMENSION_KEYS_SQL}) WHERE dimension = '{name}'")
    parts.append(f"SELECT 'gold', 'dim_buildings', count(*) FROM ({W.BUILDINGS_SCD2_HISTORY_SQL})")
    fact_sql = {"energy": W.FACT_ENERGY_LOAD_SQL, "traffic": W.FACT_TRAFFIC_LOAD_SQL,
                "bus_gps": W.FACT_BUS_GPS_LOAD_SQL, "waste": W.FACT_WASTE_LOAD_SQL,
                "emergency": W.FACT_EMERGENCY_CALLS_LOAD_SQL}
    for name, sql in fact_sql.items():
        parts.append(f"SELECT 'gold', '{FA.FACTS[name].table}', count(*) FROM ({sql})")
    return "\nUNION ALL\n".join(parts)


WAREHOUSE_MEDALLION_LOAD_SQL = _medallion_sql()
