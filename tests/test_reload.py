"""Results follow the tables when they change, are split, or match nothing."""

import os
import shutil

import pytest

from urbanlake.functions.money import parse_datetime
from urbanlake.plans import checks, streams, warehouse
from urbanlake.streaming.windows import event_time

TABLES = ("traffic_readings", "energy_readings", "bus_pings", "bin_readings", "emergency_calls",
          "devices", "city_codes", "building_snapshots")


@pytest.fixture
def city(data_root, tmp_path):
    for name in TABLES:
        shutil.copy(os.path.join(data_root, "sf0.001", f"{name}.parquet"), tmp_path)
    return str(tmp_path)


def replace(df, path):
    rows = df.toArrow()
    os.remove(path)
    df.sparkSession.createDataFrame(rows).write.parquet(path)


def test_facts_and_checks_follow_a_replaced_register(spark, city):
    full = warehouse.fact_traffic_load(spark, city).count()
    orphans = checks.foreign_key_check(spark, city).count()
    devices = spark.read.parquet(f"{city}/devices.parquet")
    replace(devices.where("device_type = 'traffic_sensor'").orderBy("device_id").limit(1), f"{city}/devices.parquet")
    assert 0 < warehouse.fact_traffic_load(spark, city).count() < full
    assert checks.foreign_key_check(spark, city).count() > orphans


def test_fact_without_matches_is_empty(spark, city):
    codes = spark.read.parquet(f"{city}/city_codes.parquet")
    replace(codes.where("code_type <> 'zone'"), f"{city}/city_codes.parquet")
    fact = warehouse.fact_traffic_load(spark, city)
    assert fact.count() == 0 and "zone_sk" in fact.columns


@pytest.mark.parametrize("query", [streams.lake_stream_ingest, streams.live_energy_status,
                                   streams.live_energy_window, streams.live_traffic_window])
def test_streams_read_tables_of_several_files(spark, city, tmp_path, query):
    parts = tmp_path / "parts"
    for name in TABLES:
        spark.read.parquet(f"{city}/{name}.parquet").repartition(3).write.parquet(f"{parts}/{name}.parquet")
    one, several = (sorted(map(str, query(spark, str(d)).collect())) for d in (city, parts))
    assert one == several and len(one) > 0


def test_times_do_not_depend_on_the_session_zone(spark):
    rows = spark.createDataFrame([("2026-03-08 02:30:00", "2026-03-08T02:30:00"), ("2026-13-45 10:00:00", "")], "a string, ts string")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        found = [tuple(map(str, r)) for r in event_time(rows.select(parse_datetime("a").alias("a"), "ts")).select("a", "event_time").collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert found == [("2026-03-08 02:30:00", "2026-03-08 02:30:00"), ("None", "None")]
