"""Column functions on small hand-made rows, including edge and NULL cases."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from urbanlake.functions.bands import band, priority_rank
from urbanlake.functions.money import convert_amount, parse_datetime, parse_integer
from urbanlake.functions.numbers import mean_rounded, percent
from urbanlake.functions.text import clean_strings, clean_text
from urbanlake.functions.time import day_of_week, day_period, hour_in, hour_of, minute_of
from urbanlake.streaming.enrich import enrich_bus, enrich_emergency, enrich_energy, live_status


def test_clean_text(spark):
    df = spark.createDataFrame([(" Z1",), ("\tB2 \t",), ("",), ("  ",), (None,), ("N/A",),
                                ("a b",)], "v string")
    got = [r[0] for r in df.select(clean_text("v")).collect()]
    assert got == ["Z1", "B2", None, None, None, "N/A", "a b"]


def test_clean_strings_is_idempotent(spark):
    df = spark.createDataFrame([(" x ", 1), ("\t", 2)], "s string, n int")
    once = clean_strings(df)
    assert once.collect() == clean_strings(once).collect()
    assert once.schema == df.schema


def test_time_parts(spark):
    df = spark.createDataFrame([("000509", 20260301), ("235959", 20260307), ("1a0000", 20260231),
                                (None, None)], "tk string, dk int")
    rows = df.select(hour_of("tk"), minute_of("tk"), day_of_week("dk")).collect()
    assert [tuple(r) for r in rows] == [(0, 5, 1), (23, 59, 7), (None, 0, None),
                                        (None, None, None)]


def test_hour_flags_and_periods(spark):
    df = spark.range(-1, 24).select(
        F.when(F.col("id") >= 0, F.col("id")).cast("int").alias("h"))
    rows = df.select("h", hour_in("h", (7, 9), (17, 19)).alias("rush"),
                     hour_in("h", (22, 5)).alias("night"),
                     day_period("h", (6, 10, 16, 20)).alias("p")).collect()
    by_hour = {r["h"]: r for r in rows}
    assert [h for h in range(24) if by_hour[h]["rush"]] == [7, 8, 9, 17, 18, 19]
    assert [h for h in range(24) if by_hour[h]["night"]] == [0, 1, 2, 3, 4, 5, 22, 23]
    assert by_hour[None]["rush"] == 0 and by_hour[None]["night"] == 0 and by_hour[None]["p"] == 4
    assert [by_hour[h]["p"] for h in (5, 6, 9, 10, 15, 16, 19, 20)] == [0, 1, 1, 2, 2, 3, 3, 4]


def test_bands_at_thresholds(spark):
    df = spark.createDataFrame([(v,) for v in (209.9, 210.0, 250.0, 250.1, None)], "v double")
    got = [r[0] for r in df.select(band("v", [("<", 210, "LOW"), (">", 250, "HIGH")],
                                        "NORMAL")).collect()]
    assert got == ["LOW", "NORMAL", "NORMAL", "HIGH", "NORMAL"]


def test_priority_rank(spark):
    df = spark.createDataFrame([(v,) for v in ("Critical", "critical", " High", "High",
                                               "Medium", "Low", None)], "p string")
    assert [r[0] for r in df.select(priority_rank("p")).collect()] == [4, 1, 1, 3, 2, 1, 1]


def test_parse_integer_and_datetime(spark):
    df = spark.createDataFrame([(v,) for v in (" 5", "\t7\t", "1.5", "two", "", "+3", "-2",
                                               None, "99999999999999999999")], "v string")
    got = [r[0] for r in df.select(parse_integer("v")).collect()]
    assert got == [5, 7, None, None, None, 3, -2, None, None]
    dates = spark.createDataFrame([("2026-03-05 10:00:00",), ("2026-13-45 10:00:00",),
                                   ("2026-02-29 00:00:00",), ("2026-03-05",)], "v string")
    got = [r[0] for r in dates.select(parse_datetime("v")).collect()]
    assert got == [dt.datetime(2026, 3, 5, 10), None, None, None]


def test_amount_is_exact_half_up(spark):
    df = spark.createDataFrame([(27.15, 1), (0.1, 3), (39.4, 2), (0.456, 7)], "p double, q bigint")
    got = [r[0] for r in df.select(convert_amount("p", "q")).collect()]
    assert got == [Decimal("1289.63"), Decimal("14.25"), Decimal("3743.00"), Decimal("151.62")]


def test_percent_and_rounded_mean(spark):
    df = spark.createDataFrame([(1, 8, 5.21), (0, 0, 9.12)], "a long, b long, x double")
    assert [r[0] for r in df.select(percent("a", "b", 1)).collect()] == [12.5, None]
    assert df.agg(mean_rounded("x", 2)).collect()[0][0] == 7.17


def test_enrichment_bands(spark):
    energy = spark.createDataFrame(
        [("080000", 15.0, 209.0), ("180000", 15.01, 251.0), ("190000", None, None)],
        "time_key string, kwh double, voltage double")
    rows = enrich_energy(energy).select("hour", "is_peak_hour", "is_high_consumption",
                                        "voltage_status").collect()
    assert [tuple(r) for r in rows] == [(8, 1, 0, "LOW"), (18, 1, 1, "HIGH"), (19, 0, 0, "NORMAL")]
    bus = spark.createDataFrame([(81, 14.9), (80, 15.0), (20, None), (None, 3.0)],
                                "occupancy_est int, speed_kmh double").withColumn(
        "time_key", F.lit("070000"))
    rows = enrich_bus(bus).select("occupancy_level", "is_delayed").collect()
    assert [tuple(r) for r in rows] == [("FULL", 1), ("CROWDED", 0), ("EMPTY", 0), ("EMPTY", 1)]
    calls = spark.createDataFrame([(5, "Critical"), (15, "critical"), (30, "High"), (None, None)],
                                  "response_time_minutes int, priority_level string").withColumn(
        "time_key", F.lit("120000"))
    rows = enrich_emergency(calls).select("response_status", "is_critical").collect()
    assert [tuple(r) for r in rows] == [("EXCELLENT", 1), ("GOOD", 0), ("ACCEPTABLE", 0),
                                        ("DELAYED", 0)]


def test_live_energy_bands_use_unrounded_values(spark):
    df = spark.createDataFrame([(0, 1, "B1", "D1", 46.64, 230.04), (0, 2, "B1", "D1", 24.23, 209.96),
                                (0, 3, "B1", "D1", 9.56, 250.04), (0, 4, "B1", "D1", 30.004, None)],
                               "kafka_partition int, kafka_offset long, building_id string, "
                               "device_id string, kwh double, voltage double")
    rows = live_status(df, "energy").select("kwh", "voltage", "kwh_status",
                                            "voltage_band").collect()
    assert [tuple(r) for r in rows] == [(46.64, 230.0, "VERY HIGH", "OK"),
                                        (24.23, 210.0, "HIGH", "LOW"),
                                        (9.56, 250.0, "Normal", "HIGH"),
                                        (30.0, None, "VERY HIGH", "OK")]


def test_trim_fill_and_audit(spark):
    from urbanlake.functions.audit import add_audit_columns
    from urbanlake.functions.text import fill_unknown_member, trim_strings

    df = spark.createDataFrame([(" a\t", None), ("", "T1")], "s string, truck_id string")
    assert [tuple(r) for r in trim_strings(df).collect()] == [("a", None), ("", "T1")]
    filled = fill_unknown_member(df, {"truck_id": "T000"})
    assert [r["truck_id"] for r in filled.collect()] == ["T000", "T1"]
    stamped = add_audit_columns(df, "star", as_of="2026-04-01 00:00:00")
    assert {r["entry_date_key"] for r in stamped.collect()} == {20260401}
    rep = add_audit_columns(df, "replica", "2026-04-01 00:00:00", "dbo", "trucks").collect()[0]
    assert rep["_source_schema"] == "dbo" and rep["_source_table"] == "trucks"


def test_json_decoding_keeps_broken_messages(spark):
    from urbanlake.schemas import flat_schema
    from urbanlake.streaming.sources import decode_json

    # Made-up messages, one of them deliberately broken.
    msgs = spark.createDataFrame([('{"zone_id": "Z1", "vehicle_count": 7}',), ("{not json",),
                                  ('{"zone_id": "Z2", "vehicle_count": "many"}',)], "value string")
    schema = flat_schema("zone_id string, vehicle_count int")
    rows = [tuple(r) for r in msgs.select(*decode_json(msgs["value"], schema)).collect()]
    assert rows[0] == ("Z1", 7) and rows[1] == (None, None) and rows[2][1] is None


def test_lake_fallback(spark, tmp_path):
    from urbanlake.sources.tables import read_lake_or_fallback

    got = read_lake_or_fallback(spark, str(tmp_path / "missing"), lambda: spark.range(3))
    assert got.count() == 3


def test_format_measure_and_age(spark):
    from urbanlake.functions.numbers import age_years, format_measure

    df = spark.createDataFrame([(1234.5, 41.26, dt.date(1985, 4, 1))],
                               "money double, years double, dob date")
    row = df.select(format_measure("money", "money").alias("m"),
                    format_measure("years", "years").alias("y"),
                    age_years("dob", F.lit("2026-04-01").cast("date")).alias("a")).collect()[0]
    assert row["m"] == "$1,234.50" and row["y"] == "41.3 years"
    assert abs(row["a"] - 14975 / 365.25) < 1e-12
