"""Windows close once, keep only open ones as state, and give the same figures for any
order of files and after restarts."""

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_matches
from urbanlake.plans import streams
from urbanlake.schemas import SCHEMAS
from urbanlake.streaming.closing import closed_windows, write_closing_windows
from urbanlake.streaming.sources import read_folder_stream
from urbanlake.streaming.windows import event_time

SCHEMA = SCHEMAS["energy_readings"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, folder):
    assert_matches(streams.live_energy_window_bounded(spark, f"{data_root}/{folder}"), streams.LIVE_ENERGY_WINDOW_BOUNDED_SQL, f"{data_root}/{folder}")


def run(spark, source, root, files_per_trigger=1):
    readings = event_time(read_folder_stream(spark, source, SCHEMA, files_per_trigger))
    write_closing_windows(readings, root, "closing").awaitTermination()


def test_each_window_is_appended_once_and_leaves_the_state(spark, tmp_path, sf001):
    table = spark.read.parquet(f"{sf001}/energy_readings.parquet")
    root, source = str(tmp_path / "out"), str(tmp_path / "in")
    days = ["2026-03-02", "2026-03-04", "2026-03-09", "2026-04-30"]
    before = "2026-01-01"
    for day in days:  # one file a trigger, by arrival; the stream restarts for each
        table.where((F.col("kafka_ts") >= before) & (F.col("kafka_ts") < day)).coalesce(1).write.mode("append").parquet(source)
        run(spark, source, root)
        before = day
    closed = spark.read.parquet(f"{root}/closed/batch=*")
    assert closed.count() == closed.select("window_start", "building_id").distinct().count() > 10_000
    assert spark.read.parquet(f"{root}/open/*").count() < 1000
    once = str(tmp_path / "once")
    run(spark, f"{sf001}/energy_readings.parque[t]", once)
    assert closed_windows(spark, root, ended=True).exceptAll(closed_windows(spark, once, ended=True)).count() == 0


def test_files_in_any_order_give_the_same_windows(spark, tmp_path, sf001):
    table = spark.read.parquet(f"{sf001}/energy_readings.parquet")
    table.repartition(4, F.xxhash64("kafka_offset")).write.parquet(str(tmp_path / "in"))
    run(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    found = closed_windows(spark, str(tmp_path / "out"), ended=True)
    assert_matches(found, streams.LIVE_ENERGY_WINDOW_BOUNDED_SQL, sf001)
