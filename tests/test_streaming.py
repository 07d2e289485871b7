"""Streams equal their batch results, windows put boundary rows right, and a
restarted stream neither loses nor repeats rows."""

import datetime as dt
import tempfile
import time


from urbanlake.schemas import SCHEMAS
from urbanlake.streaming import windows as WN
from urbanlake.streaming.enrich import enrich_traffic
from urbanlake.streaming.ingest import add_ingestion_columns, write_lake_stream
from urbanlake.streaming.sources import read_folder_stream, read_table_stream


def test_stream_enrichment_equals_batch(spark, sf001):
    stream = enrich_traffic(read_table_stream(spark, sf001, "traffic_readings"))
    out = tempfile.mkdtemp(prefix="enrich-")
    q = (stream.writeStream.format("parquet").option("path", f"{out}/data")
         .option("checkpointLocation", f"{out}/ckpt").trigger(availableNow=True).start())
    q.awaitTermination()
    batch = enrich_traffic(spark.read.parquet(f"{sf001}/traffic_readings.parquet"))
    streamed = spark.read.parquet(f"{out}/data").select(*batch.columns)
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_restart_neither_loses_nor_repeats(spark, sf001):
    src = tempfile.mkdtemp(prefix="topic-")
    table = spark.read.parquet(f"{sf001}/bin_readings.parquet")
    table.repartition(6).write.mode("overwrite").parquet(f"{src}/in")
    out = tempfile.mkdtemp(prefix="lake-")
    schema = SCHEMAS["bin_readings"]

    def run():
        stream = add_ingestion_columns(read_folder_stream(spark, f"{src}/in", schema, 1))
        return write_lake_stream(stream, f"{out}/data", f"{out}/ckpt")

    first = write_lake_stream(
        add_ingestion_columns(read_folder_stream(spark, f"{src}/in", schema, 1)),
        f"{out}/data", f"{out}/ckpt", available_now=False, interval="2 seconds")
    deadline = time.time() + 120
    while not any(p["numInputRows"] for p in first.recentProgress) and time.time() < deadline:
        time.sleep(0.2)
    first.stop()
    partial = spark.read.parquet(f"{out}/data").count()
    assert 0 < partial < table.count()
    run().awaitTermination()
    run().awaitTermination()
    landed = spark.read.parquet(f"{out}/data").drop("processing_time", "ingestion_date")
    assert landed.count() == table.count()
    assert landed.select(*table.columns).exceptAll(table).count() == 0


def test_window_boundaries_and_late_rows(spark):
    # Made-up readings: one exactly on a window boundary, one arriving late.
    rows = [("B1", "2026-03-01T00:00:29", 1.0, 230.0), ("B1", "2026-03-01T00:00:30", 2.0, 231.0),
            ("B1", "2026-03-01T00:00:59", 4.0, None), ("B2", None, 9.0, 230.0),
            ("B1", "2026-03-01T00:00:01", 3.0, 229.0)]
    df = WN.event_time(spark.createDataFrame(rows, "building_id string, ts string, kwh double, "
                                                   "voltage double"))
    got = {(r["window_start"], r["building_id"]): r for r in
           WN.present_energy_window(WN.energy_window(df)).collect()}
    w0, w30 = dt.datetime(2026, 3, 1, 0, 0, 0), dt.datetime(2026, 3, 1, 0, 0, 30)
    assert set(got) == {(w0, "B1"), (w30, "B1")}
    assert got[(w0, "B1")]["readings"] == 2 and got[(w0, "B1")]["avg_kwh"] == 2.0
    assert got[(w30, "B1")]["readings"] == 2 and got[(w30, "B1")]["avg_voltage"] == 231.0
    assert got[(w30, "B1")]["window_end"] == dt.datetime(2026, 3, 1, 0, 1, 0)


def test_window_updates_equal_complete_result(spark, sf001):
    src = tempfile.mkdtemp(prefix="topic-")
    table = spark.read.parquet(f"{sf001}/traffic_readings.parquet")
    table.repartition(5).write.mode("overwrite").parquet(f"{src}/in")
    out = tempfile.mkdtemp(prefix="windows-")
    stream = WN.event_time(read_folder_stream(spark, f"{src}/in", SCHEMAS["traffic_readings"], 1))
    q = WN.write_window_updates(WN.traffic_window(stream), f"{out}/view", f"{out}/ckpt", "tw")
    q.awaitTermination()
    batches = spark.read.parquet(f"{out}/view").select("_batch").distinct().count()
    assert batches > 1
    streamed = WN.present_traffic_window(WN.latest_windows(spark, f"{out}/view", ["zone_id"]))
    batch = WN.present_traffic_window(WN.traffic_window(WN.event_time(table)))
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_one_topic_failing_does_not_stop_the_others(spark, sf001):
    from urbanlake.streaming.ingest import ingest_topics

    def broken():
        raise RuntimeError("made-up failure to start")

    out = tempfile.mkdtemp(prefix="lake-")
    queries = ingest_topics({"traffic": lambda: read_table_stream(spark, sf001, "traffic_readings"),
                             "waste": broken}, out)
    assert set(queries) == {"traffic"}
    for q in queries.values():
        q.awaitTermination()
    landed = spark.read.parquet(f"{out}/traffic")
    assert landed.count() == spark.read.parquet(f"{sf001}/traffic_readings.parquet").count()
    assert {"congestion_level", "is_rush_hour", "processing_time", "ingestion_date"} <= set(
        landed.columns)
