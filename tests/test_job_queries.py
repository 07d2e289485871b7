"""End-to-end jobs against their SQL statements, and a rerun that changes nothing."""

import pytest

from tests.oracle import assert_matches
from urbanlake.plans import jobs as J


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_medallion_report(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    assert_matches(J.warehouse_medallion_load(spark, data_dir), J.WAREHOUSE_MEDALLION_LOAD_SQL,
                   data_dir)


def test_medallion_rerun_is_identical(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    first = J.warehouse_medallion_load(spark, data_dir).collect()
    snapshot = spark.table("gold.fact_traffic").collect()
    second = J.warehouse_medallion_load(spark, data_dir).collect()
    assert sorted(first) == sorted(second)
    again = spark.table("gold.fact_traffic").collect()
    assert sorted(map(repr, snapshot)) == sorted(map(repr, again))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_replication(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    assert_matches(J.database_replication(spark, data_dir), J.DATABASE_REPLICATION_SQL, data_dir)
    copied = spark.table("replica.devices")
    assert {"_etl_timestamp", "_source_schema", "_source_table"} <= set(copied.columns)
    assert copied.select("_etl_timestamp").distinct().count() == 1


def test_star_load_keeps_every_reading(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    report = {r["table_name"]: r for r in J.star_load_keep_unmatched(spark, data_dir).collect()}
    assert all(r["status"] == "success" for r in report.values())
    sources = {"fact_traffic": "traffic_readings", "fact_energy_consumption": "energy_readings",
               "fact_bus_gps": "bus_pings", "fact_waste_collection": "bin_readings",
               "fact_emergency_calls": "emergency_calls"}
    for fact, table in sources.items():
        assert report[fact]["record_count"] == spark.read.parquet(
            f"{data_dir}/{table}.parquet").count()


def test_star_load_stops_at_the_first_failed_step(spark, data_root, tmp_path):
    from urbanlake.schemas import SOURCE_TABLES

    folder = tmp_path / "tables"
    for name in SOURCE_TABLES:
        if name != "city_codes":
            spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet").write.parquet(
                str(folder / f"{name}.parquet"))
    report = J.run_star_load(spark, str(folder), str(tmp_path / "star")).collect()
    assert [r["status"] for r in report] == ["success"] * 3 + ["failed: AnalysisException"]
    assert report[-1]["table_name"] == "zones"


def test_star_load_append_doubles_the_facts(spark, data_root, tmp_path):
    data_dir = f"{data_root}/sf0.001"
    J.run_star_load(spark, data_dir, str(tmp_path / "a"))
    once = spark.table("star.fact_traffic").count()
    J.run_star_load(spark, data_dir, str(tmp_path / "a"), mode="append")
    assert spark.table("star.fact_traffic").count() == 2 * once


def test_replication_continues_past_a_failed_table(spark, data_root, tmp_path):
    source = J.FolderSource(spark, f"{data_root}/sf0.001",
                            ["devices", "no_such_table", "Shop-Customers"])
    report = {r["source_table"]: r for r in
              J.replicate_database(spark, source, "replica_test", str(tmp_path)).collect()}
    assert report["devices"]["status"] == "success" and report["devices"]["record_count"] > 0
    assert report["no_such_table"]["status"] == "failed"
    assert report["no_such_table"]["record_count"] == 0
    assert report["Shop-Customers"]["target_table"] == "shop_customers"
    only = J.replicate_database(spark, source, "replica_test", str(tmp_path / "b"),
                                only=["DEVICES"]).collect()
    assert [r["source_table"] for r in only] == ["devices"]
