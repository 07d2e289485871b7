"""Plan shape and partition independence of the main jobs."""

import contextlib
import io

import pytest

from urbanlake.plans import checks, people, retail, sensor_reports, warehouse

PLANS = [
    sensor_reports.traffic_by_zone, sensor_reports.emergency_by_type,
    sensor_reports.topic_delivery_quality, warehouse.traffic_by_zone_name,
    warehouse.energy_by_building_type, retail.top_products, retail.sales_by_branch,
    retail.orders_page, people.people_page, checks.foreign_key_check,
    checks.meter_hour_coverage,
]


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("query", PLANS, ids=[q.__name__ for q in PLANS])
def test_no_python_udf_and_no_cartesian_product(spark, data_root, query):
    plan = _plan(query(spark, f"{data_root}/sf0.001"))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "CartesianProduct" not in plan


def test_scans_read_only_needed_columns(spark, data_root):
    df = sensor_reports.energy_stats(spark, f"{data_root}/sf0.001")
    plan = _plan(df)
    assert "ReadSchema: struct<kwh:double,quality_flag:string>" in plan
    assert "EqualTo(quality_flag,GOOD)" in plan
    assert "PushedFilters" in plan


@pytest.mark.parametrize("query", [warehouse.dimension_keys, retail.orders_full_load,
                                   warehouse.buildings_scd2_history,
                                   retail.transaction_validation])
def test_results_do_not_depend_on_partitioning(spark, data_root, query):
    data_dir = f"{data_root}/sf0.01"
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = sorted(map(repr, query(spark, data_dir).collect()))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        b = sorted(map(repr, query(spark, data_dir).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b
