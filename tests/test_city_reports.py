"""Reports over several departments: against SQL, and on made-up readings."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_matches
from urbanlake.operators import demand
from urbanlake.operators.city_reports import sums_before
from urbanlake.operators.keys import consecutive_keys
from urbanlake.plans import city

CASES = [(city.emergency_traffic_context, city.EMERGENCY_TRAFFIC_CONTEXT_SQL), (city.collection_round, city.COLLECTION_ROUND_SQL),
         (city.city_daily_scorecard, city.CITY_DAILY_SCORECARD_SQL)]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, query, sql, folder):
    assert_matches(query(spark, f"{data_root}/{folder}"), sql, f"{data_root}/{folder}")


def test_sums_cover_both_ends_of_the_range(spark):
    rng, start = random.Random(2), dt.datetime(2026, 3, 1)
    minute = lambda: start + dt.timedelta(minutes=rng.randrange(300))
    readings = [(rng.choice(["Z1", "Z1", "Z2", None]), minute(), rng.choice([None, 1.0, 5.0])) for _ in range(900)]
    points = [(k, rng.choice(["Z1", "Z2", "Z3", None]), minute() if k % 9 else None) for k in range(200)]
    found = sums_before(spark.createDataFrame(points, "id int, zone string, at timestamp_ntz"),
                        spark.createDataFrame(readings, "zone string, event_time timestamp_ntz, v double"), "zone", "at", 30, ["v"])
    expected = {}
    for k, zone, at in points:
        near = [v for z, t, v in readings if zone and at and z == zone and at - dt.timedelta(minutes=30) <= t <= at]
        values = [v for v in near if v is not None]
        expected[k] = (len(near), sum(values), len(values))
    assert {r.id: (r._n, r._sum_v, r._count_v) for r in found.collect()} == expected


def test_stops_are_numbered_alike_in_one_task_and_in_many(spark):
    rows = spark.range(500).select((F.col("id") % 3).alias("zone"), F.xxhash64("id").alias("x"))
    order = [F.col("zone"), F.col("x").desc()]
    one, many = (consecutive_keys(rows, order, "k", single_task_rows=n) for n in (1000, 10))
    assert one.exceptAll(many).count() == 0 and many.count() == 500


def test_forecast_beats_the_mean_and_uses_no_recent_hour(spark, sf001):
    found = city.energy_demand_forecast(spark, sf001).toPandas()
    readings = city.once(spark, sf001, "energy_readings").where("quality_flag = 'GOOD'")
    hours = demand.hourly_demand(readings, city._buildings(spark, sf001), city.FORECAST_START, city.FORECAST_HOURS)
    known = hours.where(F.col("hour_start") < city.FORECAST_FROM).agg(F.avg("kwh")).first()[0]
    error = lambda x: ((found.actual_kwh - x) ** 2).mean() ** 0.5
    assert len(found) == 168 * found.zone_id.nunique() and error(found.forecast_kwh) < 0.95 * error(known)

    late = F.col("hour_start") > "2026-03-25 09:00:00"
    changed = hours.withColumn("kwh", F.when(late, F.col("kwh") + 1000).otherwise(F.col("kwh")))
    before, after = (demand.with_history(h, 2).drop("kwh") for h in (hours, changed))
    differing = before.exceptAll(after).agg(F.min("hour_start")).first()[0]
    assert differing == dt.datetime(2026, 3, 25, 13)  # the first changed hour ends at 11
