"""Hourly energy demand per zone and a forecast of it some hours ahead."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from urbanlake.functions.time import parse_local_time

WEEK_HOURS = 168
FEATURES = ["recent", "usual", "same_hour", "yesterday", "last_week", "hour", "weekday"]


def hourly_demand(readings: DataFrame, buildings: DataFrame, start: str, hours: int) -> DataFrame:
    """``(zone_id, hour_start, kwh)`` for each zone with a reading and every hour of the
    period; hours without readings have none.  ``buildings`` gives a building's zone."""
    begin = F.lit(start).cast("timestamp_ntz")
    hour = F.date_trunc("hour", parse_local_time("ts")).cast("timestamp_ntz")
    used = readings.withColumn("hour_start", hour).where("kwh is not null and hour_start is not null").join(
        buildings.where("is_current and zone_id is not null").select("building_id", "zone_id"), "building_id")
    used = used.where((F.col("hour_start") >= begin) & (F.col("hour_start") < begin + F.make_dt_interval(hours=F.lit(hours))))
    demand = used.groupBy("zone_id", "hour_start").agg(F.sum("kwh").alias("kwh"))
    every = F.transform(F.sequence(F.lit(0), F.lit(hours - 1)), lambda h: begin + F.make_dt_interval(hours=h))
    grid = demand.select("zone_id").distinct().select("zone_id", F.explode(every).alias("hour_start"))
    return grid.join(demand, ["zone_id", "hour_start"], "left").fillna(0.0, ["kwh"])


def with_history(demand: DataFrame, hours_ahead: int) -> DataFrame:
    """Features from the calendar and from hours that ended ``hours_ahead`` hours before a
    row's own hour or earlier.  Where there is no such hour yet, they are 0."""
    last = hours_ahead + 1
    per_zone = Window.partitionBy("zone_id").orderBy("hour_start")
    past = lambda first: F.avg("kwh").over(per_zone.rowsBetween(-first, -last))
    days = [24 * d for d in range(1, 8) if 24 * d >= last]
    lags = [F.lag("kwh", h).over(per_zone) for h in days]
    known = F.filter(F.array(*lags), lambda x: x.isNotNull())
    same_hour = F.try_divide(F.aggregate(known, F.lit(0.0), lambda a, x: a + x), F.size(known))
    usual = past(WEEK_HOURS + last)
    columns = {"recent": past(last + 5), "usual": usual, "same_hour": F.coalesce(same_hour, usual),
               "yesterday": F.coalesce(lags[0], usual), "last_week": F.coalesce(lags[-1], usual),
               "hour": F.hour("hour_start"), "weekday": F.dayofweek("hour_start")}
    return demand.withColumns({name: F.coalesce(c.cast("double"), F.lit(0.0)) for name, c in columns.items()})


def fit_forecast(rows: DataFrame, path: str) -> PipelineModel:
    """Fit a forest on rows with history and save it, replacing an earlier model."""
    forest = RandomForestRegressor(featuresCol="features", labelCol="kwh", numTrees=60, maxDepth=7, minInstancesPerNode=10, seed=42)
    model = Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), forest]).fit(rows)
    model.write().overwrite().save(path)
    return model
