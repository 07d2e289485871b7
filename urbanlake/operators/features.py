"""Model features of the five sensor domains.

Each function keeps the usable rows of its domain and adds feature and label
columns next to the original ones.  Flags are 1 or 0, and 0 for NULL input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from urbanlake.functions.bands import band, flag, priority_rank
from urbanlake.functions.time import day_of_week, day_period, hour_in, hour_of, minute_of
from urbanlake.streaming.enrich import PEAK_HOURS, RUSH_HOURS

# Quality flags of energy readings fit for training.
GOOD_FLAGS = ("GOOD",)
NOMINAL_VOLTAGE = 230
NIGHT_ENERGY = ((0, 5),)
NIGHT_CITY = ((22, 5),)
EVENING_PEAK = ((18, 22),)
QUARTER_CUTS = (6, 12, 18)
BUS_PERIOD_CUTS = (6, 10, 16, 20)
DELAYED_RESPONSE_MINUTES = 20


def usable_rows(df: DataFrame, domain: str, good_flags: tuple[str, ...] = GOOD_FLAGS) -> DataFrame:
    """Rows fit for analysis: good energy flags, or a non-null target elsewhere."""
    if domain == "energy":
        return df.where(F.col("quality_flag").isin(*good_flags))
    target = {"traffic": "vehicle_count", "bus_gps": "occupancy_est",
              "waste": "fill_level_percent", "emergency": "response_time_minutes"}[domain]
    return df.where(F.col(target).isNotNull())


def _weekend(dow: Column) -> Column:
    return flag(dow.isin(1, 7))


def power_factor(kwh: Column, voltage: Column, current: Column) -> Column:
    load = voltage * current
    return F.when(load > 0, kwh * 1000 / load).otherwise(F.lit(1.0))


def energy_features(df: DataFrame, good_flags: tuple[str, ...] = GOOD_FLAGS) -> DataFrame:
    hour = hour_of("time_key")
    dow = day_of_week("date_key")
    return usable_rows(df, "energy", good_flags).withColumns({
        "hour": hour,
        "minute": minute_of("time_key"),
        "day_of_week": dow,
        "is_peak_hour": hour_in(hour, *PEAK_HOURS),
        "is_evening_peak": hour_in(hour, *EVENING_PEAK),
        "is_night": hour_in(hour, *NIGHT_ENERGY),
        "is_weekend": _weekend(dow),
        "voltage_normalized": F.col("voltage") / F.lit(NOMINAL_VOLTAGE),
        "power_factor": power_factor(F.col("kwh"), F.col("voltage"), F.col("current")),
    })


def traffic_features(df: DataFrame) -> DataFrame:
    hour = hour_of("time_key")
    dow = day_of_week("date_key")
    return usable_rows(df, "traffic").withColumns({
        "hour": hour,
        "minute": minute_of("time_key"),
        "day_of_week": dow,
        "is_rush_hour": hour_in(hour, *RUSH_HOURS),
        "is_weekend": _weekend(dow),
        "is_night": hour_in(hour, *NIGHT_CITY),
        "time_of_day": day_period(hour, QUARTER_CUTS),
        "congestion_label": band("vehicle_count", [(">", 100, 2), (">", 60, 1)], 0),
    })


def bus_features(df: DataFrame) -> DataFrame:
    hour = hour_of("time_key")
    dow = day_of_week("date_key")
    return usable_rows(df, "bus_gps").withColumns({
        "hour": hour,
        "minute": minute_of("time_key"),
        "day_of_week": dow,
        "is_rush_hour": hour_in(hour, *RUSH_HOURS),
        "is_weekend": _weekend(dow),
        "time_period": day_period(hour, BUS_PERIOD_CUTS),
        "is_delayed": flag(F.col("speed_kmh") < 15),
        "occupancy_level": band("occupancy_est", [(">", 80, 2), (">", 50, 1)], 0),
    })


def waste_features(df: DataFrame) -> DataFrame:
    hour = hour_of("time_key")
    dow = day_of_week("date_key")
    fill = F.col("fill_level_percent")
    return usable_rows(df, "waste").withColumns({
        "hour": hour,
        "day_of_week": dow,
        "is_weekend": _weekend(dow),
        "time_period": day_period(hour, QUARTER_CUTS),
        "needs_collection": flag(fill > 80),
        "is_critical": flag(fill > 90),
        "fill_category": band(fill, [(">", 90, 3), (">", 70, 2), (">", 40, 1)], 0),
    })


def emergency_features(df: DataFrame) -> DataFrame:
    hour = hour_of("time_key")
    dow = day_of_week("date_key")
    response = F.col("response_time_minutes")
    return usable_rows(df, "emergency").withColumns({
        "hour": hour,
        "day_of_week": dow,
        "is_weekend": _weekend(dow),
        "is_night": hour_in(hour, *NIGHT_CITY),
        "time_period": day_period(hour, QUARTER_CUTS),
        "priority_numeric": priority_rank("priority_level"),
        "is_delayed": flag(response > DELAYED_RESPONSE_MINUTES),
        "response_category": band(response, [("<=", 5, 0), ("<=", 15, 1), ("<=", 30, 2)], 3),
    })


FEATURE_BUILDERS = {
    "energy": energy_features,
    "traffic": traffic_features,
    "bus_gps": bus_features,
    "waste": waste_features,
    "emergency": emergency_features,
}
