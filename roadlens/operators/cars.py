"""Per-vehicle summaries: daily activity, first appearances, the busiest
plates and repeat speeders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.operators.common import unique_passes

SPEED_LIMIT = 120


def _plated(passes: DataFrame, *cols: str) -> DataFrame:
    return unique_passes(passes.where(F.col("car").isNotNull()), "car", *cols)


def car_daily_summary(passes: DataFrame) -> DataFrame:
    """Per car and day: passes, distinct monitors, first and last sighting,
    top speed."""
    p = _plated(passes, "date", "monitor_id", "action_time", "speed")
    return p.groupBy("car", "date").agg(
        F.count(F.lit(1)).alias("passes"), F.countDistinct("monitor_id").alias("monitors"),
        F.min("action_time").alias("first_seen"), F.max("action_time").alias("last_seen"),
        F.max("speed").alias("max_speed"))


def new_cars_by_day(passes: DataFrame) -> DataFrame:
    """Per day, the cars whose first ``date`` in the table it is."""
    first = passes.where(F.col("car").isNotNull()).groupBy("car") \
        .agg(F.min("date").alias("date"))
    return first.groupBy("date").agg(F.count(F.lit(1)).alias("new_cars"))


def top_cars_by_passes(passes: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` plates with most passes, ties to the smaller plate."""
    p = _plated(passes, "monitor_id", "action_time")
    per_car = p.groupBy("car").agg(
        F.count(F.lit(1)).alias("passes"), F.countDistinct("monitor_id").alias("monitors"),
        F.min("action_time").alias("first_seen"), F.max("action_time").alias("last_seen"))
    return per_car.orderBy(F.desc("passes"), F.asc("car")).limit(k)


def repeat_speeders(passes: DataFrame, limit: int = SPEED_LIMIT, min_days: int = 3) -> DataFrame:
    """Cars speeding on at least ``min_days`` distinct dates."""
    p = _plated(passes.where(F.col("speed") > limit), "date", "speed")
    per_car = p.groupBy("car").agg(
        F.countDistinct("date").alias("speeding_days"),
        F.count(F.lit(1)).alias("speeding_passes"), F.max("speed").alias("max_speed"))
    return per_car.where(F.col("speeding_days") >= min_days)
