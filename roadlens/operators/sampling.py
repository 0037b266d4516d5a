"""Random samples of vehicles spread over hours in proportion to traffic."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadlens.functions import timecols as TC
from roadlens.operators.common import BROADCAST_ROW_LIMIT, DateLike, in_dates, unique_passes


def hour_car_pairs(passes: DataFrame, start: DateLike, end: DateLike) -> DataFrame:
    """Distinct (date_hour, car): date_hour is 'yyyy-MM-dd_HH' in UTC."""
    p = in_dates(passes, start, end).where(F.col("car").isNotNull())
    return p.select(TC.format_utc(F.col("action_time"), "yyyy-MM-dd_HH").alias("date_hour"),
                    "car").distinct()


def sample_cars_by_hour(passes: DataFrame, start: DateLike, end: DateLike, extract_num: int,
                        seed: int = 0) -> DataFrame:
    """Draw ``floor(extract_num * n / N)`` distinct cars from each hour with n
    of the N (hour, car) pairs.

    Cars are ranked inside each hour by a seeded hash, which orders them
    uniformly at random and gives the same rows for the same seed. The quota
    table has one row per hour, so it is small whatever the traffic.
    """
    pairs = hour_car_pairs(passes, start, end)
    hours = pairs.groupBy("date_hour").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy())
    quotas = hours.select("date_hour",
                          F.floor(F.lit(extract_num) * F.col("n") / total).alias("quota")) \
        .where(F.col("quota") > 0)
    w = Window.partitionBy("date_hour").orderBy(
        F.xxhash64(F.lit(seed), "date_hour", "car"), "car")
    ranked = pairs.join(quotas, "date_hour").withColumn("_rn", F.row_number().over(w))
    # No quota exceeds extract_num; the fixed bound lets Spark cut each hour before the shuffle.
    return (ranked.where((F.col("_rn") <= extract_num) & (F.col("_rn") <= F.col("quota")))
            .select("date_hour", "car"))


def sampled_car_details(passes: DataFrame, start: DateLike, end: DateLike, extract_num: int,
                        seed: int = 0, sample: DataFrame | None = None) -> DataFrame:
    """Every pass in the range by the cars a sample by hour drew.

    The sample holds at most ``extract_num`` rows, so up to BROADCAST_ROW_LIMIT
    of them its plates are broadcast to the scan of the passes.
    """
    if sample is None:
        sample = sample_cars_by_hour(passes, start, end, extract_num, seed)
    cars = sample.select("car").distinct()
    if extract_num <= BROADCAST_ROW_LIMIT:
        cars = F.broadcast(cars)
    p = in_dates(passes, start, end).join(cars, "car", "left_semi")
    return unique_passes(p, *passes.columns).select(*passes.columns)
