"""Where vehicles stay, which monitors see most of them, and where and when one can be met.

All questions follow each car's passes in order; ``sequence_positions`` gives a
pass the one before it without a window over a whole plate.
"""

from __future__ import annotations

import datetime as dt
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.functions import timecols as TC
from roadlens.operators.common import unique_passes
from roadlens.operators.tracks import sequence_positions, track_passes
from roadlens.operators.trips import MAX_GAP
from roadlens.session import StepFolder

MIN_REST = 4 * 3600
MICROS = 1_000_000


def _steps(passes: DataFrame) -> DataFrame:
    """Each pass with the car's previous monitor and the microseconds since then (null for its first pass)."""
    seq = sequence_positions(track_passes(passes), carry=("monitor_id", "action_time"))
    return seq.withColumn("gap", F.unix_micros("action_time") - F.unix_micros("prev_action_time"))


def car_resting_places(passes: DataFrame, min_rest: int = MIN_REST) -> DataFrame:
    """Per car that rests: the monitor it most often passes last before a rest.

    A rest is a time of at least ``min_rest`` seconds between two passes. Of two
    equally frequent places the one with more time rested counts, then the smaller id.
    """
    places = _steps(passes).where(F.col("gap") >= min_rest * MICROS) \
        .groupBy("car", F.col("prev_monitor_id").alias("monitor_id")) \
        .agg(F.count(F.lit(1)).alias("rests"), F.sum("gap").alias("rested"))
    best = F.min(F.struct((-F.col("rests")).alias("n"), (-F.col("rested")).alias("t"), "monitor_id"))
    return places.groupBy("car").agg(best.alias("best"), F.sum("rests").alias("rests")).select(
        "car", F.col("best.monitor_id").alias("monitor_id"), (-F.col("best.n")).alias("rests_there"), "rests")


def monitor_coverage(passes: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` monitors that together see most cars, chosen one by one.

    Each step takes the monitor that adds most cars to those already covered, of
    equal ones the smaller id, and it ends once none adds a car. The table is
    first folded into one row per car with its distinct monitors, so a step is
    one scan with a small count per monitor, without a join.
    """
    spark = passes.sparkSession
    cars = StepFolder(spark, "monitor_coverage").store(
        passes.where("car is not null").groupBy("car").agg(F.collect_set("monitor_id").alias("monitors")), "cars")
    total = cars.count()
    chosen, rows, covered = [], [], 0
    while len(chosen) < n:
        open_cars = cars.where(~F.arrays_overlap("monitors", F.array(*map(F.lit, chosen)))) if chosen else cars
        best = open_cars.select(F.explode("monitors").alias("monitor_id")).groupBy("monitor_id") \
            .agg(F.count(F.lit(1)).alias("cars")).orderBy(F.desc("cars"), "monitor_id").first()
        if best is None:
            break
        chosen.append(best.monitor_id)
        covered += best.cars
        rows.append((len(chosen), best.monitor_id, best.cars, covered, covered / total))
    return spark.createDataFrame(
        rows, "step int, monitor_id string, new_cars long, covered_cars long, covered_share double")


def reach_times(passes: DataFrame, start: str = "0007", min_uses: int = 5, max_gap: int = MAX_GAP) -> DataFrame:
    """The shortest usual time from ``start`` to every monitor that can be reached, and a way there.

    Cars link two monitors if they pass one straight after the other, within a trip,
    at least ``min_uses`` times; the link takes as long as the median of them. Ways
    grow by one link a round, from all monitors that the last round reached sooner,
    until none is. A round handles at most one row per link.
    """
    spark = passes.sparkSession
    steps = StepFolder(spark, "reach_times")
    links = steps.store(
        _steps(passes).where((F.col("gap") <= max_gap * MICROS) & (F.col("monitor_id") != F.col("prev_monitor_id")))
        .groupBy(F.col("prev_monitor_id").alias("from"), F.col("monitor_id").alias("to"))
        .agg(F.count(F.lit(1)).alias("uses"), (F.percentile("gap", 0.5) / MICROS).alias("takes"))
        .where(F.col("uses") >= min_uses).select("from", "to", "takes"), "links")
    best = spark.createDataFrame([(start, 0.0, True, [start])],
                                 "monitor_id string, seconds double, sooner boolean, way array<string>")
    for number in count(1):
        onward = best.where("sooner").join(links, F.col("monitor_id") == F.col("from")).select(
            F.col("to").alias("monitor_id"), (F.col("seconds") + F.col("takes")).alias("seconds"),
            F.lit(True).alias("sooner"), F.array_append("way", F.col("to")).alias("way"))
        # A known way sorts before a new one of the same length, so only shorter ones replace it.
        best = steps.store(
            best.withColumn("sooner", F.lit(False)).union(onward).groupBy("monitor_id")
            .agg(F.min(F.struct("seconds", "sooner", "way")).alias("w")).select("monitor_id", "w.*"), f"ways {number}")
        steps.drop(f"ways {number - 1}")
        if best.where("sooner").isEmpty():
            return best.select("monitor_id", "seconds", "way")


def next_monitor_forecast(passes: DataFrame, cutoff: dt.date, max_gap: int = MAX_GAP) -> DataFrame:
    """For every pass after the ``cutoff`` day (UTC), the monitor where its car is expected next.

    Expected is the monitor that cars most often passed next within their trips up
    to the cutoff, of equal ones the smaller id. A monitor that no trip went on from
    takes the most frequent destination of all, or itself if there was no trip.
    """
    later = TC.utc_date(F.col("action_time")) > F.lit(cutoff)
    moves = _steps(passes.where(~later)).where(F.col("gap") <= max_gap * MICROS) \
        .groupBy(F.col("prev_monitor_id").alias("monitor_id"), F.col("monitor_id").alias("next")) \
        .agg(F.count(F.lit(1)).alias("n"))
    likeliest = F.min(F.struct(-F.col("n"), F.col("next").alias("next"))).getField("next")
    usual = moves.groupBy("monitor_id").agg(likeliest.alias("usual"))
    busiest = moves.groupBy("next").agg(F.sum("n").alias("n")).agg(likeliest).first()[0]     # one value
    return unique_passes(passes.where(later & F.col("car").isNotNull()), "car", "monitor_id") \
        .join(usual, "monitor_id", "left") \
        .select("pass_id", "car", "monitor_id",
                F.coalesce("usual", F.lit(busiest), "monitor_id").alias("next_monitor"))
