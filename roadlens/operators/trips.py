"""Trips, the runs of passes that one vehicle makes without a long pause, and
the routes that many vehicles drive on them.

A trip number is a running count of pauses along a car's track. It is counted
inside hourly chunks of the track and carried from chunk to chunk over the
small table of chunks, so that no task has to hold all passes of one plate.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadlens.operators.common import DateLike, in_dates
from roadlens.operators.tracks import CHUNK_SECONDS
from roadlens.session import StepFolder

MAX_GAP = 1800
BLOCK = 1000      # places of a track that are looked at together


def trip_passes(passes: DataFrame, max_gap: int = MAX_GAP, start: DateLike = None,
                end: DateLike = None) -> DataFrame:
    """Each pass with its car's ``trip`` number and its place ``pos`` in the car's track, both from 1.

    A new trip begins where more than ``max_gap`` seconds lie between two passes.
    """
    micros = F.unix_micros("action_time")
    pause = F.lit(max_gap * 1_000_000)
    # Repeated passes share car and hour, so their removal and the order within the hour need one shuffle.
    p = in_dates(passes, start, end).where("car is not null").select(
        "pass_id", "car", "monitor_id", "action_time",
        F.floor(F.unix_seconds("action_time") / F.lit(CHUNK_SECONDS)).alias("chunk")) \
        .repartition("car", "chunk").distinct()
    order = Window.partitionBy("car", "chunk").orderBy("action_time", "pass_id")
    p = p.withColumns({"pos": F.row_number().over(order),
                       "pauses": F.when(micros - F.lag(micros).over(order) > pause, 1).otherwise(0)}) \
        .withColumn("pauses", F.sum("pauses").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    chunks = p.groupBy("car", "chunk").agg(
        F.min(micros).alias("first"), F.max(micros).alias("last"), F.count(F.lit(1)).alias("passes"),
        F.max("pauses").alias("pauses"))
    by_chunk = Window.partitionBy("car").orderBy("chunk")
    earlier = by_chunk.rowsBetween(Window.unboundedPreceding, -1)
    opens = F.coalesce((F.col("first") - F.lag("last").over(by_chunk) > pause).cast("int"), F.lit(1))
    chunks = chunks.withColumn("opens", opens).select(
        "car", "chunk", F.coalesce(F.sum("passes").over(earlier), F.lit(0)).alias("passes_before"),
        (F.coalesce(F.sum(F.col("pauses") + F.col("opens")).over(earlier), F.lit(0)) + F.col("opens"))
        .alias("trips_before"))
    return p.join(chunks, ["car", "chunk"]).select(
        "car", (F.col("trips_before") + F.col("pauses")).cast("long").alias("trip"),
        (F.col("passes_before") + F.col("pos")).cast("long").alias("pos"),
        "pass_id", "monitor_id", "action_time", "chunk")


def car_trips(passes: DataFrame, max_gap: int = MAX_GAP, start: DateLike = None,
              end: DateLike = None) -> DataFrame:
    """One row per trip: when it began and ended, and its monitors in order.

    A car's routes, joined in the order of its trips, are its track. The passes of
    an hour are put in order first; a trip's row then only joins its hours.
    """
    hour = F.sort_array(F.collect_list(F.struct("pos", "monitor_id")))
    hours = trip_passes(passes, max_gap, start, end).groupBy("car", "trip", "chunk").agg(
        F.min("action_time").alias("started"), F.max("action_time").alias("ended"),
        F.transform(hour, lambda x: x["monitor_id"]).alias("route"))
    in_order = F.sort_array(F.collect_list(F.struct("chunk", "route")))
    return hours.groupBy("car", "trip").agg(
        F.min("started").alias("started"), F.max("ended").alias("ended"),
        F.flatten(F.transform(in_order, lambda x: x["route"])).alias("route"))


def frequent_routes(passes: DataFrame, min_cars: int = 10, max_gap: int = MAX_GAP,
                    start: DateLike = None, end: DateLike = None) -> DataFrame:
    """Every sequence of two or more monitors that the trips of at least ``min_cars`` cars contain.

    Routes grow by one monitor at a time. A route can only be frequent if it is
    without its first and without its last monitor too, so a longer one is tried
    only where two frequent ones overlap, and rare routes drop out early. Places
    meet the next ones in blocks of a track, which spreads even a plate that holds most passes.
    The work ends with the longest frequent route, of whatever length.

    ``cars`` and ``trips`` count those that contain the route, however often.
    """
    steps = StepFolder(passes.sparkSession, "frequent_routes")
    places = trip_passes(passes, max_gap, start, end).select("car", "trip", "pos", F.array("monitor_id").alias("route"))
    found = None
    own = F.floor(F.col("pos") / BLOCK)
    order = Window.partitionBy("car", "block").orderBy("pos")
    for size in count(2):
        # The first place of a block is also the last of the block before, so each place meets the next one.
        blocks = places.withColumn("block", F.explode(
            F.when(F.col("pos") % BLOCK == 0, F.array(own - 1, own)).otherwise(F.array(own))))
        longer = steps.store(
            blocks.withColumn("next", F.lead(F.struct("trip", "pos", F.element_at("route", -1).alias("monitor"))).over(order))
            .where((F.col("block") == own) & (F.col("next.trip") == F.col("trip")) & (F.col("next.pos") == F.col("pos") + 1))
            .select("car", "trip", "pos", F.array_append("route", F.col("next.monitor")).alias("route")), f"places {size}")
        steps.drop(f"places {size - 1}")
        per_car = longer.select("route", "car", "trip").repartition("route", "car").distinct() \
            .groupBy("route", "car").agg(F.count(F.lit(1)).alias("trips"))
        frequent = steps.store(per_car.groupBy("route").agg(
            F.count(F.lit(1)).alias("cars"), F.sum("trips").alias("trips")).where(F.col("cars") >= min_cars),
            f"routes {size}")
        found = frequent if found is None else found.union(frequent)
        if frequent.isEmpty():
            steps.drop(f"places {size}")
            return found.select(F.array_join("route", ",").alias("route"), F.size("route").alias("steps"),
                                "cars", "trips")
        places = longer.join(frequent.select("route"), "route")
