"""Approximate aggregates: distinct plates per monitor and day, and speed
percentiles per monitor. Both merge small sketches instead of shuffling
every value."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.operators.common import unique_passes

# log2 of the HLL sketch's register count: 2^14 registers give a relative
# standard error near 0.8%; small sets are kept exactly as coupon lists.
HLL_LG_K = 14
EXACT_BELOW = 100
# Rank accuracy of percentile_approx: the rank error is at most n / accuracy.
PERCENTILE_ACCURACY = 10_000


def approx_distinct_cars(passes: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Per monitor and day, the estimated number of distinct plates; exact up to EXACT_BELOW.

    The sketch skips empty texts, so each plate is marked before it goes in.
    ``hll_sketch_agg`` builds a mergeable sketch per map task; the sketches
    (kilobytes each) are what is shuffled, not the plates. Groups that the
    sketch finds small are counted again exactly, as its hashes can collide.
    """
    p = passes.where(F.col("car").isNotNull())
    sketches = p.groupBy("monitor_id", "date").agg(
        F.hll_sketch_agg(F.concat(F.lit("="), "car"), lg_k).alias("sketch"))
    found = sketches.select("monitor_id", "date",
                            F.hll_sketch_estimate("sketch").cast("double").alias("approx_cars"))
    # Twice the bound leaves ample room for the sketch's error.
    same = [F.col(f"p.{c}").eqNullSafe(F.col(f"s.{c}")) for c in ("monitor_id", "date")]
    small = (p.alias("p").join(found.where(F.col("approx_cars") <= 2 * EXACT_BELOW).alias("s"), same, "left_semi")
             .select("monitor_id", "date", "car").distinct()
             .groupBy("monitor_id", "date").agg(F.count(F.lit(1)).cast("double").alias("approx_cars")))
    return found.where(F.col("approx_cars") > 2 * EXACT_BELOW).union(small)


def speed_quantiles(passes: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Per monitor: passes with a speed and approximate p50, p90 and p99."""
    p = unique_passes(passes.where(F.col("speed").isNotNull()), "monitor_id", "speed")
    q = F.percentile_approx("speed", [0.5, 0.9, 0.99], accuracy)
    return p.groupBy("monitor_id").agg(F.count(F.lit(1)).alias("passes"), q.alias("q")) \
        .select("monitor_id", "passes", F.col("q")[0].cast("int").alias("p50"),
                F.col("q")[1].cast("int").alias("p90"), F.col("q")[2].cast("int").alias("p99"))
