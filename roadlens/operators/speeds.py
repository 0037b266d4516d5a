"""Speeds out of the ordinary: hours unlike a monitor's usual ones, and
unbroken spells of slow traffic.

Both first count passes per monitor, interval and speed, or sum them per
interval, inside every map task, so a busy monitor sends few rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadlens.operators.common import unique_passes

# Readings a radar gives when it fails.
FAULT_SPEEDS = (0, 999)
HOURS_PER_WEEK = 168
INTERVAL_SECONDS = 300


def monitor_speed_anomalies(passes: DataFrame, threshold: float = 30) -> DataFrame:
    """Monitor hours whose mean speed is more than ``threshold`` km/h off the
    monitor's median speed in that hour of the week, to spot faulty radars."""
    p = unique_passes(passes.where(F.col("speed").isNotNull() & F.col("action_time").isNotNull()),
                      "monitor_id", "action_time", "speed")
    counts = p.groupBy("monitor_id", F.floor(F.unix_seconds("action_time") / 3600).alias("h"),
                       "speed").agg(F.count(F.lit(1)).alias("n"))
    week_hour = F.pmod("h", F.lit(HOURS_PER_WEEK)).alias("week_hour")
    hours = counts.groupBy("monitor_id", "h", week_hour).agg(
        F.sum("n").alias("passes"),
        (F.sum(F.col("speed") * F.col("n")) / F.sum("n")).alias("avg_speed"),
        F.sum(F.when(F.col("speed").isin(*FAULT_SPEEDS), F.col("n")).otherwise(0)).alias("fault_readings"))
    usual = counts.groupBy(F.col("monitor_id").alias("m"), week_hour.alias("w")).agg(
        F.percentile("speed", F.lit(0.5), F.col("n")).alias("usual_speed"))
    return (hours.join(usual, hours.monitor_id.eqNullSafe(usual.m) & (hours.week_hour == usual.w))
            .where(F.abs(F.col("avg_speed") - F.col("usual_speed")) > threshold)
            .select("monitor_id", F.timestamp_seconds(F.col("h") * 3600).alias("hour"), "passes",
                    "avg_speed", "usual_speed", "fault_readings"))


def congestion_spells(passes: DataFrame, limit: float = 60, min_intervals: int = 3) -> DataFrame:
    """Per monitor, the maximal runs of at least ``min_intervals`` consecutive
    five-minute intervals whose mean speed is at most ``limit``; an interval
    without passes ends a run."""
    p = unique_passes(passes.where(F.col("speed").isNotNull() & F.col("action_time").isNotNull()),
                      "monitor_id", "action_time", "speed")
    at = F.floor(F.unix_seconds("action_time") / INTERVAL_SECONDS).alias("at")
    slow = p.groupBy("monitor_id", at).agg(
        F.count(F.lit(1)).alias("n"), F.sum("speed").alias("total")).where(F.col("total") <= limit * F.col("n"))
    # Consecutive intervals differ from their row number by the same amount.
    run = F.col("at") - F.row_number().over(Window.partitionBy("monitor_id").orderBy("at"))
    first, last = F.min("at"), F.max("at")
    return (slow.withColumn("run", run).groupBy("monitor_id", "run").agg(
                F.timestamp_seconds(first * INTERVAL_SECONDS).alias("spell_start"),
                F.timestamp_seconds((last + 1) * INTERVAL_SECONDS).alias("spell_end"),
                F.count(F.lit(1)).alias("intervals"), F.sum("n").alias("passes"),
                (F.sum("total") / F.sum("n")).alias("avg_speed"))
            .where(F.col("intervals") >= min_intervals).drop("run"))
