"""The nightly run: new feed passes into the pass table, and a report per monitor and day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.functions import timecols as TC
from roadlens.functions.feed import parse_feed
from roadlens.operators.common import spread, unique_passes
from roadlens.operators.ingest import DELIVERY_COLUMNS, merge_into_table, quarantine_rejected
from roadlens.sources.sinks import path_exists
from roadlens.sources.tables import PASS_SCHEMA

SPEED_LIMIT = 120


def monitor_days(passes: DataFrame, registry: DataFrame) -> DataFrame:
    """Per UTC day and monitor with passes: traffic, vehicles, speeding, mean speed and silent cameras.

    A camera is silent if it is registered at the monitor and took no photograph
    there that day.
    """
    place = ["day", "monitor_id"]
    rows = passes.withColumn("day", TC.utc_date(F.col("action_time")))
    # Repeated passes share day and monitor, so their removal and the totals need one shuffle.
    p = spread(rows.select("pass_id", *place, "car", "speed"), *place).distinct()
    totals = p.groupBy(*place).agg(
        F.count(F.lit(1)).alias("passes"), F.count_if(F.col("speed") > SPEED_LIMIT).alias("speeding"),
        F.avg("speed").alias("avg_speed"), F.count_distinct("car").alias("cars"))
    cameras = registry.select("monitor_id", "camera_id").distinct()
    registered = cameras.groupBy("monitor_id").agg(F.count(F.lit(1)).alias("registered_cameras"))
    active = rows.select("day", "monitor_id", "camera_id").distinct().join(cameras, ["monitor_id", "camera_id"]) \
        .groupBy("day", "monitor_id").agg(F.count(F.lit(1)).alias("active"))
    zero = F.lit(0).cast("long")
    return totals.join(active, ["day", "monitor_id"], "left") \
        .join(registered, "monitor_id", "left").select(
            "day", "monitor_id", "passes", "cars", "speeding", "avg_speed",
            F.coalesce("registered_cameras", zero).alias("registered_cameras"),
            (F.coalesce("registered_cameras", zero) - F.coalesce("active", zero)).alias("silent_cameras"))


def nightly_monitor_report(spark: SparkSession, pass_table: str, messages: DataFrame, registry: DataFrame,
                           quarantine: str, report: str) -> DataFrame:
    """Merge the feed into ``pass_table``, quarantine what it rejects, and bring ``report`` up to date.

    The pass table is partitioned by ``date``, the report by ``day``. Only days of
    which the report holds another number of passes than the table are reported
    anew, so a rerun over the same feed writes no day again, and a run that broke
    off after the merge is made good by the next. Returns the report.
    """
    quarantine_rejected(parse_feed(messages, keep=DELIVERY_COLUMNS), quarantine)
    merge_into_table(spark, pass_table, messages)
    passes = spark.read.schema(PASS_SCHEMA).parquet(pass_table)
    day = TC.utc_date(F.col("action_time")).alias("day")
    if path_exists(spark, report):
        reported = spark.read.parquet(report).groupBy("day").agg(F.sum("passes").alias("then"))
        behind = unique_passes(passes, "action_time").groupBy(day).agg(F.count(F.lit(1)).alias("now")) \
            .join(reported, "day", "left").where("then is null or then <> now")
    else:
        behind = passes.select(day).distinct()
    days = [r.day for r in behind.select("day").collect()]      # a row per day
    if days:
        (monitor_days(passes.where(day.isin(days)), registry).repartition("day")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(report))
    return spark.read.parquet(report).select(
        "day", "monitor_id", "passes", "cars", "speeding", "avg_speed", "registered_cameras", "silent_cameras")
