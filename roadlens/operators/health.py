"""Camera health: which registered cameras stay silent while their monitor
reports, per monitor and for the whole network, and which reporting cameras
the registry lacks.

The registry is de-duplicated first. Monitors that report but are not
registered are ignored; silent monitors are left out unless asked for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadlens.operators.common import DateLike, in_dates, unique_passes


def distinct_registry(registry: DataFrame) -> DataFrame:
    return registry.select("monitor_id", "camera_id").distinct()


def seen_cameras(passes: DataFrame, start: DateLike = None, end: DateLike = None) -> DataFrame:
    """Distinct (monitor_id, camera_id) among passes in range."""
    return in_dates(passes, start, end).where(F.col("camera_id").isNotNull()) \
        .select("monitor_id", "camera_id").distinct()


def reporting_monitors(passes: DataFrame, start: DateLike = None,
                       end: DateLike = None) -> DataFrame:
    return in_dates(passes, start, end).select("monitor_id").distinct()


def derive_camera_registry(passes: DataFrame) -> DataFrame:
    """A registry built from the cameras that appear in the passes."""
    return seen_cameras(passes)


def camera_status(passes: DataFrame, registry: DataFrame, start: DateLike = None,
                  end: DateLike = None, include_silent_monitors: bool = False) -> DataFrame:
    """Each registered camera at the considered monitors, marked seen or not."""
    reg = distinct_registry(registry)
    if not include_silent_monitors:
        reg = reg.join(reporting_monitors(passes, start, end), "monitor_id", "left_semi")
    seen = seen_cameras(passes, start, end).withColumn("seen", F.lit(True))
    return reg.join(seen, ["monitor_id", "camera_id"], "left") \
        .select("monitor_id", "camera_id", F.coalesce("seen", F.lit(False)).alias("seen"))


def silent_cameras(passes: DataFrame, registry: DataFrame, start: DateLike = None,
                   end: DateLike = None) -> DataFrame:
    """Registered cameras with no pass in range, at monitors that reported."""
    reg = distinct_registry(registry).join(reporting_monitors(passes, start, end),
                                           "monitor_id", "left_semi")
    return reg.join(seen_cameras(passes, start, end), ["monitor_id", "camera_id"], "left_anti")


def monitor_health(passes: DataFrame, registry: DataFrame, start: DateLike = None,
                   end: DateLike = None, include_silent_monitors: bool = False) -> DataFrame:
    """Per considered monitor: sorted silent camera ids, their number, its
    registered cameras and whether it is normal (no silent camera)."""
    status = camera_status(passes, registry, start, end, include_silent_monitors)
    silent_ids = F.sort_array(F.collect_list(F.when(~F.col("seen"), F.col("camera_id"))))
    return status.groupBy("monitor_id").agg(
        silent_ids.alias("silent_camera_ids"),
        F.count_if(~F.col("seen")).alias("silent_count"),
        F.count(F.lit(1)).alias("registered_count"),
    ).withColumn("is_normal", F.col("silent_count") == 0)


def monitor_state(health: DataFrame, task_id: int | None = None) -> DataFrame:
    """One row of network totals from ``monitor_health`` rows.

    ``abnormal_monitor_camera_infos`` lists every considered monitor as
    'monitor_id:silent,ids|count:n', sorted by monitor id and joined by '-'.
    An empty input gives zeros and ''.
    """
    entry = F.struct(
        F.col("monitor_id").alias("m"),
        F.concat(F.col("monitor_id"), F.lit(":"), F.array_join("silent_camera_ids", ","),
                 F.lit("|count:"), F.col("silent_count").cast("string")).alias("text"))
    totals = health.agg(
        F.count_if(F.col("is_normal")).alias("normal_monitor_count"),
        F.coalesce(F.sum(F.col("registered_count") - F.col("silent_count")), F.lit(0))
        .cast("long").alias("normal_camera_count"),
        F.count_if(~F.col("is_normal")).alias("abnormal_monitor_count"),
        F.coalesce(F.sum("silent_count"), F.lit(0)).cast("long").alias("abnormal_camera_count"),
        F.sort_array(F.collect_list(entry)).alias("_entries"),
    )
    return totals.select(
        F.lit(task_id).cast("long").alias("task_id"),
        "normal_monitor_count", "normal_camera_count", "abnormal_monitor_count",
        "abnormal_camera_count",
        F.array_join(F.transform("_entries", lambda e: e.getField("text")), "-")
        .alias("abnormal_monitor_camera_infos"))


def monitor_state_report(passes: DataFrame, registry: DataFrame, start: DateLike, end: DateLike,
                         task_id: int | None = None,
                         include_silent_monitors: bool = False) -> DataFrame:
    return monitor_state(monitor_health(passes, registry, start, end, include_silent_monitors),
                         task_id)


def unregistered_cameras(passes: DataFrame, registry: DataFrame) -> DataFrame:
    """Reporting cameras missing from the registry at their monitor, with
    their passes, first and last sighting and whether the monitor is known."""
    p = unique_passes(passes.where(F.col("camera_id").isNotNull()),
                      "monitor_id", "camera_id", "action_time")
    activity = p.groupBy("monitor_id", "camera_id").agg(
        F.count(F.lit(1)).alias("passes"), F.min("action_time").alias("first_seen"),
        F.max("action_time").alias("last_seen"))
    reg = distinct_registry(registry)
    missing = activity.join(reg, ["monitor_id", "camera_id"], "left_anti")
    known = reg.select("monitor_id").distinct().withColumn("monitor_registered", F.lit(True))
    return missing.join(known, "monitor_id", "left").select(
        "monitor_id", "camera_id", "passes", "first_seen", "last_seen",
        F.coalesce("monitor_registered", F.lit(False)).alias("monitor_registered"))


def camera_silent_days(passes: DataFrame, registry: DataFrame, start: DateLike = None,
                       end: DateLike = None) -> DataFrame:
    """(date, monitor, camera) where a registered camera recorded nothing on a
    day its monitor reported."""
    p = in_dates(passes, start, end)
    monitor_days = p.select("date", "monitor_id").distinct()
    camera_days = p.where(F.col("camera_id").isNotNull()) \
        .select("date", "monitor_id", "camera_id").distinct()
    expected = monitor_days.join(distinct_registry(registry), "monitor_id")
    return expected.join(camera_days, ["date", "monitor_id", "camera_id"], "left_anti") \
        .select("date", "monitor_id", "camera_id")


def camera_outage_spans(passes: DataFrame, registry: DataFrame, start: DateLike = None,
                        end: DateLike = None) -> DataFrame:
    """Maximal runs of consecutive calendar days on which a registered camera
    recorded nothing while its monitor reported: first and last day and the
    run's length. A day on which the monitor did not report ends a run.

    Days minus their rank within the camera are constant along a run; the
    window runs per camera over its silent days only.
    """
    silent = camera_silent_days(passes, registry, start, end)
    w = Window.partitionBy("monitor_id", "camera_id").orderBy("date")
    runs = silent.withColumn("_run", F.date_sub("date", F.row_number().over(w)))
    return runs.groupBy("monitor_id", "camera_id", "_run").agg(
        F.min("date").alias("first_day"), F.max("date").alias("last_day"),
        F.count(F.lit(1)).alias("days")).drop("_run")
