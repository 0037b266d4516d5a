"""Traffic at monitors: counts, rankings, trends, speed bands and speeding.

Every count is of passes (photographs), with re-delivered copies counted once.
Aggregations run as partial aggregates before the shuffle, so a monitor that
carries a large share of all passes costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadlens.functions import timecols as TC
from roadlens.operators.common import DateLike, in_dates, unique_passes

SPEED_LIMIT = 120
PASS_DETAIL_COLUMNS = ["pass_id", "date", "monitor_id", "camera_id", "car", "action_time",
                       "speed", "road_id"]


def monitor_flow(passes: DataFrame, start: DateLike = None, end: DateLike = None) -> DataFrame:
    """Passes per monitor, optionally within a date range."""
    p = unique_passes(in_dates(passes, start, end), "monitor_id")
    return p.groupBy("monitor_id").agg(F.count(F.lit(1)).alias("car_count"))


def top_monitors(passes: DataFrame, n: int, task_id: int | None = None) -> DataFrame:
    """The ``n`` monitors with most passes; on equal counts the greater id wins."""
    ranked = monitor_flow(passes).orderBy(F.desc("car_count"), F.desc("monitor_id")).limit(n)
    return ranked.select(F.lit(task_id).cast("long").alias("task_id"), "monitor_id", "car_count")


def top_monitors_by_day(passes: DataFrame, n: int = 5) -> DataFrame:
    """For each date, the ``n`` busiest monitors with their rank."""
    daily = unique_passes(passes, "date", "monitor_id") \
        .groupBy("date", "monitor_id").agg(F.count(F.lit(1)).alias("car_count"))
    w = Window.partitionBy("date").orderBy(F.desc("car_count"), F.desc("monitor_id"))
    return daily.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n) \
        .select("date", "monitor_id", "car_count", F.col("rank").cast("int"))


def monitor_daily_trend(passes: DataFrame) -> DataFrame:
    """Per monitor and day: passes, passes the calendar day before, change."""
    daily = unique_passes(passes, "date", "monitor_id") \
        .groupBy("monitor_id", "date").agg(F.count(F.lit(1)).alias("car_count"))
    w = Window.partitionBy("monitor_id").orderBy("date")
    prev_date = F.lag("date").over(w)
    prev = F.when(prev_date == F.date_sub("date", 1), F.lag("car_count").over(w)) \
        .otherwise(F.lit(0)).cast("long")
    return daily.withColumn("prev_count", prev) \
        .select("monitor_id", "date", "car_count", "prev_count",
                (F.col("car_count") - F.col("prev_count")).alias("change"))


def monitor_peak_hours(passes: DataFrame) -> DataFrame:
    """Per monitor, the UTC hour of day with most passes (ties to the smaller)."""
    hourly = unique_passes(passes, "monitor_id", "action_time") \
        .groupBy("monitor_id", TC.hour_of_day(F.col("action_time")).alias("hour")) \
        .agg(F.count(F.lit(1)).alias("n"))
    best = F.max(F.struct(F.col("n"), (-F.col("hour")).alias("neg_hour")))
    return hourly.groupBy("monitor_id").agg(best.alias("b"), F.sum("n").alias("passes")) \
        .select("monitor_id", (-F.col("b.neg_hour")).cast("int").alias("peak_hour"),
                F.col("b.n").alias("peak_passes"), F.col("passes").cast("long"))


def speed_bands(passes: DataFrame, start: DateLike = None, end: DateLike = None) -> DataFrame:
    """Per monitor, passes in the bands (..60], (60..90], (90..120], (120..)."""
    p = unique_passes(in_dates(passes, start, end), "monitor_id", "speed")
    s = F.col("speed")
    return p.groupBy("monitor_id").agg(
        F.count_if(s <= 60).alias("speed_0_60"),
        F.count_if((s > 60) & (s <= 90)).alias("speed_60_90"),
        F.count_if((s > 90) & (s <= 120)).alias("speed_90_120"),
        F.count_if(s > 120).alias("speed_120_max"),
    )


def road_speed_profile(passes: DataFrame, limit: int = SPEED_LIMIT) -> DataFrame:
    """Per road and UTC hour: passes, mean speed and speeding passes."""
    p = unique_passes(passes.where(F.col("road_id").isNotNull()),
                      "road_id", "action_time", "speed")
    return p.groupBy("road_id", TC.bucket_start(F.col("action_time"), 3600).alias("hour")).agg(
        F.count(F.lit(1)).alias("passes"),
        F.avg("speed").alias("avg_speed"),
        F.count_if(F.col("speed") > limit).alias("speeding"),
    )


def flow_by_time_bucket(passes: DataFrame, bucket: str = "hour") -> DataFrame:
    """Passes per monitor and UTC bucket ('day', 'hour', '5 minutes', 'minute').

    ``label`` reads 'yyyy-MM-dd HH:mm~yyyy-MM-dd HH:mm' from the bucket's true
    start and end, so 10:55 to 11:00 reads '... 10:55~... 11:00'.
    """
    if bucket not in TC.BUCKET_SECONDS:
        raise ValueError(f"bucket must be one of {sorted(TC.BUCKET_SECONDS)}")
    size = TC.BUCKET_SECONDS[bucket]
    p = unique_passes(passes, "monitor_id", "action_time")
    counts = p.groupBy("monitor_id", TC.bucket_start(F.col("action_time"), size)
                       .alias("bucket_start")).agg(F.count(F.lit(1)).alias("car_count"))
    end = F.timestamp_seconds(F.unix_seconds("bucket_start") + F.lit(size))
    label = F.concat(TC.format_utc(F.col("bucket_start"), "yyyy-MM-dd HH:mm"), F.lit("~"),
                     TC.format_utc(end, "yyyy-MM-dd HH:mm"))
    return counts.select("monitor_id", "bucket_start", label.alias("label"), "car_count")


def speeding_passes(passes: DataFrame, limit: int = SPEED_LIMIT, start: DateLike = None,
                    end: DateLike = None) -> DataFrame:
    """Every pass faster than ``limit`` (strictly), once per pass_id."""
    p = in_dates(passes, start, end).where(F.col("speed") > limit)
    return unique_passes(p, *passes.columns)


def passes_at_monitors(passes: DataFrame, start: DateLike, end: DateLike,
                       monitors: list[str]) -> DataFrame:
    """Every pass in a date range at one of ``monitors`` (exact ids)."""
    if not monitors:
        return unique_passes(passes.where(F.lit(False)), *passes.columns)
    p = in_dates(passes, start, end).where(F.col("monitor_id").isin(list(monitors)))
    return unique_passes(p, *passes.columns)


def top_speeding_monitors(passes: DataFrame, n: int, ascending: bool = False,
                          limit: int = SPEED_LIMIT) -> DataFrame:
    """The ``n`` monitors ranked by speeding passes (most first unless
    ``ascending``), ties to the smaller id. At most ``n`` rows."""
    counts = speeding_passes(passes, limit).groupBy("monitor_id") \
        .agg(F.count(F.lit(1)).alias("speeding"))
    order = F.asc("speeding") if ascending else F.desc("speeding")
    return counts.orderBy(order, F.asc("monitor_id")).limit(n)


def speeding_monitor_details(passes: DataFrame, task_id: int, n: int, ascending: bool = False,
                             limit: int = SPEED_LIMIT) -> DataFrame:
    """Every speeding pass at the top ``n`` speeding monitors, tagged with the task."""
    top = F.broadcast(top_speeding_monitors(passes, n, ascending, limit).select("monitor_id"))
    details = speeding_passes(passes, limit).join(top, "monitor_id", "left_semi")
    return details.select(F.lit(task_id).cast("long").alias("task_id"), *PASS_DETAIL_COLUMNS)


def top_speed_details(passes: DataFrame, task_id: int, n: int, ascending: bool = False,
                      per_monitor: int = 10, limit: int = SPEED_LIMIT) -> DataFrame:
    """The ``per_monitor`` fastest speeding passes at each top-``n`` monitor.

    ``row_number() <= k`` lets Spark keep only k rows per monitor in each map
    task before the shuffle, so a busy monitor sends little data.
    """
    details = speeding_monitor_details(passes, task_id, n, ascending, limit)
    w = Window.partitionBy("monitor_id").orderBy(F.desc("speed"), F.asc("pass_id"))
    return details.withColumn("_rn", F.row_number().over(w)) \
        .where(F.col("_rn") <= per_monitor).drop("_rn")
