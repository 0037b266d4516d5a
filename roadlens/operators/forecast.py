"""Forecasts of the traffic at each monitor from its past."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.functions import timecols as TC
from roadlens.operators.common import unique_passes
from roadlens.session import kept

WEEK = 7
# What a forecast may rest on: a monitor's own mean per hour of the day or of the
# week, or its daily mean spread over the hours as in the whole network.
MODELS = ("network_day", "network_week", "own_day", "own_week")


def _hourly(passes: DataFrame, last: dt.date) -> DataFrame:
    """Passes per monitor, UTC day and hour, up to the end of ``last``."""
    p = unique_passes(passes.where(F.unix_seconds("action_time") < _seconds(last + dt.timedelta(days=1))),
                      "monitor_id", "action_time")
    day = TC.utc_date(F.col("action_time"))
    return p.groupBy("monitor_id", day.alias("day"), TC.hour_of_day(F.col("action_time")).alias("hour")).agg(F.count(F.lit(1)).alias("n"))


def _seconds(day: dt.date) -> int:
    return int(dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc).timestamp())


def _week_after(hourly: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Every model's forecast for each monitor and hour of the WEEK days after ``last``, from ``first`` on."""
    days = (last - first).days + 1
    of_weekday = {d: 0 for d in range(7)}
    for i in range(days):
        of_weekday[(first + dt.timedelta(days=i)).weekday()] += 1
    weekday = F.weekday("day")
    # A weekday that the history lacks has no mean of its own; its counts are all 0.
    occurrences = F.element_at(F.array(*[F.lit(max(1, n)) for n in of_weekday.values()]), weekday + 1)
    past = hourly.where((F.col("day") >= F.lit(first)) & (F.col("day") <= F.lit(last))) \
        .withColumns({"weekday": weekday, "of_week": F.col("n") / occurrences, "of_day": F.col("n") / F.lit(days)})
    level = past.groupBy("monitor_id").agg(F.sum("of_day").alias("level"))
    own_day = past.groupBy("monitor_id", "hour").agg(F.sum("of_day").alias("own_day"))
    own_week = past.groupBy("monitor_id", "weekday", "hour").agg(F.sum("of_week").alias("own_week"))
    total = past.agg(F.sum("of_day")).first()[0]
    network_day = past.groupBy("hour").agg((F.sum("of_day") / F.lit(total)).alias("share_day"))
    network_week = past.groupBy("weekday", "hour").agg((F.sum("of_week") / F.lit(total)).alias("share_week"))
    ahead = level.withColumn("i", F.explode(F.sequence(F.lit(0), F.lit(24 * WEEK - 1)))).select(
        "monitor_id", "level", F.date_add(F.lit(last), (1 + F.floor(F.col("i") / 24)).cast("int")).alias("day"),
        (F.col("i") % 24).cast("int").alias("hour")).withColumn("weekday", weekday)
    # The network's profiles have at most 24 and 168 rows.
    return (ahead.join(own_day, ["monitor_id", "hour"], "left").join(own_week, ["monitor_id", "weekday", "hour"], "left")
            .join(F.broadcast(network_day), "hour", "left").join(F.broadcast(network_week), ["weekday", "hour"], "left")
            .withColumns({"network_day": F.col("level") * F.col("share_day"),
                          "network_week": F.col("level") * F.col("share_week")})
            .select("monitor_id", "day", "hour", *[F.coalesce(m, F.lit(0.0)).alias(m) for m in MODELS]))


def monitor_flow_forecast(passes: DataFrame, cutoff: dt.date) -> DataFrame:
    """The passes to expect at every monitor in each hour of the week after ``cutoff``.

    Each of MODELS first forecasts the last week of the history from the time before
    it; the one with the smallest squared error there makes the forecast. Steady
    traffic thus keeps the noise of single monitors out, and a network with working
    weeks or monitors with hours of their own get them. With less than two weeks of
    history the network's hours of the day are taken.

    Days and hours are UTC. Only passes up to the end of ``cutoff`` are read, and
    monitors without any give no rows.
    """
    hourly = kept(_hourly(passes, cutoff))
    first = hourly.agg(F.min("day")).first()[0]
    if first is None:
        return hourly.select("monitor_id", F.lit(None).cast("timestamp").alias("hour"),
                             F.lit(0.0).alias("expected_passes"))
    best = MODELS[0]
    before = cutoff - dt.timedelta(days=WEEK)
    if (before - first).days + 1 >= WEEK:
        tried = _week_after(hourly, first, before).join(hourly, ["monitor_id", "day", "hour"], "left")
        gap = [F.col(m) - F.coalesce("n", F.lit(0)) for m in MODELS]
        errors = tried.agg(*[F.sum(g * g) for g in gap]).first()
        best = min(zip(errors, MODELS))[1]
    return _week_after(hourly, first, cutoff).select(
        "monitor_id", F.timestamp_seconds(F.unix_date("day") * F.lit(86400).cast("long") + F.col("hour") * 3600)
        .alias("hour"), F.col(best).alias("expected_passes"))
