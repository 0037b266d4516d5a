"""Data-quality reports on the pass table: re-delivered and misdated passes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.functions import timecols as TC
from roadlens.operators.common import unique_passes


def duplicate_pass_report(passes: DataFrame) -> DataFrame:
    """Each pass_id stored in more than one row, with its number of copies.

    Copies repeat the whole row, so grouping by (pass_id, date, monitor_id)
    is grouping by pass_id; it runs as a hash aggregate whose partial step
    counts a pass's copies inside each map task before the shuffle, however
    many there are.
    """
    per_id = passes.groupBy("pass_id", "date", "monitor_id") \
        .agg(F.count(F.lit(1)).alias("copies"))
    return per_id.where(F.col("copies") > 1).select("pass_id", "copies", "date", "monitor_id")


def misdated_passes(passes: DataFrame) -> DataFrame:
    """Passes filed under a day other than the UTC day of their photograph."""
    action_date = TC.utc_date(F.col("action_time"))
    p = passes.where(F.col("date") != action_date)
    p = unique_passes(p, "date", "action_time")
    return p.select("pass_id", "date", TC.utc_date(F.col("action_time")).alias("action_date"),
                    F.datediff("date", TC.utc_date(F.col("action_time"))).alias("days_late"))
