"""Repairs of the pass table: one clean row per pass, and districts and roads filled in."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.functions import timecols as TC
from roadlens.operators.common import bounded_broadcast, spread, unique_passes
from roadlens.sources.tables import PASS_COLUMNS

# A region character, a letter and five letters or digits, with no more of them behind.
PLATE = r"[一-鿿][A-Za-z][A-Za-z0-9]{5}(?![A-Za-z0-9])"
FAULTY_SPEEDS = (0, 999)      # what a radar reports when it has no reading


def clean_passes(passes: DataFrame) -> DataFrame:
    """Each pass once, filed under the UTC day of its photograph, with its plate in one spelling.

    The plate is the first one in the stored text, in upper case, and null where
    the text holds none. Speeds that stand for a sensor fault become null.
    Cleaning clean passes changes nothing.
    """
    plate = F.upper(F.regexp_extract("car", PLATE, 0))
    clean = passes.withColumns({
        "date": TC.utc_date(F.col("action_time")),
        "car": F.when(plate != "", plate),
        "speed": F.when(~F.col("speed").isin(*FAULTY_SPEEDS), F.col("speed"))})
    return spread(clean.select(*PASS_COLUMNS), "pass_id").distinct()


def _usual(known: DataFrame, column: str) -> DataFrame:
    """Per monitor, the value of ``column`` that most of its passes have; of equally common ones the smallest."""
    votes = known.groupBy("monitor_id", column).agg(F.count(F.lit(1)).alias("n"))
    return votes.groupBy("monitor_id").agg(
        F.min(F.struct(-F.col("n"), F.col(column).alias("value"))).getField("value").alias(f"usual_{column}"))


def complete_locations(passes: DataFrame, areas: DataFrame) -> DataFrame:
    """Each pass once, with an unknown district or road replaced by the usual one of its monitor.

    A district is known if ``areas`` has it, a road if it isn't null. Where no pass
    of the monitor has a known one, the stored value stays. ``repaired`` tells
    whether either was replaced.
    """
    districts = bounded_broadcast(areas.select("area_id").where("area_id is not null").distinct())
    area_votes = unique_passes(passes, "monitor_id", "area_id").join(districts, "area_id", "left_semi")
    road_votes = unique_passes(passes, "monitor_id", "road_id").where("road_id is not null")
    rows = (unique_passes(passes, *PASS_COLUMNS)
            .join(districts.withColumn("known", F.lit(True)), "area_id", "left")
            .join(_usual(area_votes, "area_id"), "monitor_id", "left")
            .join(_usual(road_votes, "road_id"), "monitor_id", "left"))
    area = F.when(F.col("known"), F.col("area_id")).otherwise(F.coalesce("usual_area_id", "area_id"))
    road = F.coalesce("road_id", "usual_road_id")
    repaired = ~(area.eqNullSafe(F.col("area_id")) & road.eqNullSafe(F.col("road_id")))
    new = {"area_id": area, "road_id": road}
    return rows.select(*[new.get(c, F.col(c)).alias(c) for c in PASS_COLUMNS], repaired.alias("repaired"))
