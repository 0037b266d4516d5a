"""Roads and districts: flow per road, the busiest roads per district name,
packed per-monitor histograms and district daily totals.

The district table is a small dimension; it is broadcast after a row-count
check, so the pass table is never shuffled for the join. Districts that share
a name merge, as the analyses group by name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadlens.functions import packing as PK
from roadlens.operators.common import DateLike, bounded_broadcast, in_dates, unique_passes

# Flow grades: above the first threshold 'A LEVEL', above the second 'B LEVEL',
# above the third 'C LEVEL', otherwise 'D LEVEL'.
FLOW_THRESHOLDS = (170, 160, 150)
FLOW_GRADES = ("A LEVEL", "B LEVEL", "C LEVEL", "D LEVEL")


def flow_level(count_col: str = "car_count", thresholds=FLOW_THRESHOLDS):
    a, b, c = thresholds
    cnt = F.col(count_col)
    return (F.when(cnt > a, FLOW_GRADES[0]).when(cnt > b, FLOW_GRADES[1])
            .when(cnt > c, FLOW_GRADES[2]).otherwise(FLOW_GRADES[3]))


def named_passes(passes: DataFrame, areas: DataFrame, *columns: str) -> DataFrame:
    """Unique passes joined to their district name; unknown districts drop out."""
    p = unique_passes(passes.where(F.col("area_id").isNotNull()), "area_id", *columns)
    dim = bounded_broadcast(areas.select("area_id", "area_name"))
    return p.join(dim, "area_id").drop("area_id")


def _monitor_counts(passes: DataFrame, areas: DataFrame, start: DateLike, end: DateLike,
                    by_date: bool, salt_buckets: int) -> DataFrame:
    cols = ["road_id", "monitor_id"] + (["date"] if by_date else [])
    p = named_passes(in_dates(passes, start, end).where(F.col("road_id").isNotNull()),
                     areas, *cols)
    keys = ["area_name", "road_id", "monitor_id"] + (["date"] if by_date else [])
    if salt_buckets <= 1:
        return p.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    salt = F.pmod(F.xxhash64("pass_id"), F.lit(salt_buckets))
    partial = p.groupBy(*keys, salt.alias("_salt")).agg(F.count(F.lit(1)).alias("n"))
    return partial.groupBy(*keys).agg(F.sum("n").alias("n"))


def road_monitor_flow(passes: DataFrame, areas: DataFrame, start: DateLike = None,
                      end: DateLike = None) -> DataFrame:
    """Passes per district name, road and monitor."""
    return _monitor_counts(passes, areas, start, end, False, 1) \
        .withColumnRenamed("n", "car_count")


def _road_totals(counts: DataFrame, by_date: bool) -> DataFrame:
    keys = (["date"] if by_date else []) + ["area_name", "road_id"]
    infos = F.sort_array(F.collect_list(PK.entry(F.col("monitor_id"), F.col("n"))))
    return counts.groupBy(*keys).agg(F.sum("n").cast("long").alias("car_count"),
                                     infos.alias("monitor_infos"))


def road_flow(passes: DataFrame, areas: DataFrame, start: DateLike = None,
              end: DateLike = None, salt_buckets: int = 1) -> DataFrame:
    """Passes per district name and road, with sorted 'monitor_id=n' strings.

    Counting by (name, road, monitor) is a partial aggregate, so a monitor
    holding much of the traffic is combined in every map task before the
    shuffle. ``salt_buckets > 1`` adds a hashed salt to that first aggregate
    and removes it in a second one, for engines or settings without partial
    aggregation; the result is the same.
    """
    return _road_totals(_monitor_counts(passes, areas, start, end, False, salt_buckets), False)


def top_roads(road_rows: DataFrame, top: int = 3, thresholds=FLOW_THRESHOLDS,
              by_date: bool = False) -> DataFrame:
    """The ``top`` roads per district name (and day), ties to the smaller road id."""
    part = (["date"] if by_date else []) + ["area_name"]
    w = Window.partitionBy(*part).orderBy(F.desc("car_count"), F.asc("road_id"))
    ranked = road_rows.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= top)
    return ranked.select(*part, "road_id", "car_count", "monitor_infos",
                         flow_level("car_count", thresholds).alias("flow_level"))


def area_top_roads(passes: DataFrame, areas: DataFrame, start: DateLike, end: DateLike,
                   top: int = 3, thresholds=FLOW_THRESHOLDS) -> DataFrame:
    """The three busiest roads per district name in a date range, graded."""
    return top_roads(road_flow(passes, areas, start, end), top, thresholds)


def area_top_roads_by_day(passes: DataFrame, areas: DataFrame, top: int = 3,
                          thresholds=FLOW_THRESHOLDS) -> DataFrame:
    """For each day, the three busiest roads per district name."""
    counts = _monitor_counts(passes, areas, None, None, True, 1)
    return top_roads(_road_totals(counts, True), top, thresholds, by_date=True)


def area_daily_flow(passes: DataFrame, areas: DataFrame) -> DataFrame:
    """Per district name and day: passes and distinct plates."""
    p = named_passes(passes, areas, "date", "car")
    return p.groupBy("area_name", "date").agg(F.count(F.lit(1)).alias("passes"),
                                              F.countDistinct("car").alias("cars"))


def pack_histogram(rows: DataFrame, keys: list[str], token_col: str,
                   out_col: str = "monitor_counts") -> DataFrame:
    """Per ``keys``, the packed weighted histogram of the tokens in ``token_col``.

    A token 'id=n' adds n to id and a bare 'id' adds 1; entries are sorted by
    id and joined by '|'. Packing a packed column again returns it unchanged.
    """
    exploded = PK.explode_tokens(rows.select(*keys, token_col), token_col, "_k", "_n")
    summed = exploded.groupBy(*keys, "_k").agg(F.sum("_n").alias("_n"))
    packed = PK.pack_sorted(F.collect_list(F.struct(F.col("_k").alias("k"),
                                                    F.col("_n").alias("n"))))
    return summed.groupBy(*keys).agg(packed.alias(out_col))


def group_concat_counts(passes: DataFrame) -> DataFrame:
    """Per district id and road, the packed 'monitor=n|...' histogram of passes."""
    p = unique_passes(passes.where(F.col("area_id").isNotNull() & F.col("road_id").isNotNull()),
                      "area_id", "road_id", "monitor_id")
    counts = p.groupBy("area_id", "road_id", "monitor_id").agg(F.count(F.lit(1)).alias("n"))
    packed = PK.pack_sorted(F.collect_list(F.struct(F.col("monitor_id").alias("k"),
                                                    F.col("n").alias("n"))))
    return counts.groupBy("area_id", "road_id").agg(packed.alias("monitor_counts"))


def unpack_monitor_counts(packed: DataFrame, packed_col: str = "monitor_counts") -> DataFrame:
    """One row per token of a packed histogram: monitor_id and its count n."""
    return PK.explode_tokens(packed, packed_col, "monitor_id", "n")
