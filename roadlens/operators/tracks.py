"""Vehicle tracks: each car's passes in time order, and what follows from
them (gaps, monitor-to-monitor transitions, route prefixes and route
conversion rates, first and last monitors of the day).

A track orders a car's passes by ``action_time`` then ``pass_id``. A window
over each car would put all passes of a busy plate (or of a junk plate shared
by many vehicles) into one task. Instead ``sequence_positions`` numbers each
car's passes exactly with bounded work per task: it cuts the timeline into
hourly chunks, ranks passes inside each (car, hour) chunk, and adds the number
of the car's passes in earlier chunks, found by a running sum over the small
per-chunk counts. Neighbours in a track are then equi-joins on (car, pos), which
hash-partition evenly however hot a plate is.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadlens.functions.numbers import ratio_half_up
from roadlens.operators.common import DateLike, in_dates, unique_passes

CHUNK_SECONDS = 3600


def track_passes(passes: DataFrame, start: DateLike = None, end: DateLike = None,
                 *columns: str) -> DataFrame:
    """Unique passes with a plate, in range, with the columns tracks need."""
    p = in_dates(passes, start, end).where(F.col("car").isNotNull())
    return unique_passes(p, "car", "action_time", "monitor_id", *columns)


def sequence_positions(p: DataFrame, chunk_seconds: int = CHUNK_SECONDS,
                       carry: tuple[str, ...] = (), keys: tuple[str, ...] = ("car",)) -> DataFrame:
    """Add ``pos``, the 1-based place of each pass in its car's track, and
    ``prev_<c>`` for each column ``c`` in ``carry``: that column of the car's
    previous pass (NULL for its first pass).

    One window over (car, chunk) ranks the passes, counts the chunk and looks
    back one row inside it. A second window runs over the per-car list of
    non-empty chunks (at most one row per hour of the span, however many
    passes a plate has) and gives each chunk its offset and the last pass
    of the chunk before it. The big side is joined back on (car, chunk), the
    partitioning it already has.
    """
    carry, keys = tuple(carry), list(keys)
    p = p.withColumn("_chunk", F.floor(F.unix_seconds("action_time") / F.lit(chunk_seconds)))
    w = Window.partitionBy(*keys, "_chunk").orderBy("action_time", "pass_id")
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ranked = p.select("*", F.row_number().over(w).alias("_rn"),
                      F.count(F.lit(1)).over(whole).alias("_n"),
                      *[F.lag(c).over(w).alias(f"_lag_{c}") for c in carry])
    last_cols = [F.struct(*[F.col(c) for c in carry]).alias("_last")] if carry else []
    ends = ranked.where(F.col("_rn") == F.col("_n")).select(*keys, "_chunk", "_n", *last_cols)
    by_chunk = Window.partitionBy(*keys).orderBy("_chunk")
    chunks = ends.select(
        *keys, "_chunk",
        F.coalesce(F.sum("_n").over(by_chunk.rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"),
        *([F.lag("_last").over(by_chunk).alias("_prev_last")] if carry else []))
    joined = ranked.join(chunks, [*keys, "_chunk"])
    prev = [F.when(F.col("_rn") == 1, F.col("_prev_last").getField(c))
            .otherwise(F.col(f"_lag_{c}")).alias(f"prev_{c}") for c in carry]
    keep = [c for c in p.columns if c != "_chunk"]
    return joined.select(*keep, (F.col("_offset") + F.col("_rn")).cast("long").alias("pos"), *prev)


def pass_gaps(passes: DataFrame) -> DataFrame:
    """Each pass with the same car's previous pass and the seconds since it."""
    seq = sequence_positions(track_passes(passes),
                             carry=("pass_id", "monitor_id", "action_time"))
    gap = (F.unix_seconds("action_time") - F.unix_seconds("prev_action_time")).cast("long")
    return seq.select("pass_id", "car", "action_time", "monitor_id", "prev_pass_id",
                      "prev_monitor_id", gap.alias("gap_seconds"))


def monitor_transition_counts(passes: DataFrame, start: DateLike = None,
                              end: DateLike = None) -> DataFrame:
    """Per (from, to) monitor: consecutive-pass transitions and mean gap."""
    seq = sequence_positions(track_passes(passes, start, end),
                             carry=("monitor_id", "action_time"))
    steps = seq.where(F.col("prev_action_time").isNotNull())
    gap = F.unix_seconds("action_time") - F.unix_seconds("prev_action_time")
    return steps.groupBy(F.col("prev_monitor_id").alias("from_monitor"),
                         F.col("monitor_id").alias("to_monitor")) \
        .agg(F.count(F.lit(1)).alias("transitions"), F.avg(gap).alias("avg_gap_seconds"))


ROUTE_COLUMNS = ["task_id", "start_date", "end_date", "route"]


def route_table(spark, start: DateLike, end: DateLike, route: list[str],
                task_id: int = 0) -> DataFrame:
    """A one-row route table for ``route_prefix_table``; an open end of the
    date range reads as unbounded."""
    def as_date(v):
        return v if v is None or isinstance(v, dt.date) else dt.date.fromisoformat(str(v))
    return spark.createDataFrame(
        [(task_id, as_date(start), as_date(end), list(route))],
        "task_id bigint, start_date date, end_date date, route array<string>")


def route_prefix_table(passes: DataFrame, routes: DataFrame) -> DataFrame:
    """For every route of ``routes`` (task_id, start_date, end_date, route):
    one row per step i = 1..k with ``occurrences``, the number of positions
    in the vehicle tracks of that date range where route[0:i] occurs as
    consecutive monitors (overlaps counted; zero counts kept). Routes may have
    any length, and either end of a date range may be open.

    All routes run in one plan. Route rows are task parameters, a handful of
    rows, so they are read to the driver: their overall date span becomes a
    filter pushed into the scan, and with several routes each pass is paired
    with the routes whose range holds its date, without a join. Tracks are numbered per (task, car); a
    pass at position p whose monitor is route[j] votes for a match starting
    at p - j; per (task, car, start) the steps 0, 1, 2, ... without a gap are
    the longest prefix matched there. No track is materialised.
    """
    spark = passes.sparkSession
    rows = [r for r in routes.select(*ROUTE_COLUMNS).collect()
            if r.route]
    route_df = spark.createDataFrame([(r.task_id, list(r.route)) for r in rows],
                                     "task_id bigint, route array<string>")
    steps = route_df.select("task_id", "route",
                            F.explode(F.sequence(F.lit(1), F.size("route"))).alias("step"))
    live = [r for r in rows if r.start_date is None or r.end_date is None
            or r.start_date <= r.end_date]
    if len(live) == 1:
        scoped = track_passes(passes, live[0].start_date, live[0].end_date, "date") \
            .withColumn("task_id", F.lit(live[0].task_id).cast("long"))
    else:
        starts, ends = [r.start_date for r in live], [r.end_date for r in live]
        p = track_passes(passes, None if None in starts else min(starts, default=None),
                         None if None in ends else max(ends, default=None), "date")
        ranges = F.array(*[F.struct(F.lit(r.task_id).cast("long").alias("task_id"),
                                    F.lit(str(r.start_date or dt.date.min)).cast("date").alias("first"),
                                    F.lit(str(r.end_date or dt.date.max)).cast("date").alias("last")) for r in live])
        scoped = p.withColumn("task_id", F.explode(F.filter(
            ranges, lambda r: F.col("date").between(r["first"], r["last"]))["task_id"])) if live \
            else p.where(F.lit(False)).withColumn("task_id", F.lit(None).cast("long"))
    pos = sequence_positions(scoped.drop("date"), keys=("task_id", "car"))
    if len(live) == 1:
        with_route = pos.withColumn("route", F.array(*[F.lit(m) for m in live[0].route]))
    else:
        with_route = pos.join(F.broadcast(route_df), "task_id")
    on_route = with_route.where(F.array_contains("route", F.col("monitor_id")))
    js = F.filter(F.sequence(F.lit(0), F.size("route") - 1),
                  lambda j: F.element_at("route", j + 1) == F.col("monitor_id"))
    votes = on_route.select("task_id", "car", "pos", F.explode(js).alias("j"))
    matched = votes.groupBy("task_id", "car", (F.col("pos") - F.col("j")).alias("start")) \
        .agg(F.sort_array(F.collect_set("j")).alias("js"))
    runs = matched.select("task_id", F.size(F.filter("js", lambda j, i: j == i)).alias("run"))
    per_run = runs.where(F.col("run") > 0).groupBy("task_id", "run") \
        .agg(F.count(F.lit(1)).alias("n"))
    per_step = per_run.select("task_id", "n", F.explode(F.sequence(F.lit(1), F.col("run")))
                              .alias("step")).groupBy("task_id", "step").agg(F.sum("n").alias("n"))
    counted = steps.join(per_step, ["task_id", "step"], "left").select(
        "task_id", "route", "step", F.coalesce("n", F.lit(0)).cast("long").alias("occurrences"))
    return counted.select("task_id", F.col("step").cast("int").alias("step"),
                          F.array_join(F.slice("route", 1, F.col("step")), ",")
                          .alias("route_prefix"), "occurrences")


def conversion_rates(prefix_counts: DataFrame) -> DataFrame:
    """Per task and step i >= 2 with n_(i-1) > 0 and n_i > 0: the share
    n_i / n_(i-1), rounded half up to 2 places."""
    w = Window.partitionBy("task_id").orderBy("step")
    with_prev = prefix_counts.withColumn("_prev", F.lag("occurrences").over(w))
    return with_prev.where((F.col("_prev") > 0) & (F.col("occurrences") > 0)).select(
        "task_id", "route_prefix",
        ratio_half_up(F.col("occurrences"), F.col("_prev")).alias("rate"))


def route_prefix_counts(passes: DataFrame, start: DateLike, end: DateLike,
                        route: list[str]) -> DataFrame:
    """For i = 1..k: how often route[0:i] occurs consecutively in tracks."""
    if not route:
        raise ValueError("a route needs at least one monitor")
    routes = route_table(passes.sparkSession, start, end, route)
    return route_prefix_table(passes, routes).select("step", "route_prefix", "occurrences")


def route_conversion(passes: DataFrame, start: DateLike, end: DateLike,
                     route: list[str]) -> DataFrame:
    """Share of occurrences of each route prefix that go on one more step,
    rounded half up to 2 places; steps with a zero count give no row."""
    if not route:
        raise ValueError("a route needs at least one monitor")
    routes = route_table(passes.sparkSession, start, end, route)
    return conversion_rates(route_prefix_table(passes, routes)).select("route_prefix", "rate")


def route_travel_times(passes: DataFrame, start: DateLike, end: DateLike,
                       route: list[str]) -> DataFrame:
    """For each step i of a route (route[i-1] to route[i]): the transitions,
    i.e. consecutive passes of one car going from the first monitor straight
    to the second, and the minimum, mean and maximum seconds they took.
    Steps without transitions keep a row with 0 and NULL times."""
    if len(route) < 2:
        raise ValueError("a route needs at least two monitors")
    spark = passes.sparkSession
    steps = F.broadcast(spark.createDataFrame(
        [(i, a, b) for i, (a, b) in enumerate(zip(route, route[1:]), start=1)],
        "step int, from_monitor string, to_monitor string"))
    seq = sequence_positions(track_passes(passes, start, end),
                             carry=("monitor_id", "action_time"))
    moves = seq.where(F.col("prev_monitor_id").isin(list(set(route[:-1])))
                      & F.col("monitor_id").isin(list(set(route[1:])))).select(
        F.col("prev_monitor_id").alias("from_monitor"), F.col("monitor_id").alias("to_monitor"),
        (F.unix_seconds("action_time") - F.unix_seconds("prev_action_time")).alias("gap"))
    per_step = moves.join(steps, ["from_monitor", "to_monitor"]).groupBy("step").agg(
        F.count(F.lit(1)).alias("transitions"), F.min("gap").alias("min_seconds"),
        F.avg("gap").alias("avg_seconds"), F.max("gap").alias("max_seconds"))
    return steps.join(per_step, "step", "left").select(
        "step", "from_monitor", "to_monitor",
        F.coalesce("transitions", F.lit(0)).cast("long").alias("transitions"),
        F.col("min_seconds").cast("long"), "avg_seconds", F.col("max_seconds").cast("long"))


def _ordered_monitors(group_cols: list[str], p: DataFrame,
                      chunk_seconds: int = CHUNK_SECONDS) -> DataFrame:
    """Per group, the monitors of its passes ordered by (action_time, pass_id).

    Passes are sorted inside (group, hour) chunks first, in parallel; each
    group then only concatenates its sorted chunk arrays in chunk order.
    """
    chunk = F.floor(F.unix_seconds("action_time") / F.lit(chunk_seconds)).alias("_chunk")
    ordered = F.sort_array(F.collect_list(F.struct("action_time", "pass_id", "monitor_id")))
    pieces = p.groupBy(*group_cols, chunk).agg(
        F.transform(ordered, lambda s: s.getField("monitor_id")).alias("_m"))
    joined = F.sort_array(F.collect_list(F.struct("_chunk", "_m")))
    return pieces.groupBy(*group_cols).agg(
        F.flatten(F.transform(joined, lambda c: c.getField("_m"))).alias("track"))


def car_tracks(passes: DataFrame, start: DateLike = None, end: DateLike = None) -> DataFrame:
    """One row per car: its monitors in time order, and their number.

    The output holds each car's whole track in one row, so a plate's track
    must fit in one task (its sorting is spread over hourly chunks);
    ``route_prefix_counts``, ``pass_gaps`` and ``monitor_transition_counts``
    answer track questions without building tracks.
    """
    tracks = _ordered_monitors(["car"], track_passes(passes, start, end, "pass_id"))
    return tracks.select("car", "track", F.size("track").cast("long").alias("passes"))


def daily_car_tracks(passes: DataFrame, start: DateLike = None, end: DateLike = None,
                     cars: list[str] | None = None) -> DataFrame:
    """One row per day and car: its monitors in time order, also as text."""
    p = track_passes(passes, start, end, "date")
    if cars is not None:
        p = p.where(F.col("car").isin(list(cars)))
    tracks = _ordered_monitors(["date", "car"], p)
    return tracks.select("date", "car", "track", F.array_join("track", ",").alias("track_text"))


def origin_destination_counts(passes: DataFrame) -> DataFrame:
    """Car-days per (first monitor of the day, last monitor of the day)."""
    p = track_passes(passes, None, None, "date")
    key = F.struct("action_time", "pass_id", "monitor_id")
    days = p.groupBy("car", "date").agg(F.min(key).alias("o"), F.max(key).alias("d"))
    return days.groupBy(F.col("o.monitor_id").alias("origin_monitor"),
                        F.col("d.monitor_id").alias("destination_monitor")) \
        .agg(F.count(F.lit(1)).alias("car_days"))
