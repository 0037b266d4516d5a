"""Task-driven analyses.

A task row names an analysis (``task_type``) and its parameters as JSON. Each
function here reads one task, checks the parameters the analysis needs and
returns the analysis as a DataFrame; ``run_task`` also writes the outputs.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.operators import flow, health, matching, roads, sampling, tracks
from roadlens.operators.common import TaskError, load_task, require, task_parameters
from roadlens.session import kept
from roadlens.sources import sinks
from roadlens.sources.tables import Tables

# Task types and the analyses they name.
MONITOR_FLOW = "monitorFlow"
AREA_TOP_ROAD = "areaTopRoad"
ONE_STEP_CONVERT = "oneStepConvert"
WITH_THE_CAR = "withTheCar"
EXTRACT_CAR = "extractCar"
CAR_TRACK = "carTrack"

# What an analysis needs beside the date range that every task gives.
NEEDS = {MONITOR_FLOW: "top_num", ONE_STEP_CONVERT: "route", EXTRACT_CAR: "extract_num",
         AREA_TOP_ROAD: None, WITH_THE_CAR: None, CAR_TRACK: None}
MIN_SHARED = 2      # meetings that make two cars companions, where a task doesn't say
NEW, FINISHED, FAILED = "NEW", "FINISHED", "FAILED"


def area_top_roads(tables: Tables, task_id: int, areas: DataFrame | None = None,
                   **kwargs) -> DataFrame:
    task = load_task(tables.tasks, task_id)
    start, end = require(task, "start_date", "end_date")
    return roads.area_top_roads(tables.passes, tables.areas if areas is None else areas,
                                start, end, **kwargs)


def route_conversion(tables: Tables, task_id: int) -> DataFrame:
    task = load_task(tables.tasks, task_id)
    start, end, route = require(task, "start_date", "end_date", "route")
    return tracks.route_conversion(tables.passes, start, end, route)


def route_prefix_counts(tables: Tables, task_id: int) -> DataFrame:
    task = load_task(tables.tasks, task_id)
    start, end, route = require(task, "start_date", "end_date", "route")
    return tracks.route_prefix_counts(tables.passes, start, end, route)


def route_travel_times(tables: Tables, task_id: int) -> DataFrame:
    task = load_task(tables.tasks, task_id)
    start, end, route = require(task, "start_date", "end_date", "route")
    return tracks.route_travel_times(tables.passes, start, end, route)


def route_conversion_all_tasks(tables: Tables) -> DataFrame:
    """Route conversion rates of every route-conversion task with a date
    range and a route, computed together in one plan; other tasks are
    skipped."""
    routes = task_parameters(tables.tasks.where(F.col("task_type") == ONE_STEP_CONVERT)) \
        .where(F.col("start_date").isNotNull() & F.col("end_date").isNotNull()
               & (F.size(F.coalesce("route", F.array())) > 0))
    return tracks.conversion_rates(tracks.route_prefix_table(tables.passes, routes))


def monitor_state_report(tables: Tables, task_id: int,
                         include_silent_monitors: bool = False) -> DataFrame:
    task = load_task(tables.tasks, task_id)
    start, end = require(task, "start_date", "end_date")
    return health.monitor_state_report(tables.passes, tables.registry, start, end, task_id,
                                       include_silent_monitors)


def top_monitors(tables: Tables, task_id: int) -> DataFrame:
    task = load_task(tables.tasks, task_id)
    (n,) = require(task, "top_num")
    return flow.top_monitors(tables.passes, n, task_id)


def top_speeding_monitors(tables: Tables, task_id: int, ascending: bool = False) -> DataFrame:
    task = load_task(tables.tasks, task_id)
    (n,) = require(task, "top_num")
    return flow.top_speeding_monitors(tables.passes, n, ascending) \
        .select(F.lit(task_id).cast("long").alias("task_id"), "monitor_id", "speeding")


def speeding_monitor_details(tables: Tables, task_id: int, ascending: bool = False) -> DataFrame:
    task = load_task(tables.tasks, task_id)
    (n,) = require(task, "top_num")
    return flow.speeding_monitor_details(tables.passes, task_id, n, ascending)


def top_speed_details(tables: Tables, task_id: int, ascending: bool = False) -> DataFrame:
    task = load_task(tables.tasks, task_id)
    (n,) = require(task, "top_num")
    return flow.top_speed_details(tables.passes, task_id, n, ascending)


def area_time_matches(tables: Tables, task_id: int, area_a: str = "01", area_b: str = "02",
                      gap: int = 3600) -> DataFrame:
    task = load_task(tables.tasks, task_id)
    start, end = require(task, "start_date", "end_date")
    return matching.area_time_matches(tables.passes, start, end, area_a, area_b, gap)


def cars_in_both_zones(tables: Tables, task_id: int, zone_a=None, zone_b=None) -> DataFrame:
    task = load_task(tables.tasks, task_id)
    start, end = require(task, "start_date", "end_date")
    return matching.cars_in_both_zones(tables.passes, start, end, zone_a, zone_b)


def sample_cars_by_hour(tables: Tables, task_id: int, seed: int = 0) -> DataFrame:
    task = load_task(tables.tasks, task_id)
    start, end, n = require(task, "start_date", "end_date", "extract_num")
    return sampling.sample_cars_by_hour(tables.passes, start, end, n, seed)


def sampled_car_details(tables: Tables, task_id: int, seed: int = 0,
                        sample: DataFrame | None = None) -> DataFrame:
    """The passes of the cars in ``sample``, by default the task's sample by hour."""
    task = load_task(tables.tasks, task_id)
    start, end, n = require(task, "start_date", "end_date", "extract_num")
    return sampling.sampled_car_details(tables.passes, start, end, n, seed, sample)


def passes_at_route_monitors(tables: Tables, task_id: int) -> DataFrame:
    """All passes in a task's date range at the monitors of its route."""
    task = load_task(tables.tasks, task_id)
    start, end, route = require(task, "start_date", "end_date", "route")
    return flow.passes_at_monitors(tables.passes, start, end, route)


log = logging.getLogger(__name__)


@dataclass
class Output:
    name: str
    kind: str
    target: str
    frame: DataFrame


def _write(out: Output) -> None:
    if out.kind == "text":
        sinks.write_text(out.frame, out.target)
    elif out.kind == "table":
        name, _, path = out.target.partition("@")
        sinks.replace_table(out.frame, name, path or None)
    elif out.kind == "rows":
        out.frame.drop("task_id").write.mode("overwrite").parquet(out.target)
    else:
        raise ValueError(out.kind)


def task_outputs(tables: Tables, task_id: int, out_dir: str, result_database: str = "result",
                 areas: DataFrame | None = None) -> list[Output]:
    """The outputs the task's analysis produces, not yet written.

    Result tables that many tasks share (monitor_state, topn_monitor_car_count,
    topn_monitor_detail_info, top10_speed_detail) are Parquet folders under
    ``out_dir``, partitioned by ``task_id``: a task that runs again replaces its own
    rows and no others. ``areas`` gives the districts, for example from
    ``sources.jdbc.read_areas``; by default they come from the tables.
    """
    rows = tables.tasks.where(F.col("task_id") == F.lit(task_id)).select("task_type") \
        .limit(1).collect()
    if not rows:
        raise TaskError(f"task {task_id} does not exist")
    kind = rows[0]["task_type"]
    out_dir = out_dir.rstrip("/")
    base = f"{out_dir}/task_{task_id}"
    task = load_task(tables.tasks, task_id)

    def shared(name: str, frame: DataFrame) -> Output:
        return Output(name, "rows", f"{out_dir}/{name}/task_id={task_id}", frame)

    if kind == MONITOR_FLOW:
        outs = [shared("monitor_state", monitor_state_report(tables, task_id)),
                Output("area_time_matches", "text", f"{base}/area_time_matches",
                       area_time_matches(tables, task_id))]
        if task.get("top_num") is not None:
            outs += [shared("topn_monitor_car_count", top_monitors(tables, task_id)),
                     shared("topn_monitor_detail_info", speeding_monitor_details(tables, task_id)),
                     shared("top10_speed_detail", top_speed_details(tables, task_id))]
        return outs
    if kind == AREA_TOP_ROAD:
        frame = area_top_roads(tables, task_id, areas)
        return [Output("area_top_roads", "text", f"{base}/area_top_roads", frame),
                Output("areaTop3Road", "table",
                       f"{result_database}.areaTop3Road@{base}/tables/areaTop3Road", frame)]
    if kind == ONE_STEP_CONVERT:
        return [Output("route_conversion", "text", f"{base}/route_conversion",
                       route_conversion(tables, task_id))]
    if kind == WITH_THE_CAR:
        start, end = require(task, "start_date", "end_date")
        return [Output("companion_cars", "text", f"{base}/companion_cars",
                       matching.companion_cars(tables.passes, task["min_shared"] or MIN_SHARED, start, end))]
    if kind == EXTRACT_CAR:
        sample = kept(sample_cars_by_hour(tables, task_id))
        return [Output("sample_cars_by_hour", "text", f"{base}/sample_cars_by_hour", sample),
                Output("sampled_car_details", "text", f"{base}/sampled_car_details",
                       sampled_car_details(tables, task_id, sample=sample))]
    if kind == CAR_TRACK:
        start, end = require(task, "start_date", "end_date")
        return [Output("daily_car_tracks", "text", f"{base}/daily_car_tracks",
                       tracks.daily_car_tracks(tables.passes, start, end))]
    raise TaskError(f"task {task_id} has unknown type {kind}")


def _written_rows(spark: SparkSession, out: Output) -> int:
    """Rows of an output as stored, read back from where it was written."""
    if out.kind == "text":
        return spark.read.text(out.target).count()
    if out.kind == "table":
        return spark.table(out.target.partition("@")[0]).count()
    return spark.read.parquet(out.target).count()


def run_task(spark: SparkSession, tables: Tables, task_id: int, out_dir: str,
             result_database: str = "result", areas: DataFrame | None = None) -> DataFrame:
    """Run the analysis a task names and write its outputs.

    Returns one row per output written: (task_id, task_type, output, target,
    rows), ``rows`` being read back from the written output. Running a task again
    replaces everything it wrote before.
    """
    outs = task_outputs(tables, task_id, out_dir, result_database, areas)
    kind = tables.tasks.where(F.col("task_id") == F.lit(task_id)).select("task_type") \
        .first()["task_type"]
    written = []
    for out in outs:
        _write(out)
        written.append((task_id, kind, out.name, out.target, _written_rows(spark, out)))
    return spark.createDataFrame(
        written, "task_id bigint, task_type string, output string, target string, rows bigint")


def missing_parameters(tasks: DataFrame) -> DataFrame:
    """Each task with the sorted names of the parameters its analysis needs and lacks.

    An empty route and a count below 1 are missing too.
    """
    given = {"start_date": F.col("start_date").isNotNull(), "end_date": F.col("end_date").isNotNull(),
             "top_num": F.col("top_num") >= 1, "extract_num": F.col("extract_num") >= 1,
             "route": F.size(F.coalesce("route", F.array())) > 0}
    checks = [F.when(~F.coalesce(given[name], F.lit(False)), F.lit(name)) for name in ("start_date", "end_date")]
    checks += [F.when((F.col("task_type") == kind) & ~F.coalesce(given[name], F.lit(False)), F.lit(name))
               for kind, name in NEEDS.items() if name]
    return task_parameters(tasks).select("task_id", "task_type",
                                         F.sort_array(F.array_compact(F.array(*checks))).alias("missing"))


def run_new_tasks(spark: SparkSession, tables: Tables, out_dir: str, result_database: str = "result",
                  areas: DataFrame | None = None) -> DataFrame:
    """Run every task whose status is NEW and record how each one ended.

    A task fails if its type is unknown or a parameter it needs is missing; then it
    stores nothing. One that breaks off with an error fails too, and the error goes
    to the log; it never stops the others. Its status, start and finish
    time replace its row in ``out_dir/task_status``. Returns (task_id, task_type,
    task_status, missing), one row per task taken. Task rows are requests made by
    people, so they are read to the driver and run in the order of their ids.
    """
    ended = []
    new = tables.tasks.where(F.col("task_status") == NEW)
    for task in missing_parameters(new).orderBy("task_id").collect():
        started = dt.datetime.now(dt.timezone.utc)
        status = FAILED if task.missing or task.task_type not in NEEDS else FINISHED
        if status == FINISHED:
            try:
                run_task(spark, tables, task.task_id, out_dir, result_database, areas)
            except Exception:
                log.exception("task %s broke off", task.task_id)
                status = FAILED
        row = spark.createDataFrame([(status, started, dt.datetime.now(dt.timezone.utc))],
                                    "task_status string, start_time timestamp, finish_time timestamp")
        row.coalesce(1).write.mode("overwrite").parquet(f"{out_dir.rstrip('/')}/task_status/task_id={task.task_id}")
        ended.append((task.task_id, task.task_type, status, task.missing))
    return spark.createDataFrame(
        ended, "task_id bigint, task_type string, task_status string, missing array<string>")
