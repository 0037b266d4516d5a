"""Table-level entry points: each takes a session and the folder holding the
tables (``<base>/<name>.parquet``) and returns the analysis as a DataFrame.

Analyses that belong to a task read the earliest task of their type whose
parameters they need are present. Streaming jobs read the feed as a stream
to its current end (``availableNow``) into a new folder under the shared
work folder, then return what landed.
"""

from __future__ import annotations

import datetime as dt
import secrets
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from roadlens.operators import (approx, cars, flow, forecast, health, ingest, matching, nightly, quality, repair,
                                roads, sharing, speeds, tracks, trips, whereabouts)
from roadlens.operators.common import DateLike, first_task_of_type, task_parameters
from roadlens.plans import tasks as TK
from roadlens.session import work_path
from roadlens.sources.sinks import write_by_date
from roadlens.sources.tables import Tables
from roadlens.streaming import feed as SF
from roadlens.streaming import jobs as SJ


def _t(spark: SparkSession, base: str) -> Tables:
    return Tables(spark, base)


def _task(t: Tables, kind: str, *needs: str) -> int:
    return first_task_of_type(t.tasks, kind, *needs)


def _run_dir(spark: SparkSession, name: str) -> str:
    return work_path(spark, "roadlens", name, uuid.uuid4().hex)


# --- monitors and flow -----------------------------------------------------

def monitor_flow(spark: SparkSession, base: str) -> DataFrame:
    return flow.monitor_flow(_t(spark, base).passes)


def flow_by_time_bucket(spark: SparkSession, base: str, bucket: str = "5 minutes") -> DataFrame:
    return flow.flow_by_time_bucket(_t(spark, base).passes, bucket)


def monitor_peak_hours(spark: SparkSession, base: str) -> DataFrame:
    return flow.monitor_peak_hours(_t(spark, base).passes)


def speed_bands(spark: SparkSession, base: str) -> DataFrame:
    return flow.speed_bands(_t(spark, base).passes)


def speeding_passes(spark: SparkSession, base: str) -> DataFrame:
    return flow.speeding_passes(_t(spark, base).passes)


def top_monitors_by_day(spark: SparkSession, base: str) -> DataFrame:
    return flow.top_monitors_by_day(_t(spark, base).passes, 5)


def monitor_daily_trend(spark: SparkSession, base: str) -> DataFrame:
    return flow.monitor_daily_trend(_t(spark, base).passes)


def road_speed_profile(spark: SparkSession, base: str) -> DataFrame:
    return flow.road_speed_profile(_t(spark, base).passes)


def monitor_speed_anomalies(spark: SparkSession, base: str, threshold: float = 30) -> DataFrame:
    return speeds.monitor_speed_anomalies(_t(spark, base).passes, threshold)


def congestion_spells(spark: SparkSession, base: str, limit: float = 60,
                      min_intervals: int = 3) -> DataFrame:
    return speeds.congestion_spells(_t(spark, base).passes, limit, min_intervals)


def monitor_flow_forecast(spark: SparkSession, base: str,
                          cutoff: dt.date = dt.date(2024, 3, 23)) -> DataFrame:
    return forecast.monitor_flow_forecast(_t(spark, base).passes, cutoff)


def distinct_cars(spark: SparkSession, base: str,
                  monitors: Sequence[str] = ("0000", "0001", "0002", "0003"),
                  start: DateLike = None, end: DateLike = None) -> DataFrame:
    return matching.distinct_cars(_t(spark, base).passes, start, end, list(monitors))


def passes_at_monitors(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return TK.passes_at_route_monitors(
        t, _task(t, TK.MONITOR_FLOW, "start_date", "end_date", "route"))


def top_monitors(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return TK.top_monitors(t, _task(t, TK.MONITOR_FLOW, "top_num"))


def speeding_monitor_details(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return TK.speeding_monitor_details(t, _task(t, TK.MONITOR_FLOW, "top_num"))


def top_speeding_monitors(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return TK.top_speeding_monitors(t, _task(t, TK.MONITOR_FLOW, "top_num"))


def top_speed_details(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return TK.top_speed_details(t, _task(t, TK.MONITOR_FLOW, "top_num"))


# --- roads and districts ---------------------------------------------------

def road_flow(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return roads.road_flow(t.passes, t.areas)


def salted_road_flow(spark: SparkSession, base: str, salt_buckets: int = 16) -> DataFrame:
    """``road_flow`` computed with a hashed salt in its first aggregate."""
    t = _t(spark, base)
    return roads.road_flow(t.passes, t.areas, salt_buckets=salt_buckets)


def road_monitor_flow(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return roads.road_monitor_flow(t.passes, t.areas)


def area_top_roads(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return TK.area_top_roads(t, _task(t, TK.AREA_TOP_ROAD, "start_date", "end_date"))


def area_top_roads_by_day(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return roads.area_top_roads_by_day(t.passes, t.areas)


def area_daily_flow(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return roads.area_daily_flow(t.passes, t.areas)


def group_concat_counts(spark: SparkSession, base: str) -> DataFrame:
    return roads.group_concat_counts(_t(spark, base).passes)


def unpack_monitor_counts(spark: SparkSession, base: str) -> DataFrame:
    return roads.unpack_monitor_counts(roads.group_concat_counts(_t(spark, base).passes))


# --- camera health ---------------------------------------------------------

def camera_status(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return health.camera_status(t.passes, t.registry)


def silent_cameras(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return health.silent_cameras(t.passes, t.registry)


def monitor_health(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return health.monitor_health(t.passes, t.registry)


def monitor_state_report(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return TK.monitor_state_report(t, _task(t, TK.MONITOR_FLOW, "start_date", "end_date"))


def derive_camera_registry(spark: SparkSession, base: str) -> DataFrame:
    return health.derive_camera_registry(_t(spark, base).passes)


def unregistered_cameras(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return health.unregistered_cameras(t.passes, t.registry)


def camera_silent_days(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return health.camera_silent_days(t.passes, t.registry)


def camera_outage_spans(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return health.camera_outage_spans(t.passes, t.registry)


# --- data quality ----------------------------------------------------------

def duplicate_pass_report(spark: SparkSession, base: str) -> DataFrame:
    return quality.duplicate_pass_report(_t(spark, base).passes)


def misdated_passes(spark: SparkSession, base: str) -> DataFrame:
    return quality.misdated_passes(_t(spark, base).passes)


def clean_pass_table(spark: SparkSession, base: str) -> DataFrame:
    """The clean pass table, written partitioned by date."""
    return write_by_date(repair.clean_passes(_t(spark, base).passes), _run_dir(spark, "clean_pass_table"))


def complete_pass_locations(spark: SparkSession, base: str) -> DataFrame:
    """The pass table with districts and roads filled in, written partitioned by date."""
    t = _t(spark, base)
    return write_by_date(repair.complete_locations(t.passes, t.areas), _run_dir(spark, "complete_pass_locations"))


def shareable_passes(spark: SparkSession, base: str, secret: str | None = None, min_cars: int = 5) -> DataFrame:
    """The passes to publish, written as a table of their own; without ``secret``, a new random one is used."""
    path = _run_dir(spark, "shareable_passes")
    # Tokens are most of the table; as hex texts they take half the space in this format.
    sharing.shareable_passes(_t(spark, base).passes, secret or secrets.token_hex(32), min_cars) \
        .write.parquet(path, compression="zstd")
    return spark.read.parquet(path)


def task_params(spark: SparkSession, base: str) -> DataFrame:
    return task_parameters(_t(spark, base).tasks)


# --- vehicles ----------------------------------------------------------------

def car_daily_summary(spark: SparkSession, base: str) -> DataFrame:
    return cars.car_daily_summary(_t(spark, base).passes)


def new_cars_by_day(spark: SparkSession, base: str) -> DataFrame:
    return cars.new_cars_by_day(_t(spark, base).passes)


def top_cars_by_passes(spark: SparkSession, base: str) -> DataFrame:
    return cars.top_cars_by_passes(_t(spark, base).passes, 100)


def repeat_speeders(spark: SparkSession, base: str) -> DataFrame:
    return cars.repeat_speeders(_t(spark, base).passes)


def approx_distinct_cars(spark: SparkSession, base: str) -> DataFrame:
    return approx.approx_distinct_cars(_t(spark, base).passes)


def speed_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return approx.speed_quantiles(_t(spark, base).passes)


def car_resting_places(spark: SparkSession, base: str, min_rest: int = whereabouts.MIN_REST) -> DataFrame:
    return whereabouts.car_resting_places(_t(spark, base).passes, min_rest)


def monitor_coverage(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    return whereabouts.monitor_coverage(_t(spark, base).passes, n)


def reach_times(spark: SparkSession, base: str, start: str = "0007", min_uses: int = 5) -> DataFrame:
    return whereabouts.reach_times(_t(spark, base).passes, start, min_uses)


def next_monitor_forecast(spark: SparkSession, base: str, cutoff: dt.date = dt.date(2024, 3, 23)) -> DataFrame:
    return whereabouts.next_monitor_forecast(_t(spark, base).passes, cutoff)


# --- tracks and routes -------------------------------------------------------

def car_tracks(spark: SparkSession, base: str) -> DataFrame:
    return tracks.car_tracks(_t(spark, base).passes)


def daily_car_tracks(spark: SparkSession, base: str) -> DataFrame:
    return tracks.daily_car_tracks(_t(spark, base).passes)


def pass_gaps(spark: SparkSession, base: str) -> DataFrame:
    return tracks.pass_gaps(_t(spark, base).passes)


def monitor_transition_counts(spark: SparkSession, base: str) -> DataFrame:
    return tracks.monitor_transition_counts(_t(spark, base).passes)


def origin_destination_counts(spark: SparkSession, base: str) -> DataFrame:
    return tracks.origin_destination_counts(_t(spark, base).passes)


def route_prefix_counts(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return TK.route_prefix_counts(
        t, _task(t, TK.ONE_STEP_CONVERT, "start_date", "end_date", "route"))


def route_conversion(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return TK.route_conversion(t, _task(t, TK.ONE_STEP_CONVERT, "start_date", "end_date", "route"))


def route_travel_times(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return TK.route_travel_times(
        t, _task(t, TK.ONE_STEP_CONVERT, "start_date", "end_date", "route"))


def route_conversion_all_tasks(spark: SparkSession, base: str) -> DataFrame:
    return TK.route_conversion_all_tasks(_t(spark, base))


def car_trips(spark: SparkSession, base: str, max_gap: int = trips.MAX_GAP) -> DataFrame:
    return trips.car_trips(_t(spark, base).passes, max_gap)


def frequent_routes(spark: SparkSession, base: str, min_cars: int = 10) -> DataFrame:
    return trips.frequent_routes(_t(spark, base).passes, min_cars)


# --- matching ------------------------------------------------------------------

def area_time_matches(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return TK.area_time_matches(t, _task(t, TK.MONITOR_FLOW, "start_date", "end_date"))


def cars_in_both_zones(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return TK.cars_in_both_zones(t, _task(t, TK.MONITOR_FLOW, "start_date", "end_date"))


def zone_overlap_matrix(spark: SparkSession, base: str) -> DataFrame:
    return matching.zone_overlap_matrix(_t(spark, base).passes)


def suspect_cloned_plates(spark: SparkSession, base: str) -> DataFrame:
    return matching.suspect_cloned_plates(_t(spark, base).passes)


def cars_per_five_minutes(spark: SparkSession, base: str) -> DataFrame:
    return matching.cars_per_five_minutes(_t(spark, base).passes)


def companion_cars(spark: SparkSession, base: str) -> DataFrame:
    return matching.companion_cars(_t(spark, base).passes, 2)


def sample_cars_by_hour(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return TK.sample_cars_by_hour(
        t, _task(t, TK.EXTRACT_CAR, "start_date", "end_date", "extract_num"))


def sampled_car_details(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return TK.sampled_car_details(
        t, _task(t, TK.EXTRACT_CAR, "start_date", "end_date", "extract_num"))


# --- the feed ----------------------------------------------------------------

def ingest_pass_messages(spark: SparkSession, base: str) -> DataFrame:
    """Land the whole feed in a new pass table and quarantine and return what landed."""
    d = _run_dir(spark, "ingest_pass_messages")
    ingest.land_messages(_t(spark, base).messages, f"{d}/passes", f"{d}/quarantine")
    return ingest.landed(spark, f"{d}/passes", f"{d}/quarantine")


def late_message_counts(spark: SparkSession, base: str) -> DataFrame:
    return ingest.late_message_counts(_t(spark, base).messages)


def feed_quality_by_day(spark: SparkSession, base: str) -> DataFrame:
    return ingest.feed_quality_by_day(_t(spark, base).messages)


def feed_quality_by_producer_day(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return ingest.feed_quality_by_producer_day(t.messages, t.producers)


def merge_passes(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return ingest.merge_passes(t.passes, t.messages)


def nightly_monitor_report(spark: SparkSession, base: str) -> DataFrame:
    """The nightly run over a copy of the pass table, partitioned by date."""
    t = _t(spark, base)
    d = _run_dir(spark, "nightly_monitor_report")
    t.passes.write.partitionBy("date").parquet(f"{d}/passes")
    return nightly.nightly_monitor_report(spark, f"{d}/passes", t.messages, t.registry, f"{d}/quarantine",
                                          f"{d}/report")


def run_task(spark: SparkSession, base: str) -> DataFrame:
    """Run the earliest district road-ranking task and return what it wrote."""
    t = _t(spark, base)
    task_id = _task(t, TK.AREA_TOP_ROAD, "start_date", "end_date")
    return TK.run_task(spark, t, task_id, _run_dir(spark, "run_task"))


def run_new_tasks(spark: SparkSession, base: str) -> DataFrame:
    """Run every new task of the task table and return how each one ended."""
    return TK.run_new_tasks(spark, _t(spark, base), _run_dir(spark, "run_new_tasks"))


def _feed(spark: SparkSession, base: str) -> DataFrame:
    return SF.file_feed(spark, _t(spark, base).path("pass_messages"))


def live_road_state(spark: SparkSession, base: str, length: int = 5) -> DataFrame:
    d = _run_dir(spark, "live_road_state")
    SJ.run_to_end(SJ.start_window_totals(_feed(spark, base), f"{d}/roadrealtimeanalyze",
                                         f"{d}/checkpoint", length, available_now=True))
    return SJ.live_road_state(SJ.window_totals(spark, f"{d}/roadrealtimeanalyze"))


def stream_window_totals(spark: SparkSession, base: str, length: int = 5,
                         slide: int = 5) -> DataFrame:
    d = _run_dir(spark, "stream_window_totals")
    SJ.run_to_end(SJ.start_window_totals(_feed(spark, base), f"{d}/totals", f"{d}/checkpoint",
                                         length, slide, available_now=True))
    return SJ.window_totals(spark, f"{d}/totals")


def stream_area_flow(spark: SparkSession, base: str) -> DataFrame:
    d = _run_dir(spark, "stream_area_flow")
    SJ.run_to_end(SJ.start_area_flow(_feed(spark, base), f"{d}/partials", f"{d}/checkpoint",
                                     available_now=True))
    return SJ.area_flow(spark, f"{d}/partials")


def stream_speeding_alerts(spark: SparkSession, base: str) -> DataFrame:
    d = _run_dir(spark, "stream_speeding_alerts")
    SJ.run_to_end(SJ.start_speeding_alerts(_feed(spark, base), f"{d}/alerts", f"{d}/checkpoint",
                                           available_now=True))
    return spark.read.parquet(f"{d}/alerts")


def stream_dedup_messages(spark: SparkSession, base: str) -> DataFrame:
    d = _run_dir(spark, "stream_dedup_messages")
    SJ.run_to_end(SJ.start_dedup(_feed(spark, base), f"{d}/messages", f"{d}/checkpoint",
                                 available_now=True))
    return SJ.deduplicated(spark, f"{d}/messages")


def stream_land_passes(spark: SparkSession, base: str) -> DataFrame:
    d = _run_dir(spark, "stream_land_passes")
    SJ.run_to_end(SJ.start_landing(_feed(spark, base), f"{d}/passes", f"{d}/quarantine",
                                   f"{d}/checkpoint", available_now=True))
    return ingest.landed(spark, f"{d}/passes", f"{d}/quarantine")


def stream_monitor_outages(spark: SparkSession, base: str, max_silence: int = 6 * 3600) -> DataFrame:
    d = _run_dir(spark, "stream_monitor_outages")
    SJ.run_to_end(SJ.start_outages(_feed(spark, base), f"{d}/spans", f"{d}/checkpoint", max_silence,
                                   available_now=True))
    return SJ.outages(spark, f"{d}/spans", max_silence)


def stream_watchlist_sightings(spark: SparkSession, base: str,
                               plates: Sequence[str] | None = None) -> DataFrame:
    """Sightings of the cars in ``plates``, by default of all repeat speeders."""
    d = _run_dir(spark, "stream_watchlist_sightings")
    watched = repeat_speeders(spark, base) if plates is None else \
        spark.createDataFrame([(p,) for p in plates], "car string")
    SJ.run_to_end(SJ.start_watchlist(_feed(spark, base), watched, d, f"{d}/checkpoint", available_now=True))
    return SJ.sightings(spark, d)
