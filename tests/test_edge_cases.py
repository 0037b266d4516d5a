"""Hand-checked answers on a nine-pass fixture with ties, boundary speeds,
boundary gaps, an unknown district and a silent registered monitor."""

from __future__ import annotations

from pyspark.sql import functions as F

from fixtures import edge_areas, edge_passes, edge_registry
from roadlens.operators import flow, health, roads, tracks

DAY = "2024-01-01"


def test_state_report_leaves_silent_monitor_out(spark):
    row = health.monitor_state_report(edge_passes(spark), edge_registry(spark), DAY, DAY, 7).first()
    assert (row.normal_monitor_count, row.normal_camera_count, row.abnormal_monitor_count,
            row.abnormal_camera_count) == (3, 5, 1, 1)
    assert row.abnormal_monitor_camera_infos == \
        "0001:|count:0-0002:00022|count:1-0003:|count:0-0004:|count:0"
    assert row.task_id == 7


def test_state_report_with_silent_monitors(spark):
    row = health.monitor_state_report(edge_passes(spark), edge_registry(spark), DAY, DAY, 7,
                                      include_silent_monitors=True).first()
    assert (row.normal_monitor_count, row.normal_camera_count, row.abnormal_monitor_count,
            row.abnormal_camera_count) == (3, 5, 2, 2)


def test_state_report_of_empty_range(spark):
    row = health.monitor_state_report(edge_passes(spark), edge_registry(spark),
                                      "2030-01-01", "2030-01-02").first()
    assert tuple(row)[1:] == (0, 0, 0, 0, "")


def test_normal_plus_abnormal_cameras_equal_status_rows(spark):
    p, r = edge_passes(spark), edge_registry(spark)
    row = health.monitor_state_report(p, r, DAY, DAY).first()
    assert row.normal_camera_count + row.abnormal_camera_count == \
        health.camera_status(p, r, DAY, DAY).count()


def test_top_monitors_tie_goes_to_greater_id(spark):
    rows = flow.top_monitors(edge_passes(spark), 3, 1).collect()
    assert [(r.monitor_id, r.car_count) for r in rows] == [("0001", 4), ("0002", 3), ("0004", 1)]


def test_speeding_is_strictly_above_limit(spark):
    ids = sorted(r.pass_id for r in flow.speeding_passes(edge_passes(spark)).collect())
    assert ids == [1, 3, 4, 5, 9]


def test_top_speeding_monitor_both_directions(spark):
    p = edge_passes(spark)
    assert [r.monitor_id for r in flow.top_speeding_monitors(p, 1).collect()] == ["0001"]
    assert [r.monitor_id for r in flow.top_speeding_monitors(p, 1, ascending=True).collect()] \
        == ["0002"]


def test_route_counts_occurrences_not_cars(spark):
    p = edge_passes(spark)
    counts = [r.occurrences for r in tracks.route_prefix_counts(
        p, DAY, DAY, ["0001", "0002", "0003"]).orderBy("step").collect()]
    assert counts == [4, 2, 1]
    rates = {r.route_prefix: r.rate for r in tracks.route_conversion(
        p, DAY, DAY, ["0001", "0002", "0003"]).collect()}
    assert rates == {"0001,0002": 0.5, "0001,0002,0003": 0.5}


def test_route_overlapping_occurrences_count(spark):
    counts = [r.occurrences for r in tracks.route_prefix_counts(
        edge_passes(spark), DAY, DAY, ["0001", "0001"]).orderBy("step").collect()]
    assert counts == [4, 2]


def test_route_zero_counts_stay_and_give_no_rate(spark):
    p = edge_passes(spark)
    counts = [r.occurrences for r in tracks.route_prefix_counts(
        p, DAY, DAY, ["0004", "0009", "0001"]).orderBy("step").collect()]
    assert counts == [1, 0, 0]
    assert tracks.route_conversion(p, DAY, DAY, ["0004", "0009", "0001"]).count() == 0


def test_road_flow_drops_unknown_district(spark):
    rows = roads.road_flow(edge_passes(spark), edge_areas(spark), DAY, DAY).collect()
    got = {(r.area_name, r.road_id): (r.car_count, list(r.monitor_infos)) for r in rows}
    assert got == {("North", "1"): (3, ["0001=3"]), ("North", "3"): (1, ["0001=1"]),
                   ("South", "2"): (2, ["0002=1", "0003=1"]), ("South", "4"): (1, ["0004=1"])}


def test_salted_road_flow_equals_plain(spark):
    p, a = edge_passes(spark), edge_areas(spark)
    plain = sorted(map(tuple, roads.road_flow(p, a).collect()))
    salted = sorted(map(tuple, roads.road_flow(p, a, salt_buckets=7).collect()))
    assert plain == salted


def test_repeated_pass_counts_once(spark):
    p = edge_passes(spark)
    doubled = p.unionByName(p.where("pass_id IN (1, 4)"))
    before = {r.monitor_id: r.car_count for r in flow.monitor_flow(p).collect()}
    after = {r.monitor_id: r.car_count for r in flow.monitor_flow(doubled).collect()}
    assert before == after


def test_flow_level_grades(spark):
    rows = spark.createDataFrame([(171,), (170,), (161,), (151,), (150,)], "car_count long")
    grades = [r[0] for r in rows.select(roads.flow_level()).collect()]
    assert grades == ["A LEVEL", "B LEVEL", "B LEVEL", "C LEVEL", "D LEVEL"]


def test_silent_cameras_equal_unseen_status(spark):
    p, r = edge_passes(spark), edge_registry(spark)
    silent = {tuple(x) for x in health.silent_cameras(p, r, DAY, DAY).collect()}
    unseen = {(x.monitor_id, x.camera_id) for x in
              health.camera_status(p, r, DAY, DAY).where(~F.col("seen")).collect()}
    assert silent == unseen == {("0002", "00022")}


def test_unregistered_camera_and_monitor(spark):
    extra = [(10, "0001", "00019", "D", "2024-01-01 12:00:00", 50, "1", "01"),
             (11, "0099", "00991", "D", "2024-01-01 12:05:00", 50, "1", "01")]
    rows = health.unregistered_cameras(edge_passes(spark, extra), edge_registry(spark)).collect()
    got = {(r.monitor_id, r.camera_id): (r.passes, r.monitor_registered) for r in rows}
    assert got == {("0001", "00019"): (1, True), ("0099", "00991"): (1, False)}


def test_pass_gaps_and_transitions(spark):
    p = edge_passes(spark)
    gaps = {r.pass_id: (r.prev_pass_id, r.gap_seconds) for r in tracks.pass_gaps(p).collect()}
    assert gaps[1] == (None, None) and gaps[2] == (1, 3600) and gaps[5] == (4, 2)
    trans = {(r.from_monitor, r.to_monitor): r.transitions
             for r in tracks.monitor_transition_counts(p).collect()}
    assert trans == {("0001", "0002"): 2, ("0002", "0003"): 1, ("0001", "0001"): 2,
                     ("0002", "0004"): 1}


def test_sequence_positions_cross_chunks(spark):
    p = tracks.track_passes(edge_passes(spark))
    small = tracks.sequence_positions(p, chunk_seconds=1)
    big = tracks.sequence_positions(p, chunk_seconds=10 ** 9)
    assert sorted((r.pass_id, r.pos) for r in small.collect()) == \
        sorted((r.pass_id, r.pos) for r in big.collect())


def test_packed_histogram_round_trip(spark):
    p = edge_passes(spark)
    packed = roads.group_concat_counts(p)
    unpacked = roads.unpack_monitor_counts(packed)
    repacked = roads.pack_histogram(
        unpacked.select("area_id", "road_id",
                        F.concat("monitor_id", F.lit("="), F.col("n").cast("string")).alias("t")),
        ["area_id", "road_id"], "t")
    assert sorted(map(tuple, packed.collect())) == sorted(map(tuple, repacked.collect()))
    again = roads.pack_histogram(packed, ["area_id", "road_id"], "monitor_counts")
    assert sorted(map(tuple, packed.collect())) == sorted(map(tuple, again.collect()))


def test_bare_tokens_add_one(spark):
    rows = spark.createDataFrame([("x", "0001|0001=2||0002"), ("x", "0002")], "k string, t string")
    (r,) = roads.pack_histogram(rows, ["k"], "t").collect()
    assert r.monitor_counts == "0001=3|0002=2"


def test_camera_outage_spans(spark):
    extra = [(10, "0002", "00022", "C", "2024-01-03 07:00:00", 80, "2", "02")]
    rows = health.camera_outage_spans(edge_passes(spark, extra), edge_registry(spark)).collect()
    got = {(r.monitor_id, r.camera_id): (str(r.first_day), str(r.last_day), r.days) for r in rows}
    assert got == {("0002", "00022"): ("2024-01-01", "2024-01-01", 1),
                   ("0002", "00021"): ("2024-01-02", "2024-01-03", 2)}


def test_route_counts_over_the_whole_table(spark):
    counts = [r.occurrences for r in tracks.route_prefix_counts(
        edge_passes(spark), None, None, ["0002", "0004"]).orderBy("step").collect()]
    assert counts == [3, 1]


def test_bounded_broadcast_declines_large_tables(spark):
    from roadlens.operators.common import bounded_broadcast
    small = spark.range(3)
    big = spark.range(10)
    assert "broadcast" in bounded_broadcast(small, 5)._jdf.queryExecution().logical() \
        .toString().lower()
    assert bounded_broadcast(big, 5) is big


def test_packed_lookup_and_replace(spark):
    from roadlens.functions import packing as PK
    df = spark.createDataFrame([("0001=3|0002=1",), ("0002",), ("",)], "t string")
    rows = df.select(PK.packed_value(F.col("t"), "0002").alias("v"),
                     PK.packed_value(F.col("t"), "0009").alias("missing"),
                     PK.with_packed_value(F.col("t"), "0002", F.lit(7)).alias("r")).collect()
    assert [(r.v, r.missing, r.r) for r in rows] == [
        (1, None, "0001=3|0002=7"), (1, None, "0002=7"), (None, None, "")]


def test_windows_by_arrival_time(spark):
    from fixtures import EDGE_ROWS, feed_line, messages
    from roadlens.streaming import jobs as SJ
    lines = [feed_line(r) for r in EDGE_ROWS[:3]]
    msgs = messages(spark, lines, ["2024-01-05 00:00:01", "2024-01-05 00:00:02",
                                   "2024-01-05 00:00:09"])
    rows = SJ._window_partials(SJ.counted_passes(msgs), 5, 5, "arrival_time").collect()
    assert sorted((str(r.window_start), r.car_count) for r in rows) == [
        ("2024-01-05 00:00:00", 1), ("2024-01-05 00:00:00", 1), ("2024-01-05 00:00:05", 1)]


def test_route_travel_times(spark):
    rows = tracks.route_travel_times(edge_passes(spark), DAY, DAY,
                                     ["0001", "0002", "0003", "0009"]).orderBy("step").collect()
    got = [(r.step, r.transitions, r.min_seconds, r.avg_seconds, r.max_seconds) for r in rows]
    assert got == [(1, 2, 3415, 3507.5, 3600), (2, 1, 1, 1.0, 1), (3, 0, None, None, None)]
