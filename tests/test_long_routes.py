"""Routes of any length and open date ranges; exact text outputs; matches at the same second."""

from __future__ import annotations

import datetime as dt

from roadlens.functions.feed import parse_feed
from roadlens.operators import tracks
from roadlens.sources.sinks import write_text

PASSES = ("pass_id long, date date, monitor_id string, camera_id string, car string, "
          "action_time timestamp, speed int, road_id string, area_id string")
ROUTE = [f"{i:04d}" for i in range(100)]


def _drive(first_id: int, car: str, day: int, monitors: list[str], area: str = "01") -> list[tuple]:
    start = dt.datetime(2024, 3, day, 8, tzinfo=dt.timezone.utc)
    return [(first_id + i, dt.date(2024, 3, day), m, "00001", car, start + dt.timedelta(minutes=i), 50,
             "1", area) for i, m in enumerate(monitors)]


def test_route_of_a_hundred_monitors_alone_and_among_others(spark):
    passes = spark.createDataFrame(
        _drive(0, "A", 1, ROUTE) + _drive(200, "B", 2, ROUTE[:70] + ROUTE[:3]), PASSES)
    want = {i: 1 + (i <= 70) + (i <= 3) for i in range(1, 101)}
    alone = tracks.route_prefix_counts(passes, None, None, ROUTE).collect()
    assert {r.step: r.occurrences for r in alone} == want
    day = dt.date(2024, 3, 2)
    routes = tracks.route_table(spark, None, None, ROUTE, 1).union(
        tracks.route_table(spark, day, day, ROUTE[:2], 2)).union(
        tracks.route_table(spark, day, None, ROUTE[:1], 3))
    got = {(r.task_id, r.step): r.occurrences for r in tracks.route_prefix_table(passes, routes).collect()}
    assert got == {(1, i): n for i, n in want.items()} | {(2, 1): 2, (2, 2): 2, (3, 1): 2}


def test_text_output_keeps_spaces(spark, scratch_dir):
    plates = [("A1",), ("A1 ",), (" A1",)]
    write_text(spark.createDataFrame(plates, "car string"), f"{scratch_dir}/text")
    assert sorted(r.value for r in spark.read.text(f"{scratch_dir}/text").collect()) == \
        sorted(p for p, in plates)


def test_feed_date_does_not_follow_the_session_zone(spark):
    line = "2024-03-01\t1\t1\tA1\t2024-03-01 08:00:00\t50\t7\t1"
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = parse_feed(spark.createDataFrame([(line,)], "value string")).first().date
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == dt.date(2024, 3, 1)
