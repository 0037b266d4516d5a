"""Resting places, coverage, reach times and next monitors, against plain loops. The passes are made up for the test."""

from __future__ import annotations

import datetime as dt
import os
import statistics
from collections import Counter, defaultdict

import pytest

from compare import duckdb_rows
from fixtures import BEGIN, made_up_passes
from roadlens.operators import whereabouts
from roadlens.plans import jobs
from roadlens.sources.tables import PASS_SCHEMA


@pytest.fixture(scope="module")
def passes(spark):
    rows = made_up_passes(25, 40, 6, 2)
    return rows, spark.createDataFrame(rows, PASS_SCHEMA)


def plain_steps(rows):
    """(car, from, to, seconds, when, pass_id) of all consecutive passes."""
    by_car = defaultdict(list)
    for r in {r for r in rows if r[4] is not None}:
        by_car[r[4]].append((r[5], r[0], r[2]))
    for car, track in by_car.items():
        track.sort()
        for a, b in zip(track, track[1:]):
            yield car, a[2], b[2], (b[0] - a[0]).total_seconds(), b[0], b[1]


@pytest.mark.parametrize("min_rest", [9000, 1801])
def test_resting_places_equal_a_plain_walk(passes, min_rest):
    rows, df = passes
    places = defaultdict(lambda: defaultdict(list))
    for car, there, _, seconds, *_ in plain_steps(rows):
        if seconds >= min_rest:
            places[car][there].append(seconds)
    want = set()
    for car, found in places.items():
        best = min(found, key=lambda m: (-len(found[m]), -sum(found[m]), m))
        want.add((car, best, len(found[best]), sum(map(len, found.values()))))
    assert {tuple(r) for r in whereabouts.car_resting_places(df, min_rest).collect()} == want


def test_coverage_takes_the_best_monitor_at_each_step(spark):
    seen = {"m1": "abcd", "m2": "cdef", "m3": "ef", "m4": "g", "m5": "a", "m0": "g"}
    rows = [(i, BEGIN.date(), m, "1", c, BEGIN, 50, "1", "01")
            for i, (m, c) in enumerate((m, c) for m, cars in seen.items() for c in cars + cars)]
    rows.append((999, BEGIN.date(), "m9", "1", None, BEGIN, 50, "1", "01"))
    df = spark.createDataFrame(rows, PASS_SCHEMA)
    got = [tuple(r) for r in whereabouts.monitor_coverage(df).orderBy("step").collect()]
    assert got == [(1, "m1", 4, 4, 4 / 7), (2, "m2", 2, 6, 6 / 7), (3, "m0", 1, 7, 1.0)]
    assert [tuple(r) for r in whereabouts.monitor_coverage(df, 2).orderBy("step").collect()] == got[:2]


@pytest.mark.parametrize("min_uses", [1, 9, 14])
def test_reach_times_equal_a_full_search(passes, min_uses):
    rows, df = passes
    uses = defaultdict(list)
    for _, a, b, seconds, *_ in plain_steps(rows):
        if a != b and seconds <= 1800:
            uses[a, b].append(seconds)
    links = {k: statistics.median(v) for k, v in uses.items() if len(v) >= min_uses}
    want = {"0000": 0.0}
    for _ in range(10):
        for (a, b), seconds in links.items():
            if a in want:
                want[b] = min(want.get(b, float("inf")), want[a] + seconds)
    got = whereabouts.reach_times(df, "0000", min_uses).collect()
    assert {r.monitor_id: r.seconds for r in got} == want
    for r in got:
        assert r.way[0] == "0000" and r.way[-1] == r.monitor_id and len(set(r.way)) == len(r.way)
        assert sum(links[pair] for pair in zip(r.way, r.way[1:])) == r.seconds


def test_next_monitors_rest_on_the_past_only(spark, passes):
    rows, _ = passes
    cutoff = BEGIN.date()
    early = [r for r in rows if r[5] < BEGIN + dt.timedelta(hours=30)]
    whole, cut = ({r.pass_id: r for r in whereabouts.next_monitor_forecast(
        spark.createDataFrame(part, PASS_SCHEMA), cutoff).collect()} for part in (rows, early))
    assert set(whole) == {r[0] for r in rows if r[4] is not None and r[5].date() > cutoff}
    assert cut and all(whole[i] == r for i, r in cut.items())
    assert all(r.next_monitor for r in whole.values())


def test_next_monitors_are_the_usual_successors(spark, data_root):
    """At held-out passes, the monitor expected is right as often as a plain count of successors."""
    folder = os.path.join(data_root, "sf0.01")
    moves = duckdb_rows(folder, """
        SELECT pass_id, monitor_id, next, CAST(action_time AT TIME ZONE 'UTC' AS DATE) > DATE '2024-03-23',
               CAST(next_time AT TIME ZONE 'UTC' AS DATE) > DATE '2024-03-23'
        FROM (SELECT *, lead(monitor_id) OVER w AS next, lead(action_time) OVER w AS next_time
              FROM (SELECT DISTINCT pass_id, car, monitor_id, action_time FROM monitor_flow_action WHERE car IS NOT NULL)
              WINDOW w AS (PARTITION BY car ORDER BY action_time, pass_id))
        WHERE epoch(next_time) - epoch(action_time) <= 1800""")
    usual = defaultdict(Counter)
    for _, monitor, after, _, later in moves:
        if not later:
            usual[monitor][after] += 1
    plain = {m: min(c, key=lambda a: (-c[a], a)) for m, c in usual.items()}
    held_out = {i: (m, after) for i, m, after, later, _ in moves if later}
    expected = {r.pass_id: r.next_monitor for r in jobs.next_monitor_forecast(spark, folder).collect()}
    right = sum(expected[i] == after for i, (_, after) in held_out.items())
    assert right >= sum(plain.get(m) == after for m, after in held_out.values()) > 0


def test_no_passes(spark):
    empty = spark.createDataFrame([], PASS_SCHEMA)
    assert whereabouts.car_resting_places(empty).count() == whereabouts.monitor_coverage(empty).count() == 0
    assert whereabouts.next_monitor_forecast(empty, BEGIN.date()).count() == 0
    assert [tuple(r) for r in whereabouts.reach_times(empty, "x").collect()] == [("x", 0.0, ["x"])]
