"""Trips and frequent routes, against plain loops. The passes are made up for the test."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from fixtures import BEGIN, UTC, edge_passes, made_up_passes
from roadlens.operators import tracks, trips
from roadlens.sources.tables import PASS_SCHEMA

def plain_trips(rows, max_gap=1800):
    by_car = defaultdict(list)
    for r in {r for r in rows if r[4] is not None}:
        by_car[r[4]].append((r[5], r[0], r[2]))
    out = {}
    for car, track in by_car.items():
        number, last = 0, None
        for when, _, monitor in sorted(track):
            if last is None or (when - last).total_seconds() > max_gap:
                number += 1
                out[car, number] = [when, when, []]
            out[car, number][1] = last = when
            out[car, number][2].append(monitor)
    return out


def plain_routes(found, min_cars):
    seen = defaultdict(set)
    for (car, trip), (_, _, route) in found.items():
        for a in range(len(route)):
            for b in range(a + 2, len(route) + 1):
                seen[tuple(route[a:b])].add((car, trip))
    return {(",".join(r), len(r), len({c for c, _ in t}), len(t)) for r, t in seen.items()
            if len({c for c, _ in t}) >= min_cars}


@pytest.fixture(scope="module")
def passes(spark):
    rows = made_up_passes(25, 40, 3, 1)
    return rows, spark.createDataFrame(rows, PASS_SCHEMA)


@pytest.mark.parametrize("max_gap", [1800, 0, 7200])
def test_trips_equal_a_plain_walk(passes, max_gap):
    rows, df = passes
    got = {(r.car, r.trip): [r.started.astimezone(UTC), r.ended.astimezone(UTC), r.route]
           for r in trips.car_trips(df, max_gap).collect()}
    assert got == plain_trips(rows, max_gap)


def test_routes_in_order_are_the_track(passes):
    joined = defaultdict(list)
    for r in sorted(trips.car_trips(passes[1]).collect(), key=lambda r: (r.car, r.trip)):
        joined[r.car] += r.route
    assert joined == {r.car: r.track for r in tracks.car_tracks(passes[1]).collect()}


@pytest.mark.parametrize("min_cars", [3, 12])
def test_routes_equal_a_full_search(passes, min_cars):
    rows, df = passes
    got = {tuple(r) for r in trips.frequent_routes(df, min_cars).collect()}
    assert got == plain_routes(plain_trips(rows), min_cars)


def test_one_long_route_shared_by_all(spark):
    rows = [(c * 100 + i, BEGIN.date(), f"m{i}", "1", f"C{c}", BEGIN + dt.timedelta(minutes=i), 50, "1", "01")
            for c in range(3) for i in range(12)]
    got = trips.frequent_routes(spark.createDataFrame(rows, PASS_SCHEMA), 3).collect()
    assert len(got) == 66 and max(r.steps for r in got) == 12


def test_no_passes(spark):
    empty = spark.createDataFrame([], PASS_SCHEMA)
    assert trips.car_trips(empty).count() == trips.frequent_routes(empty).count() == 0


def test_repeats_are_removed_where_an_hour_is_put_in_order(spark):
    plan = trips.trip_passes(edge_passes(spark))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning(pass_id" not in plan


def test_routes_cross_the_blocks_of_a_track(spark, monkeypatch):
    whole = sorted(map(tuple, trips.frequent_routes(edge_passes(spark), 1).collect()))
    monkeypatch.setattr(trips, "BLOCK", 2)
    assert whole and sorted(map(tuple, trips.frequent_routes(edge_passes(spark), 1).collect())) == whole
