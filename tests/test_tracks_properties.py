"""Track numbering and route matching against brute force on random
timelines with tied timestamps, repeated monitors and copies. The plates and
monitors are made up for the test."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from roadlens.operators import tracks
from roadlens.sources.tables import PASS_SCHEMA

BASE = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
MONITORS = ["0001", "0002", "0003", "0004"]


def random_passes(seed: int):
    rnd = random.Random(seed)
    rows, pid = [], 0
    for car in ["P1", "P2", "P3", "hot"]:
        n = 120 if car == "hot" else rnd.randint(1, 25)
        for _ in range(n):
            pid += 1
            when = BASE + dt.timedelta(seconds=rnd.choice([0, 30, 30, 3599, 3600, 7300])
                                       + 60 * rnd.randint(0, 600))
            rows.append((pid, when.date(), rnd.choice(MONITORS), "00001", car, when, 50, "1", "01"))
    rows += rows[:5]
    return rows


def brute_tracks(rows):
    seen, by_car = set(), {}
    for r in rows:
        if r[0] in seen:
            continue
        seen.add(r[0])
        by_car.setdefault(r[4], []).append(r)
    return {car: sorted(rs, key=lambda r: (r[5], r[0])) for car, rs in by_car.items()}


def brute_prefix_counts(rows, route):
    out = []
    for i in range(1, len(route) + 1):
        n = 0
        for rs in brute_tracks(rows).values():
            mons = [r[2] for r in rs]
            n += sum(mons[p:p + i] == route[:i] for p in range(len(mons) - i + 1))
        out.append(n)
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("chunk", [60, 3600, 86400])
def test_positions_and_previous(spark, seed, chunk):
    rows = random_passes(seed)
    df = spark.createDataFrame(rows, PASS_SCHEMA)
    got = tracks.sequence_positions(tracks.track_passes(df), chunk_seconds=chunk,
                                    carry=("pass_id",)).collect()
    want = {}
    for rs in brute_tracks(rows).values():
        for i, r in enumerate(rs):
            want[r[0]] = (i + 1, rs[i - 1][0] if i else None)
    assert {r.pass_id: (r.pos, r.prev_pass_id) for r in got} == want


@pytest.mark.parametrize("seed", [4, 5])
def test_route_prefix_counts(spark, seed):
    rows = random_passes(seed)
    df = spark.createDataFrame(rows, PASS_SCHEMA)
    for route in (["0001", "0002", "0003"], ["0002", "0002", "0002", "0001"], ["0004"]):
        got = [r.occurrences for r in tracks.route_prefix_counts(
            df, "2024-03-01", "2024-03-02", route).orderBy("step").collect()]
        assert got == brute_prefix_counts(rows, route), route
