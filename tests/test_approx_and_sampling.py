"""Approximate aggregates against exact brute force, sampling quotas and
the merge of feed passes, on the stored tables."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from roadlens.operators import approx, ingest, sampling
from roadlens.sources.tables import Tables


@pytest.fixture(scope="module")
def tables(spark, data_root):
    return Tables(spark, os.path.join(data_root, "sf0.01"))


def test_approx_distinct_cars_within_bounds(tables):
    est = {(r.monitor_id, r.date): r.approx_cars
           for r in approx.approx_distinct_cars(tables.passes).collect()}
    exact = {(r.monitor_id, r.date): r.n for r in tables.passes.where("car IS NOT NULL")
             .groupBy("monitor_id", "date").agg(F.countDistinct("car").alias("n")).collect()}
    assert est.keys() == exact.keys()
    for key, n in exact.items():
        if n <= 100:
            assert est[key] == n, key
        else:
            assert abs(est[key] - n) <= 0.05 * n, key


def test_speed_quantiles_rank_conditions(tables):
    speeds = defaultdict(list)
    for r in tables.passes.dropDuplicates(["pass_id"]).where("speed IS NOT NULL") \
            .select("monitor_id", "speed").collect():
        speeds[r.monitor_id].append(r.speed)
    for r in approx.speed_quantiles(tables.passes).collect():
        values = speeds[r.monitor_id]
        n = len(values)
        assert r.passes == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in values
            assert sum(x <= v for x in values) >= (q - 0.01) * n
            assert sum(x < v for x in values) <= (q + 0.01) * n


def test_sample_quotas_and_seed(tables):
    start, end, k = "2024-03-10", "2024-03-12", 150
    pairs = sampling.hour_car_pairs(tables.passes, start, end).collect()
    per_hour = Counter(r.date_hour for r in pairs)
    total = sum(per_hour.values())
    drawn = sampling.sample_cars_by_hour(tables.passes, start, end, k, seed=3).collect()
    got = Counter(r.date_hour for r in drawn)
    for hour, n in per_hour.items():
        assert got.get(hour, 0) == k * n // total
    assert {(r.date_hour, r.car) for r in drawn} <= {(r.date_hour, r.car) for r in pairs}
    again = sampling.sample_cars_by_hour(tables.passes, start, end, k, seed=3).collect()
    assert sorted(map(tuple, drawn)) == sorted(map(tuple, again))
    other = sampling.sample_cars_by_hour(tables.passes, start, end, k, seed=4).collect()
    assert sorted(map(tuple, drawn)) != sorted(map(tuple, other))


def test_sampled_details_are_the_sampled_cars(tables):
    start, end, k = "2024-03-10", "2024-03-12", 80
    sample = sampling.sample_cars_by_hour(tables.passes, start, end, k, seed=1)
    cars = {r.car for r in sample.collect()}
    details = sampling.sampled_car_details(tables.passes, start, end, k, seed=1).collect()
    assert {r.car for r in details} == cars
    want = tables.passes.where(F.col("date").between(start, end) & F.col("car").isin(list(cars))) \
        .select("pass_id").distinct().count()
    assert len(details) == want == len({r.pass_id for r in details})


def test_merge_adds_exactly_the_missing_keys(spark, data_root):
    t = Tables(spark, os.path.join(data_root, "sf0.001"))
    key = ingest.NATURAL_KEY
    stored = {tuple(r) for r in t.passes.select(*key).collect()}
    feed = ingest.ingest_pass_messages(t.messages).where("reject_reason IS NULL").collect()
    first = {}
    for r in sorted(feed, key=lambda r: r.message_id):
        k = tuple(r[c] for c in key)
        if k not in stored and k not in first:
            first[k] = r
    fresh = ingest.merge_passes(t.passes, t.messages).where("source = 'feed'").collect()
    got = {tuple(r[c] for c in key): (r.date, r.speed, r.road_id, r.area_id) for r in fresh}
    want = {k: (r.date, r.speed, r.road_id, r.area_id) for k, r in first.items()}
    assert got == want
