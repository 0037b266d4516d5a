"""Traffic forecasts: their error on later days, and what they rest on."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from fixtures import UTC
from roadlens.operators.forecast import monitor_flow_forecast
from roadlens.sources.tables import PASS_SCHEMA, Tables

CUTOFF = dt.date(2024, 3, 23)


def _error(forecast, truth):
    return sum((forecast[k] - truth.get(k, 0)) ** 2 for k in forecast)


@pytest.mark.parametrize("dataset", ["sf0.001", "sf0.01", "odd"])
def test_error_stays_near_a_plain_mean(spark, data_root, dataset):
    passes = Tables(spark, os.path.join(data_root, dataset)).passes
    found = {(r.monitor_id, r.hour.astimezone(UTC)): r.expected_passes
             for r in monitor_flow_forecast(passes, CUTOFF).collect()}
    truth, hours, first = Counter(), Counter(), None
    for r in passes.select("pass_id", "monitor_id", "action_time").distinct().collect():
        when = r.action_time.astimezone(UTC)
        first = min(first or when, when)
        truth[r.monitor_id, when.replace(minute=0, second=0)] += 1
        if when.date() <= CUTOFF:
            hours[r.monitor_id, when.hour] += 1
    days = (CUTOFF - first.date()).days + 1
    plain = {k: hours[k[0], k[1].hour] / days for k in found}
    assert len(found) == 168 * len({m for m, _ in hours}) and min(found.values()) >= 0
    assert _error(found, truth) <= 1.05 ** 2 * _error(plain, truth)


def _weeks(spark, days):
    """Made-up traffic: monitor a busy on Mondays at 8, monitor b each day at 9."""
    rows = []
    for i in range(days):
        day = dt.datetime(2024, 3, 23, tzinfo=UTC) - dt.timedelta(days=i)
        for monitor, hour, n in (("a", 8, 12 if day.weekday() == 0 else 0), ("b", 9, 5)):
            rows += [(len(rows) + j, day.date(), monitor, None, None, day + dt.timedelta(hours=hour, minutes=j), None,
                      None, None) for j in range(n)]
    return spark.createDataFrame(rows, PASS_SCHEMA)


def test_hours_of_their_own_are_found_and_later_passes_change_nothing(spark):
    passes = _weeks(spark, 21)
    found = {(r.monitor_id, r.hour.astimezone(UTC)): r.expected_passes
             for r in monitor_flow_forecast(passes, CUTOFF).collect()}
    assert {k: v for k, v in found.items() if v} == {("a", dt.datetime(2024, 3, 25, 8, tzinfo=UTC)): 12} | {
        ("b", dt.datetime(2024, 3, 24 + i, 9, tzinfo=UTC)): 5 for i in range(7)}
    later = passes.withColumns({"action_time": F.expr("action_time + interval 21 days"), "pass_id": F.expr("pass_id + 9999")})
    again = monitor_flow_forecast(passes.union(later), CUTOFF).collect()
    assert {(r.monitor_id, r.hour.astimezone(UTC)): r.expected_passes for r in again} == found


def test_short_and_empty_histories(spark):
    assert monitor_flow_forecast(_weeks(spark, 3), CUTOFF).count() == 168
    assert monitor_flow_forecast(_weeks(spark, 3), dt.date(2020, 1, 1)).count() == 0
