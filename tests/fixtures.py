"""Small hand-built inputs. The plates, ids and feed lines are made up for
the tests."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import DataFrame, SparkSession

from roadlens.sources.tables import AREA_SCHEMA, MESSAGE_SCHEMA, PASS_SCHEMA, REGISTRY_SCHEMA

UTC = dt.timezone.utc


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


# pass_id, monitor_id, camera_id, car, action_time, speed, road_id, area_id;
# date is the day of action_time.
EDGE_ROWS = [
    (1, "0001", "00011", "A", "2024-01-01 08:00:00", 130, "1", "01"),
    (2, "0002", "00021", "A", "2024-01-01 09:00:00", 120, "2", "02"),
    (3, "0003", "00031", "A", "2024-01-01 09:00:01", 121, "2", "02"),
    (4, "0001", "00011", "B", "2024-01-01 10:00:00", 150, "1", "01"),
    (5, "0001", "00012", "B", "2024-01-01 10:00:02", 125, "1", "01"),
    (6, "0001", "00012", "B", "2024-01-01 10:00:05", 60, "3", "01"),
    (7, "0002", "00021", "B", "2024-01-01 10:57:00", 90, "2", "09"),
    (8, "0004", "00041", "B", "2024-01-01 11:00:03", 61, "4", "02"),
    (9, "0002", "00022", "C", "2024-01-02 00:00:00", 200, "2", "02"),
]


def edge_passes(spark: SparkSession, extra: list[tuple] | None = None) -> DataFrame:
    rows = []
    for pid, mon, cam, car, t, speed, road, area in EDGE_ROWS + (extra or []):
        when = ts(t)
        rows.append((pid, when.date(), mon, cam, car, when, speed, road, area))
    return spark.createDataFrame(rows, PASS_SCHEMA)


def edge_registry(spark: SparkSession) -> DataFrame:
    pairs = sorted({(r[1], r[2]) for r in EDGE_ROWS}) + [("0005", "00051")]
    return spark.createDataFrame(pairs, REGISTRY_SCHEMA)


def edge_areas(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([("01", "North"), ("02", "South")], AREA_SCHEMA)


def feed_line(row: tuple) -> str:
    pid, mon, cam, car, t, speed, road, area = row
    return "\t".join([t[:10], mon, cam, car, t, str(speed), road, area])


def messages(spark: SparkSession, values: list[str], arrival: list[str] | None = None) -> DataFrame:
    arrival = arrival or ["2024-01-01 12:00:00"] * len(values)
    rows = [(i + 1, ts(a), v) for i, (a, v) in enumerate(zip(arrival, values))]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


BEGIN = dt.datetime(2024, 1, 1, tzinfo=UTC)


def made_up_passes(cars, per_car, monitors, seed):
    """Passes with pauses around the longest gap, equal times, repeated rows and one plate that never rests."""
    draw = random.Random(seed)
    rows, number = [], 0
    for c in range(cars):
        seconds = draw.randrange(5000)
        for _ in range(per_car * (5 if c == 0 else 1)):
            number += 1
            seconds += draw.choice([0, 60, 900] if c == 0 else [0, 60, 1799, 1800, 1801, 3599, 3600, 9000])
            when = BEGIN + dt.timedelta(seconds=seconds)
            row = (number * 7919 % 100_003, when.date(), f"{draw.randrange(monitors):04d}", "1",
                   draw.choice([f"C{c}"] * 9 + [None]), when, 50, "1", "01")
            rows += [row] * draw.choice([1, 1, 3])
    return rows
