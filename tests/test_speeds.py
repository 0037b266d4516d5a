"""Speed anomalies, slow spells and smaller exact answers, with rows worked out
by hand. Plates, parameters and feed records are made up for the tests."""

from __future__ import annotations

from fixtures import edge_passes, ts
from pyspark.sql import functions as F
from roadlens.operators import approx, speeds
from roadlens.operators.common import task_parameters
from roadlens.streaming.feed import kafka_messages


def some_passes(spark, rows):
    """Passes from (pass_id, monitor, car, time, speed) alone."""
    extra = [(i, m, m + "1", car, t, speed, "1", "01") for i, m, car, t, speed in rows]
    return edge_passes(spark, extra).where("pass_id >= 100")


def test_an_hour_off_the_usual_speed(spark):
    weeks = ["2024-01-01", "2024-01-08", "2024-01-15"]
    rows = [(100 + i, "0001", "A", f"{day} 08:10:00", 70) for i, day in enumerate(weeks)]
    rows += [(110, "0001", "A", "2024-01-22 08:59:59", 999), (110, "0001", "A", "2024-01-22 08:59:59", 999),
             (111, "0001", "A", "2024-01-22 09:00:00", 999), (112, "0001", "A", "2024-01-22 08:00:00", None)]
    found = speeds.monitor_speed_anomalies(some_passes(spark, rows)).withColumn(
        "hour", F.unix_seconds("hour")).collect()
    assert [tuple(r) for r in found] == [
        ("0001", int(ts("2024-01-22 08:00:00").timestamp()), 1, 999.0, 70.0, 1)]


def test_slow_spells_end_at_gaps_and_run_over_midnight(spark):
    times = ["2024-01-01 23:50:00", "2024-01-01 23:55:00", "2024-01-02 00:00:00", "2024-01-02 00:04:59",
             "2024-01-02 00:10:00", "2024-01-02 00:15:00"]
    rows = [(100 + i, "0001", "A", t, speed) for i, (t, speed) in enumerate(zip(times, [60, 50, 70, 50, 10, 10]))]
    found = speeds.congestion_spells(some_passes(spark, rows)).withColumns(
        {c: F.unix_seconds(c) for c in ("spell_start", "spell_end")}).collect()
    assert [tuple(r) for r in found] == [
        ("0001", int(ts("2024-01-01 23:50:00").timestamp()), int(ts("2024-01-02 00:05:00").timestamp()),
         3, 4, 57.5)]


def test_few_plates_are_counted_exactly_also_the_empty_one(spark):
    rows = [(100 + i, "0001", car, "2024-01-01 08:00:00", 1) for i, car in enumerate(["", "", "A", None])]
    rows += [(200, "0002", "", "2024-01-01 08:00:00", 1)]
    found = approx.approx_distinct_cars(some_passes(spark, rows)).collect()
    assert {r.monitor_id: r.approx_cars for r in found} == {"0001": 2.0, "0002": 1.0}


def test_valid_parameters(spark):
    texts = {'{"startDate":["2024-03-01"], "x" : [ ] }': True, "{}": True, r' {"a\"b":["é","\\"]} ': True,
             '{"startDate":[1]}': False, '{"startDate":["2024-03-01"]} junk': False, '{"a":"b"}': False,
             '["a"]': False, '{"a":["b",]}': False, "": False, None: False}
    tasks = spark.createDataFrame([(i, "t", text) for i, text in enumerate(texts)],
                                  "task_id long, task_type string, task_params string")
    found = {r.task_id: r.params_valid for r in task_parameters(tasks).collect()}
    assert [found[i] for i in range(len(texts))] == list(texts.values())


def test_kafka_ids_follow_arrival_across_partitions(spark):
    records = [(3, 7, "2024-01-01 08:00:00.001"), (0, 900, "2024-01-01 08:00:00.002"),
               (0, 901, "2024-01-01 08:00:00.002"), (1, 5, "2024-01-01 08:00:00.002")]
    raw = spark.createDataFrame([(p, o, ts(t), b"line") for p, o, t in records],
                                "partition int, offset long, timestamp timestamp, value binary")
    ids = [r.message_id for r in kafka_messages(raw).orderBy("arrival_time", "partition", "value").collect()]
    assert len(set(ids)) == 4 and ids[0] == min(ids)
