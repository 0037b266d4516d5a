"""Clean pass tables, filled-in locations and published passes. Plates and secrets are made up for the test."""

from __future__ import annotations

import datetime as dt
import hashlib
import hmac

import pytest
from pyspark.sql import functions as F

from compare import spark_rows
from fixtures import BEGIN, edge_areas, edge_passes
from roadlens.operators import common
from roadlens.operators.repair import clean_passes, complete_locations
from roadlens.operators.sharing import keyed_hash, shareable_passes
from roadlens.sources.sinks import write_by_date
from roadlens.sources.tables import PASS_SCHEMA


def _rows(spark, cars):
    return spark.createDataFrame([(i, BEGIN.date(), "0001", "1", c, BEGIN, 50, "1", "01")
                                  for i, c in enumerate(cars)], PASS_SCHEMA)


@pytest.mark.parametrize("stored, plate", [
    ("京A12345", "京A12345"), ("  京a1b2c3 ", "京A1B2C3"), ("###京A12345???", "京A12345"), ("京A123456", None),
    ("京A1234", None), ("京112345", None), ("京A123456京B12345", "京B12345"), ("京A12345京B12345", "京A12345"),
    ("", None), (None, None), ("京A12345é", "京A12345"), ("京京A12345\n", "京A12345"), ("ßA12345", None)])
def test_plates(spark, stored, plate):
    assert clean_passes(_rows(spark, [stored])).first().car == plate


def test_cleaning_again_changes_nothing(spark, scratch_dir):
    late = edge_passes(spark).selectExpr("pass_id", "date + 1 AS date", "monitor_id", "camera_id", "car", "action_time",
                                         "CASE WHEN pass_id < 3 THEN 999 ELSE speed END AS speed", "road_id", "area_id")
    clean = write_by_date(clean_passes(late.union(late)), f"{scratch_dir}/clean")
    assert clean.count() == 9 and clean.where("speed is null").count() == 2
    assert clean.where("date <> to_date(action_time)").count() == 0
    assert spark_rows(clean_passes(clean)) == spark_rows(clean)


def test_completing_again_repairs_nothing(spark):
    unknown = [(20, "0002", "00021", "A", "2024-01-01 08:00:00", 50, None, None),
               (21, "0009", "00021", "A", "2024-01-01 08:00:00", 50, None, "77")]
    first = complete_locations(edge_passes(spark, unknown), edge_areas(spark))
    found = {r.pass_id: (r.area_id, r.road_id, r.repaired) for r in first.collect()}
    assert found[20] == ("02", "2", True) and found[7] == ("02", "2", True) and found[21] == ("77", None, False)
    assert sum(r[2] for r in found.values()) == 2
    again = complete_locations(first.drop("repaired"), edge_areas(spark))
    assert again.where("repaired").count() == 0
    assert spark_rows(again.drop("repaired")) == spark_rows(first.drop("repaired"))


@pytest.mark.parametrize("secret", ["s", "é" * 20, "long " * 40])
def test_keyed_hash_is_hmac(spark, secret):
    got = spark.createDataFrame([("2024-01-01 京A12345",)], "m string") \
        .select(keyed_hash(secret, F.col("m"))).first()[0]
    assert got == hmac.new(secret.encode(), "2024-01-01 京A12345".encode(), hashlib.sha256).hexdigest()


def test_tokens_last_a_day_and_quiet_hours_are_withheld(spark):
    rows, number = [], 0
    for day in (0, 1):
        for hour, cars in ((8, "abcde"), (9, "abcdd"), (10, "abcdea")):
            for car in cars:
                number += 1
                when = BEGIN + dt.timedelta(days=day, hours=hour)
                rows += [(number, when.date(), "0001", "1", car, when, 50, "1", "01")] * 2
    df = spark.createDataFrame(rows, PASS_SCHEMA)
    got = shareable_passes(df, "made-up secret").collect()
    assert sorted(r.hour.hour for r in got) == [8] * 10 + [10] * 12
    assert len({r.car_token for r in got}) == 10
    assert {r.car_token for r in shareable_passes(df.where("car <> 'b'"), "made-up secret", 1).collect()} \
        < {r.car_token for r in got}
    assert not {r.car_token for r in shareable_passes(df, "another").collect()} & {r.car_token for r in got}


def _shuffles(df):
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_published_passes_are_shuffled_once(spark, monkeypatch):
    monkeypatch.setattr(common, "TASK_ROWS", 1)
    assert _shuffles(shareable_passes(_rows(spark, ["A", "B"]), "secret", 2)) == 1


def test_cleaning_takes_more_tasks_for_more_passes(spark, monkeypatch):
    """A task removes repeats among about TASK_ROWS passes, however large the table is."""
    monkeypatch.setattr(common, "TASK_ROWS", 10)
    clean = clean_passes(_rows(spark, ["京A12345"] * 95))
    assert clean.rdd.getNumPartitions() == 10 and clean.count() == 95
