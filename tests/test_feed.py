"""Parsing of raw feed lines. Every line here is made up for the test."""

from __future__ import annotations

import datetime as dt

from fixtures import messages
from roadlens.operators import ingest

UTC = dt.timezone.utc


def parse(spark, lines):
    rows = ingest.ingest_pass_messages(messages(spark, lines)).orderBy("message_id").collect()
    return [r.asDict() for r in rows]


def test_clean_line(spark):
    (r,) = parse(spark, ["2024-03-01\t0001\t00012\tA1\t2024-03-05 08:07:09\t88\t7\t03"])
    assert r["reject_reason"] is None
    assert (r["monitor_id"], r["camera_id"], r["car"], r["speed"], r["road_id"], r["area_id"]) \
        == ("0001", "00012", "A1", 88, "7", "03")
    assert r["action_time"] == dt.datetime(2024, 3, 5, 8, 7, 9)
    assert r["date"] == dt.date(2024, 3, 1)


def test_padding_unpadded_times_and_blanks(spark):
    (r,) = parse(spark, [" 2024-03-01\t1\t12\t NULL \t2024-3-5 8:7:9\t\t007\t3\r"])
    assert (r["monitor_id"], r["camera_id"], r["car"], r["speed"], r["road_id"], r["area_id"]) \
        == ("0001", "00012", None, None, "7", "03")
    assert r["action_time"] == dt.datetime(2024, 3, 5, 8, 7, 9)


def test_bad_times(spark):
    rows = parse(spark, [
        "2024-03-01\t0001\t1\tA\t2024-03-05 25:07:09\t1\t1\t01",
        "2024-03-01\t0001\t1\tA\t2024-03-05T08:07\t1\t1\t01",
        "2024-03-01\t0001\t1\tA\t2024-02-30 01:00:00\t1\t1\t01",
        "2024-03-01\tx1\t1\tA\t2024-02-29 01:00:00\t1\t1\t01",
    ])
    assert [r["reject_reason"] for r in rows] == ["bad_time", "bad_time", "bad_time", "no_monitor"]
    assert rows[3]["action_time"] == dt.datetime(2024, 2, 29, 1, 0, 0)


def test_field_counts(spark):
    rows = parse(spark, ["", "a\tb\tc\td\te\tf\tg", "1\t2\t3\t4\t5\t6\t7\t8\t9",
                         "ERR " + "x" * 2000])
    assert all(r["reject_reason"] == "field_count" for r in rows)
    assert all(r["monitor_id"] is None and r["action_time"] is None for r in rows)


def test_speeds_and_only_one_carriage_return_dropped(spark):
    rows = parse(spark, [
        "2024-03-01\t0001\t1\tA\t2024-03-05 08:07:09\tabc\t1\t01",
        "2024-03-01\t0001\t1\tA\t2024-03-05 08:07:09\t-5\t1\t01",
        "2024-03-01\t0001\t1\tA\t2024-03-05 08:07:09\tNaN\t1\t01",
        "2024-03-01\t0001\t1\tA\t2024-03-05 08:07:09\t1e3\t1\t01",
        "2024-03-01\t0001\t1\tA\t2024-03-05 08:07:09\t99999999999\t1\t01",
        "2024-03-01\t0001\t1\tA\t2024-03-05 08:07:09\t120\t1\t3\r\r",
    ])
    assert [r["speed"] for r in rows] == [None] * 5 + [120]
    assert rows[5]["area_id"] is None


def test_late_message_counts(spark):
    line = "2024-03-01\t0001\t1\tA\t2024-03-01 08:00:00\t50\t1\t01"
    df = messages(spark, [line, line, "junk"],
                  ["2024-03-01 08:00:30", "2024-03-01 09:00:00", "2024-03-01 09:00:00"])
    (r,) = ingest.late_message_counts(df).collect()
    assert (r.messages, r.late_messages, r.max_delay_seconds) == (2, 1, 3600)
