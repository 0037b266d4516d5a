"""Task parameters and task lookup. The task rows are made up for the test."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from roadlens.operators.common import (TaskError, first_task_of_type, load_task,
                                       task_parameters)
from roadlens.plans import tasks as TK
from roadlens.sources.tables import TASK_SCHEMA, Tables

ROWS = [
    (1, "a", "2024-01-01 00:00:00", None, None, "monitorFlow", "NEW",
     '{"startDate":["2024-03-01","2024-03-09"], "endDate":["2024-03-02"], "topNum":["5"], '
     '"roadFlow":[" 0001, ,0002 "]}'),
    (2, "b", "2024-01-01 00:00:00", None, None, "monitorFlow", "NEW",
     '{"startDate":["2024-03-01"], "topNum":[], "roadFlow":["0001"], "minShared":["x"]}'),
    (3, "c", "2024-01-01 00:00:00", None, None, "oneStepConvert", "NEW",
     '{"startDate":["2024-03-01"], "endDate":["2024-03-0'),
    (4, "d", "2024-01-01 00:00:00", None, None, "oneStepConvert", "NEW",
     '{"startDate":["2024-3-1"], "endDate":["2024-03-02"], "topNum":["2.5"], "extractNum":["+7"]}'),
]


@pytest.fixture()
def tasks(spark):
    return spark.createDataFrame(ROWS, TASK_SCHEMA)


def test_parameters(tasks):
    got = {r.task_id: r.asDict() for r in task_parameters(tasks).collect()}
    assert got[1]["start_date"] == dt.date(2024, 3, 1)
    assert got[1]["end_date"] == dt.date(2024, 3, 2)
    assert got[1]["top_num"] == 5 and got[1]["route"] == ["0001", "0002"]
    assert got[2]["end_date"] is None and got[2]["top_num"] is None
    assert got[2]["min_shared"] is None
    assert got[3]["params_valid"] is False and got[3]["start_date"] is None
    assert got[4]["start_date"] is None and got[4]["top_num"] is None
    assert got[4]["extract_num"] == 7 and got[4]["route"] is None


def test_lookup_and_errors(tasks):
    assert load_task(tasks, 1)["top_num"] == 5
    with pytest.raises(TaskError):
        load_task(tasks, 99)
    assert first_task_of_type(tasks, "monitorFlow", "start_date", "end_date") == 1
    with pytest.raises(TaskError):
        first_task_of_type(tasks, "oneStepConvert", "start_date", "end_date")


def test_invalid_parameters_give_no_values(spark):
    """A valid start doesn't make a broken text usable."""
    rows = [(1, "a", "", None, None, "monitorFlow", "NEW", '{"startDate":["2024-03-01"], "endDate":["2024-03-02"]} x'),
            (2, "a", "", None, None, "monitorFlow", "NEW", '{"startDate":["2024-03-01"], "topNum":[5]}')]
    for r in task_parameters(spark.createDataFrame(rows, TASK_SCHEMA)).collect():
        assert not r.params_valid and r.start_date is None and r.end_date is None and r.top_num is None


def test_new_tasks_end_on_their_own_and_replace_their_rows(spark, data_root, scratch_dir, monkeypatch):
    dates = '"startDate":["2024-03-02"], "endDate":["2024-03-04"]'
    kinds = [("monitorFlow", ', "topNum":["3"]'), ("monitorFlow", ', "topNum":["0"]'), ("areaTopRoad", ""),
             ("oneStepConvert", ', "roadFlow":[" , "]'), ("withTheCar", ""), ("extractCar", ', "extractNum":["30"]'),
             ("carTrack", ""), ("cartrack", ""), ("carTrack", "")]
    rows = [(i, "t", "", None, None, kind, "NEW", "{" + dates + more + "}") for i, (kind, more) in enumerate(kinds, 1)]
    rows += [(20, "t", "", None, None, "monitorFlow", "NEW", "{}"), (21, "t", "", None, None, "carTrack", "RUNNING", "{}")]
    made = spark.createDataFrame(rows, TASK_SCHEMA)
    monkeypatch.setattr(Tables, "tasks", property(lambda self: made))
    tables = Tables(spark, os.path.join(data_root, "sf0.001"))
    tracks_of = TK.tracks.daily_car_tracks
    calls = iter([None, ValueError("made up for the test"), None, None])

    def breaks_once(*args):
        error = next(calls)
        if error:
            raise error
        return tracks_of(*args)

    monkeypatch.setattr(TK.tracks, "daily_car_tracks", breaks_once)
    out = f"{scratch_dir}/out"
    got = {r.task_id: (r.task_status, r.missing) for r in TK.run_new_tasks(spark, tables, out, "new_tasks").collect()}
    assert got == {1: ("FINISHED", []), 2: ("FAILED", ["top_num"]), 3: ("FINISHED", []), 4: ("FAILED", ["route"]),
                   5: ("FINISHED", []), 6: ("FINISHED", []), 7: ("FINISHED", []), 8: ("FAILED", []), 9: ("FAILED", []),
                   20: ("FAILED", ["end_date", "start_date", "top_num"])}
    state = {r.task_id: r.asDict() for r in spark.read.parquet(f"{out}/monitor_state").collect()}
    assert list(state) == [1]
    counts = {n: spark.read.parquet(f"{out}/{n}").count() for n in ("topn_monitor_car_count", "top10_speed_detail")}
    again = {r.task_id: r.task_status for r in TK.run_new_tasks(spark, tables, out, "new_tasks").collect()}
    assert again == {i: s for i, (s, _) in got.items()} | {9: "FINISHED"}
    assert counts == {n: spark.read.parquet(f"{out}/{n}").count() for n in counts}
    status = spark.read.parquet(f"{out}/task_status").collect()
    assert {r.task_id: r.task_status for r in status} == again
    assert all(r.start_time <= r.finish_time for r in status)
