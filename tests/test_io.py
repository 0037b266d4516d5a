"""Sources and sinks: JDBC round trips on embedded Derby, text folders,
catalog tables, idempotent appends and task runs."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import functions as F

from fixtures import edge_areas
from roadlens.operators import ingest
from roadlens.plans import tasks as TK
from roadlens.sources import jdbc, sinks
from roadlens.sources.tables import Tables


def _derby_url() -> str:
    return f"jdbc:derby:memory:rl{uuid.uuid4().hex[:8]};create=true"


PROPS = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}


def test_area_and_task_round_trip(spark, data_root):
    url = _derby_url()
    props = dict(PROPS, createTableColumnTypes="area_id VARCHAR(8), area_name VARCHAR(64)")
    edge_areas(spark).write.jdbc(url, "area_info", mode="overwrite", properties=props)
    got = sorted(map(tuple, jdbc.read_areas(spark, url, properties=PROPS).collect()))
    assert got == [("01", "North"), ("02", "South")]

    tasks = Tables(spark, os.path.join(data_root, "sf0.001")).tasks \
        .select("task_id", "task_type", "task_params")
    tprops = dict(PROPS, createTableColumnTypes="task_type VARCHAR(32), task_params VARCHAR(1000)")
    tasks.write.jdbc(url, "task", mode="overwrite", properties=tprops)
    one = jdbc.read_task(spark, url, 1007, properties=PROPS)
    scan = one._jdf.queryExecution().executedPlan().toString().lower()
    assert "*equalto(task_id,1007)" in scan
    assert [r.task_id for r in one.collect()] == [1007]


def test_jdbc_append(spark):
    url = _derby_url()
    df = spark.createDataFrame([(1, "0001", 5)], "task_id long, monitor_id string, car_count long")
    props = dict(PROPS, createTableColumnTypes="monitor_id VARCHAR(16)")
    sinks.append_jdbc(df, url, "topn_monitor_car_count", props)
    sinks.append_jdbc(df, url, "topn_monitor_car_count", props)
    assert spark.read.jdbc(url, "topn_monitor_car_count", properties=PROPS).count() == 2


def test_text_and_table_sinks(spark, scratch_dir):
    df = spark.createDataFrame([("North", "1", 3, ["0001=3"], "D LEVEL")],
                               "area_name string, road_id string, car_count long, "
                               "monitor_infos array<string>, flow_level string")
    sinks.write_text(df, f"{scratch_dir}/text")
    lines = spark.read.text(f"{scratch_dir}/text").collect()
    assert [r.value for r in lines] == ["North\t1\t3\t0001=3\tD LEVEL"]
    sinks.replace_table(df, "result_test.area_top3", f"{scratch_dir}/tbl")
    sinks.replace_table(df, "result_test.area_top3", f"{scratch_dir}/tbl2")
    assert spark.table("result_test.area_top3").count() == 1


def test_append_new_is_idempotent(spark, data_root, scratch_dir):
    msgs = Tables(spark, os.path.join(data_root, "sf0.001")).messages
    parsed = ingest.ingest_pass_messages(msgs)
    valid = parsed.where("reject_reason IS NULL").drop("reject_reason")
    target = f"{scratch_dir}/passes"
    sinks.append_new(valid, target, ["message_id"], ["date"])
    sinks.append_new(valid, target, ["message_id"], ["date"])
    assert spark.read.parquet(target).count() == valid.count()


def test_run_task_writes_outputs(spark, data_root, scratch_dir):
    tables = Tables(spark, os.path.join(data_root, "sf0.001"))
    out = TK.run_task(spark, tables, 1003, f"{scratch_dir}/out", "result_run").collect()
    names = {r.output for r in out}
    assert {"monitor_state", "area_time_matches", "topn_monitor_car_count"} <= names
    state = spark.read.parquet(f"{scratch_dir}/out/monitor_state").collect()
    assert [r.task_id for r in state] == [1003]
    with pytest.raises(TK.TaskError):
        TK.run_task(spark, tables, 424242, f"{scratch_dir}/out2")


def test_missing_task_parameter_fails_clearly(spark, data_root):
    tables = Tables(spark, os.path.join(data_root, "sf0.001"))
    no_end = tables.tasks.where("task_type = 'oneStepConvert' AND task_params NOT LIKE '%endDate%'")
    task_id = no_end.select(F.min("task_id")).first()[0]
    with pytest.raises(TK.TaskError, match="end_date"):
        TK.route_conversion(tables, task_id)


def test_stream_batches_replace_their_jdbc_rows(spark, data_root, scratch_dir):
    from roadlens.streaming import feed as SF
    from roadlens.streaming import jobs as SJ
    url = _derby_url()
    props = dict(PROPS, createTableColumnTypes="monitor_id VARCHAR(16)")
    target = {"url": url, "table": "roadrealtimeanalyze", "properties": props}
    rows = SJ.counted_passes(Tables(spark, os.path.join(data_root, "sf0.001")).messages)
    write = SJ._batch_writer(None, lambda b: SJ._window_partials(b, 5, 5), SJ.WINDOW_KEYS, target)
    write(rows, 3)
    write(rows, 3)
    stored = spark.read.jdbc(url, "roadrealtimeanalyze", properties=PROPS)
    assert stored.count() == SJ._window_partials(rows, 5, 5).count()
    assert {r[0] for r in stored.select("batch_id").distinct().collect()} == {3}
    q = SJ.start_window_totals(SF.file_feed(spark, os.path.join(data_root, "sf0.001",
                                                                "pass_messages.parquet")),
                               None, f"{scratch_dir}/ck", available_now=True,
                               jdbc=dict(target, table="live_state"))
    SJ.run_to_end(q)
    live = spark.read.jdbc(url, "live_state", properties=PROPS)
    assert live.agg(F.sum("car_count")).first()[0] == rows.count()


def test_land_messages_twice_adds_nothing(spark, data_root, scratch_dir):
    msgs = Tables(spark, os.path.join(data_root, "sf0.001")).messages
    passes, quarantine = f"{scratch_dir}/passes", f"{scratch_dir}/quarantine"
    ingest.land_messages(msgs, passes, quarantine)
    ingest.land_messages(msgs, passes, quarantine)
    parsed = ingest.ingest_pass_messages(msgs)
    assert spark.read.parquet(passes).count() == parsed.where("reject_reason IS NULL").count()
    q = spark.read.parquet(quarantine)
    assert q.count() == parsed.where("reject_reason IS NOT NULL").count()
    assert q.where("value IS NULL OR reject_reason IS NULL").count() == 0


def test_merge_into_table_touches_only_gaining_days(spark, data_root, scratch_dir):
    t = Tables(spark, os.path.join(data_root, "sf0.001"))
    table = f"{scratch_dir}/passes"
    t.passes.write.partitionBy("date").parquet(table)
    before = {d: len(os.listdir(os.path.join(table, d))) for d in os.listdir(table)
              if d.startswith("date=")}
    ingest.merge_into_table(spark, table, t.messages)
    merged = spark.read.parquet(table)
    want = ingest.merge_passes(t.passes, t.messages)
    assert merged.select("pass_id").distinct().count() == \
        want.select("pass_id").distinct().count()
    ingest.merge_into_table(spark, table, t.messages)
    assert spark.read.parquet(table).count() == merged.count()
    fresh_days = {f"date={r.date}" for r in want.where("source = 'feed'").select("date")
                  .distinct().collect()}
    for d, n in before.items():
        if d not in fresh_days:
            assert len(os.listdir(os.path.join(table, d))) == n


@pytest.mark.parametrize("task_type", ["areaTopRoad", "oneStepConvert", "withTheCar",
                                       "extractCar", "carTrack"])
def test_run_task_for_every_type(spark, data_root, scratch_dir, task_type):
    tables = Tables(spark, os.path.join(data_root, "sf0.001"))
    usable = tables.tasks.where(F.col("task_type") == task_type) \
        .where("task_params LIKE '%startDate%' AND task_params LIKE '%endDate%'")
    task_id = usable.select(F.min("task_id")).first()[0]
    try:
        out = TK.run_task(spark, tables, task_id, f"{scratch_dir}/out", "result_types").collect()
    except TK.TaskError as err:
        pytest.skip(f"task {task_id} lacks a parameter its analysis needs: {err}")
    assert out and all(r.task_type == task_type for r in out)
    for r in out:
        if "@" not in r.target and not r.target.startswith("result_types."):
            assert os.path.isdir(r.target), r.target


def test_run_task_log_counts_what_was_written(spark, data_root, scratch_dir):
    tables = Tables(spark, os.path.join(data_root, "sf0.001"))
    log = {r.output: r.rows for r in
           TK.run_task(spark, tables, 1007, f"{scratch_dir}/out", "result_log").collect()}
    want = TK.area_top_roads(tables, 1007).count()
    assert log == {"area_top_roads": want, "areaTop3Road": want}
