"""Streaming jobs stopped and restarted from their checkpoints give the same
final answer as the batch statement over the whole feed: nothing lost,
nothing repeated."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from compare import diff, duckdb_rows, spark_rows
from fixtures import messages
from roadlens.operators import cars, ingest
from roadlens.plans.expected_sql import expected_sql
from roadlens.sources.tables import Tables
from roadlens.streaming import feed as SF
from roadlens.streaming import jobs as SJ
from roadlens.streaming.batches import BatchTable, finished_ranges, read_batches

SQL = expected_sql()


@pytest.fixture(scope="module")
def dataset(data_root):
    return os.path.join(data_root, "sf0.001")


def _deliver(spark, dataset, watch, part):
    """Append one half of the stored feed (by message_id) to ``watch``."""
    msgs = Tables(spark, dataset).messages
    cut = msgs.agg(F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY message_id)")).first()[0]
    half = msgs.where(F.col("message_id") <= cut) if part == 0 else msgs.where(F.col("message_id") > cut)
    half.coalesce(2).write.mode("append").parquet(watch)


def _two_runs(spark, dataset, root, start):
    watch = f"{root}/feed"
    for part in (0, 1):
        _deliver(spark, dataset, watch, part)
        queries = start(SF.file_feed(spark, watch))
        for q in queries if isinstance(queries, tuple) else (queries,):
            SJ.run_to_end(q)


def _check(got_df, dataset, name):
    got, want = spark_rows(got_df), duckdb_rows(dataset, SQL[name])
    assert got == want, diff(got, want)


def test_sliding_window_totals(spark, dataset, scratch_dir):
    out, ck = f"{scratch_dir}/t", f"{scratch_dir}/ck"
    _two_runs(spark, dataset, scratch_dir,
              lambda f: SJ.start_window_totals(f, out, ck, 10, 5, available_now=True))
    got = SJ.window_totals(spark, out)
    tumbling = SJ.counted_passes(Tables(spark, dataset).messages)
    # Each message lies in exactly two 10-second windows sliding by 5 seconds.
    assert got.agg(F.sum("car_count")).first()[0] == 2 * tumbling.count()


def test_dedup_restart(spark, dataset, scratch_dir):
    out, ck = f"{scratch_dir}/d", f"{scratch_dir}/ck"
    _two_runs(spark, dataset, scratch_dir,
              lambda f: SJ.start_dedup(f, out, ck, available_now=True))
    _check(SJ.deduplicated(spark, out), dataset, "stream_dedup_messages")


def test_outages_in_any_order_of_messages(spark, scratch_dir):
    """Lines made up for the test: a late batch ends one outage early and splits another."""
    line = "2024-01-01\t{}\t00011\tA1\t2024-01-01 00:00:00\t50\t1\t01"
    seen = [("0001", "2024-01-01 00:00:00"), ("0001", "2024-01-01 06:00:00"), ("0001", "2024-01-01 12:00:01"),
            ("0002", "2024-01-01 01:00:00"), ("0002", "2024-01-01 20:00:00"), ("0002", "2024-01-01 08:00:00"),
            ("x", "2024-01-01 18:00:02"), ("0003", "2024-01-01 15:00:00")]
    want = {("0001", 6, 12), ("0001", 12, None), ("0002", 1, 8), ("0002", 8, 20)}
    rows = messages(spark, [line.format(m) for m, _ in seen], [when for _, when in seen])
    for name, parts in (("a", ["message_id <= 4", "message_id > 4"]), ("b", ["message_id > 5", "message_id <= 5"]),
                        ("c", [f"message_id = {i}" for i in (8, 3, 6, 1, 7, 5, 2, 4)])):
        table = BatchTable(f"{scratch_dir}/{name}", lambda spans: SJ._lively_spans(spans, 21600), width=2)
        for number, part in enumerate(parts):
            table.write(SJ._signs_of_life(rows.where(part), 21600), number)
        got = {(r.monitor_id, r.last_seen.hour, r.back_at and r.back_at.hour)
               for r in SJ.outages(spark, f"{scratch_dir}/{name}").collect()}
        assert got == want


def test_windows_apart_from_each_other(spark):
    rows = spark.sql("SELECT timestamp_seconds(s) AS action_time, 'm' AS monitor_id, 10 AS speed "
                     "FROM VALUES (0), (4), (5), (11), (13), (19), (20) AS t(s)")
    got = {(int(r.window_start.timestamp()), int(r.window_end.timestamp()), r.car_count)
           for r in SJ.window_totals_from(rows, 5, 10).collect()}
    assert got == {(0, 5, 2), (10, 15, 2), (20, 25, 1)}


def test_watchlist_compares_plates_exactly_and_skips_retries(spark, scratch_dir):
    """Lines made up for the test: a retry in the same batch, one in the next, and one after the horizon."""
    line = "2024-01-01\t0001\t00011\t{}\t2024-01-01 08:00:00\t50\t1\t01"
    seen = line.format("A1")
    first = messages(spark, [seen, seen, line.format("a1"), line.format(""), "A1"])
    later = messages(spark, [seen, seen], ["2024-01-01 12:59:59", "2024-01-01 14:30:00"]) \
        .withColumn("message_id", F.col("message_id") + 10)
    write = SJ._sighting_writer(spark.createDataFrame([("A1",), ("",)], "car string"), f"{scratch_dir}/s",
                                f"{scratch_dir}/log", 3600)
    for batch, number in ((first, 0), (later, 1), (later, 1)):
        write(batch, number)
    assert sorted(r.message_id for r in read_batches(spark, f"{scratch_dir}/s").collect()) == [1, 12]


def test_folders_stay_few_over_many_batches_and_a_restart(spark, scratch_dir):
    """Every batch counts once, also where a batch runs again or a merge broke off."""
    out = f"{scratch_dir}/t"

    def add_up(rows):
        return rows.groupBy("k").agg(F.sum("n").alias("n"))

    def total():
        return {r.k: r.n for r in add_up(read_batches(spark, out)).collect()}

    table = BatchTable(out, add_up, width=3)
    for b in range(40):
        if b == 17:        # the run ends after the merge, before the stream notes the batch as done
            table = BatchTable(out, add_up, width=3)
            table.write(spark.createDataFrame([(0, 1), (1, 16)], "k int, n long"), 16)
        if b == 26:        # a merge that never completed
            spark.range(1).write.parquet(f"{out}/batches_18_26")
            os.remove(f"{out}/batches_18_26/_SUCCESS")
        table.write(spark.createDataFrame([(0, 1), (b % 2 + 1, b)], "k int, n long"), b)
        if b in (16, 17, 26, 39):
            assert total()[0] == b + 1
    assert sum(total().values()) == 40 + sum(range(40))
    assert len(finished_ranges(spark, out)) <= 6 and len(os.listdir(out)) <= 15


def test_feed_of_rejected_lines_reads_back(spark, scratch_dir):
    bad = messages(spark, ["", "x\ty"])
    SJ._landing_writer(f"{scratch_dir}/p", f"{scratch_dir}/q")(bad, 0)
    got = ingest.landed(spark, f"{scratch_dir}/p", f"{scratch_dir}/q").collect()
    assert sorted((r.message_id, r.reject_reason) for r in got) == [(1, "field_count"), (2, "field_count")]
