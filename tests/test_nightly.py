"""The nightly run: what it adds, which days it reports anew, and that a rerun changes nothing."""

from __future__ import annotations

import os

from fixtures import edge_passes, edge_registry, feed_line, messages
from roadlens.operators import common
from roadlens.operators.nightly import monitor_days, nightly_monitor_report


def _files(folder):
    return {os.path.join(a, f): os.path.getmtime(os.path.join(a, f)) for a, _, names in os.walk(folder)
            for f in names if f.endswith(".parquet")}


def test_only_days_with_new_passes_are_reported_anew(spark, scratch_dir):
    table, report, quarantine = (f"{scratch_dir}/{n}" for n in ("passes", "report", "quarantine"))
    edge_passes(spark).write.partitionBy("date").parquet(table)
    registry = edge_registry(spark)
    new = (0, "0002", "00021", "D", "2024-01-02 10:00:00", 130, "2", "02")

    def run(lines):
        rows = nightly_monitor_report(spark, table, messages(spark, lines), registry, quarantine, report).collect()
        return {(str(r.day)[8:], r.monitor_id): tuple(r)[2:] for r in rows}

    first = run(["bad line"])
    assert first["01", "0001"] == (4, 2, 3, (130 + 150 + 125 + 60) / 4, 2, 0)
    assert first["02", "0002"] == (1, 1, 1, 200.0, 2, 1)
    before = _files(report)
    second = run(["bad line", feed_line(new), feed_line(new)])
    assert second == first | {("02", "0002"): (2, 2, 2, 165.0, 2, 0)}
    after = _files(report)
    kept = {f for f in before if "day=2024-01-01" in f}
    assert kept and all(after[f] == before[f] for f in kept)
    stored = _files(table)
    assert run(["bad line", feed_line(new), feed_line(new)]) == second
    assert _files(report) == after and set(_files(table)) >= set(stored)
    assert spark.read.parquet(table).count() == 10 and spark.read.parquet(quarantine).count() == 1


def test_a_report_shuffles_whole_passes_once(spark, monkeypatch):
    """Removal of repeats, totals and vehicles share one shuffle; the others are of cameras and monitors."""
    monkeypatch.setattr(common, "TASK_ROWS", 1)
    plan = monitor_days(edge_passes(spark), edge_registry(spark))._jdf.queryExecution().executedPlan().toString()
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning(" in line]
    assert not [line for line in shuffles if "pass_id" in line or "car#" in line]
    assert len([line for line in shuffles if "REPARTITION_BY_NUM" in line]) == 1
