"""Helpers every analysis uses: pass de-duplication, date ranges, bounded
broadcasts and task lookup."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens.functions import params as P

DateLike = str | dt.date | None

# Dimension tables above this many rows are joined by Spark's own choice
# (adaptive execution still broadcasts them when their real size is small).
BROADCAST_ROW_LIMIT = 100_000
TASK_ROWS = 1_000_000


def unique_passes(passes: DataFrame, *columns: str) -> DataFrame:
    """One row per ``pass_id``, keeping ``columns``.

    Re-delivered passes repeat exactly (rows equal in ``pass_id`` are equal
    in every column), so a ``distinct`` over the projected columns keeps one
    copy. It plans as a hash aggregate with grouping keys only: the
    projection comes first, so the shuffle carries only the needed columns;
    each map task drops its own copies first, so even a pass repeated
    millions of times sends one row per task; and ``pass_id`` in the key
    spreads rows evenly. (``dropDuplicates(["pass_id"])`` would need
    ``first()`` buffers for string columns, which Spark can only run as a
    sort-based aggregate.)
    """
    keep = ["pass_id"] + [c for c in dict.fromkeys(columns) if c != "pass_id"]
    return passes.select(*keep).distinct()


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """``rows`` with equal ``keys`` together, in as many tasks as keep about TASK_ROWS rows each.

    Later removal of repeats and grouping by these keys need no other shuffle, and a
    task's memory doesn't grow with the table.
    """
    return rows.repartition(rows.count() // TASK_ROWS + 1, *keys)


def _as_date(value: DateLike) -> Column:
    return F.lit(value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value)))


def date_filter(start: DateLike = None, end: DateLike = None, column: str = "date") -> Column:
    """``column`` between ``start`` and ``end``, both included; either may be open.

    Date literals keep the predicate pushable into the Parquet scan and into
    partition pruning of a day-partitioned table.
    """
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(column) >= _as_date(start))
    if end is not None:
        cond = cond & (F.col(column) <= _as_date(end))
    return cond


def in_dates(df: DataFrame, start: DateLike = None, end: DateLike = None,
             column: str = "date") -> DataFrame:
    if start is None and end is None:
        return df
    return df.where(date_filter(start, end, column))


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``broadcast(df)`` when it holds at most ``max_rows`` rows, else ``df``.

    The check reads at most ``max_rows + 1`` rows of a dimension table, so the
    broadcast size is proven rather than assumed.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


class TaskError(ValueError):
    """A task is missing or lacks a parameter its analysis needs."""


def task_parameters(tasks: DataFrame) -> DataFrame:
    """Every task's parameters as typed columns; all are null where the text is not valid."""
    m = F.when(P.params_valid(F.col("task_params")), P.params_map(F.col("task_params")))
    return tasks.select(
        "task_id", "task_type",
        P.params_valid(F.col("task_params")).alias("params_valid"),
        P.as_date(P.first_param(m, P.START_DATE)).alias("start_date"),
        P.as_date(P.first_param(m, P.END_DATE)).alias("end_date"),
        P.as_whole_number(P.first_param(m, P.TOP_NUM)).alias("top_num"),
        F.when(P.first_param(m, P.ROAD_FLOW).isNotNull(),
               P.as_route(P.first_param(m, P.ROAD_FLOW))).alias("route"),
        P.as_whole_number(P.first_param(m, P.EXTRACT_NUM)).alias("extract_num"),
        P.as_whole_number(P.first_param(m, P.MIN_SHARED)).alias("min_shared"),
    )


def load_task(tasks: DataFrame, task_id: int) -> dict:
    """The parsed parameters of one task, as a Python dict.

    The one row is fetched with a pushed-down ``task_id`` filter; task
    parameters (and single scalars such as a maximum id) are the only values
    batch jobs bring to the driver.
    """
    rows = task_parameters(tasks.where(F.col("task_id") == F.lit(task_id))).limit(2).collect()
    if not rows:
        raise TaskError(f"task {task_id} does not exist")
    return rows[0].asDict()


def require(task: dict, *names: str) -> list:
    missing = [n for n in names if task.get(n) in (None, [])]
    if missing:
        raise TaskError(f"task {task['task_id']} lacks {', '.join(missing)}")
    return [task[n] for n in names]


def first_task_of_type(tasks: DataFrame, task_type: str, *needs: str) -> int:
    """The smallest task id of ``task_type`` whose parameters give ``needs``."""
    parsed = task_parameters(tasks.where(F.col("task_type") == task_type))
    for name in needs:
        parsed = parsed.where(F.col(name).isNotNull())
        if name == "route":
            parsed = parsed.where(F.size("route") > 0)
    row = parsed.agg(F.min("task_id").alias("t")).collect()[0]
    if row["t"] is None:
        raise TaskError(f"no {task_type} task gives {', '.join(needs)}")
    return int(row["t"])
