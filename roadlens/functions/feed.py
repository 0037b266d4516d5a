"""Parsing of raw feed lines into typed pass columns.

A line holds eight tab-separated fields: date, monitor_id, camera_id, car,
action_time, speed, road_id and area_id. Producers are sloppy, so every field is
cleaned with built-in expressions (no Python per row):

* one trailing carriage return is dropped; a line without exactly eight fields
  is rejected as ``field_count`` and keeps no fields;
* spaces around a field are trimmed; ``''``, ``null`` and ``NULL`` mean NULL;
* monitor, camera and area ids must be digits and are left-padded with zeros
  to at least 4, 5 and 2 digits; road ids must be digits and lose leading zeros;
* ``date`` must read ``yyyy-MM-dd``; ``action_time`` is year-month-day
  hour:minute:second with one- or two-digit fields and valid values, in UTC;
* ``speed`` must be unsigned digits that fit an int;
* a parsed line without a time is rejected as ``bad_time``, else one without a
  monitor as ``no_monitor``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FIELD_NAMES = ["date", "monitor_id", "camera_id", "car", "action_time", "speed",
               "road_id", "area_id"]

# Reject reasons written to the quarantine.
FIELD_COUNT = "field_count"
BAD_TIME = "bad_time"
NO_MONITOR = "no_monitor"

# Minimum widths of the zero-padded id fields.
ID_WIDTHS = {"monitor_id": 4, "camera_id": 5, "area_id": 2}

_TIME_RE = r"^\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}\z"
_DATE_RE = r"^\d{4}-\d{2}-\d{2}\z"
_DIGITS_RE = r"^[0-9]+\z"


def _blank_to_null(field: Column) -> Column:
    trimmed = F.trim(field)
    return F.when(~trimmed.isin("", "null", "NULL"), trimmed)


def _padded_id(field: Column, width: int) -> Column:
    return F.when(field.rlike(_DIGITS_RE),
                  F.lpad(field, F.greatest(F.lit(width), F.length(field)), "0"))


def _road_id(field: Column) -> Column:
    return F.when(field.rlike(_DIGITS_RE), F.regexp_replace(field, r"^0+(?=[0-9])", ""))


def _utc_time(field: Column) -> Column:
    with_zone = F.concat(field, F.lit(" +0000"))
    return F.when(field.rlike(_TIME_RE),
                  F.try_to_timestamp(with_zone, F.lit("y-M-d H:m:s Z")))


def _date(field: Column) -> Column:
    return F.when(field.rlike(_DATE_RE), field.try_cast("date"))


def parse_feed(messages: DataFrame, value_col: str = "value",
               keep: list[str] | None = None) -> DataFrame:
    """Typed pass columns plus ``reject_reason`` for each feed message.

    ``keep`` lists input columns carried through (default: all but the value).
    """
    keep = [c for c in messages.columns if c != value_col] if keep is None else keep
    value = F.col(value_col)
    line = F.when(value.endswith("\r"), value.substr(F.lit(1), F.length(value) - 1)) \
        .otherwise(value)
    with_fields = messages.select(*keep, F.split(line, "\t", -1).alias("_f"))
    ok = F.size("_f") == 8
    raw = {name: F.when(ok, _blank_to_null(F.col("_f").getItem(i)))
           for i, name in enumerate(FIELD_NAMES)}
    staged = with_fields.select(*keep, ok.alias("_ok"),
                                *[raw[n].alias(f"_{n}") for n in FIELD_NAMES])
    parsed = staged.select(
        *keep,
        F.col("_ok"),
        _date(F.col("_date")).alias("date"),
        _padded_id(F.col("_monitor_id"), ID_WIDTHS["monitor_id"]).alias("monitor_id"),
        _padded_id(F.col("_camera_id"), ID_WIDTHS["camera_id"]).alias("camera_id"),
        F.col("_car").alias("car"),
        _utc_time(F.col("_action_time")).alias("action_time"),
        F.when(F.col("_speed").rlike(_DIGITS_RE), F.col("_speed").try_cast("int")).alias("speed"),
        _road_id(F.col("_road_id")).alias("road_id"),
        _padded_id(F.col("_area_id"), ID_WIDTHS["area_id"]).alias("area_id"),
    )
    reason = (F.when(~F.col("_ok"), F.lit(FIELD_COUNT))
              .when(F.col("action_time").isNull(), F.lit(BAD_TIME))
              .when(F.col("monitor_id").isNull(), F.lit(NO_MONITOR)))
    return parsed.withColumn("reject_reason", reason).drop("_ok")


def parsed_where(parsed: DataFrame, predicate: Callable[[Column], Column]) -> DataFrame:
    """Rows of a parsed feed for which ``predicate(row)`` holds; ``row`` is a
    struct of the parsed columns, e.g. ``lambda r: r["reject_reason"].isNull()``.

    A plain ``where`` would be pushed below the parsing projections, and
    Catalyst would inline the split and every field expression into the
    predicate, evaluating the parse several times per line. Emitting each row
    through a zero-or-one element array keeps the predicate above the parse,
    which then runs once per line.
    """
    row = F.struct(*[F.col(c) for c in parsed.columns])
    return parsed.select(F.inline(F.filter(F.array(row), predicate)))


def is_valid(row: Column) -> Column:
    return row["reject_reason"].isNull()
