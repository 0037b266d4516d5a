"""Matches of a pattern with their places in the text, in Spark SQL expressions.

Places are code points, with the end exclusive. ``regexp_extract_all`` gives
the matches and ``split`` the text between them, so adding up lengths gives
every place without looking at a text position by position.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "struct<start:int,end:int,kind:string,match:string>"


def no_spans() -> Column:
    return F.from_json(F.lit("[]"), f"array<{SPAN}>")


def find(text: Column, kind: str, pattern: str,
         keep: Callable[[Column], Column] | None = None, group: int = 0,
         only_if: Column | None = None) -> Column:
    """Leftmost non-overlapping matches as spans; those failing ``keep`` are dropped after matching.

    ``keep`` tests the given group of a match. ``only_if`` spares rows that
    cannot match the search.
    """
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    tested = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else whole
    gaps = F.split(text, pattern, -1)
    rows = F.arrays_zip(whole.alias("m"), tested.alias("g"),
                        F.slice(gaps, 1, F.size(whole)).alias("gap"))
    start = F.struct(F.lit(0).alias("at"), no_spans().alias("out"))

    def step(acc: Column, x: Column) -> Column:
        first = acc["at"] + F.char_length(x["gap"])
        last = first + F.char_length(x["m"])
        span = F.struct(first.alias("start"), last.alias("end"), F.lit(kind).alias("kind"),
                        x["m"].alias("match"))
        out = F.concat(acc["out"], F.array(span))
        if keep is not None:
            out = F.when(keep(x["g"]), out).otherwise(acc["out"])
        return F.struct(last.alias("at"), out.alias("out"))

    found = F.when(F.size(whole) > 0, F.aggregate(rows, start, step, lambda acc: acc["out"]))
    if only_if is not None:
        found = F.when(only_if, found)
    return F.coalesce(found, no_spans())


def joined(spans: Column, kinds: list[str], by_start: bool) -> Column:
    """``kind:start:end`` of all spans, comma-joined, by start or by the order of ``kinds`` first."""
    place = F.array(*map(F.lit, kinds))
    order = F.transform(spans, lambda s: F.struct(
        *((s["start"], F.array_position(place, s["kind"])) if by_start
          else (F.array_position(place, s["kind"]), s["start"])),
        s["end"], F.concat_ws(":", s["kind"], s["start"], s["end"]).alias("label")))
    return F.array_join(F.transform(F.array_sort(order), lambda s: s["label"]), ",")


def count_of(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def masked(text: Column, spans: Column, name: Callable[[Column], Column]) -> Column:
    """The text with each span replaced by its name; overlapping spans become one."""
    merged = F.aggregate(
        F.array_sort(spans), no_spans(),
        lambda acc, s: F.when(
            (F.size(acc) > 0) & (F.element_at(acc, -1)["end"] > s["start"]),
            F.concat(F.slice(acc, 1, F.size(acc) - 1), F.array(F.struct(
                F.element_at(acc, -1)["start"].alias("start"),
                F.greatest(F.element_at(acc, -1)["end"], s["end"]).alias("end"),
                F.element_at(acc, -1)["kind"].alias("kind"),
                F.element_at(acc, -1)["match"].alias("match")))))
        .otherwise(F.concat(acc, F.array(s))))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out"))
    return F.aggregate(
        merged, start,
        lambda acc, s: F.struct(
            s["end"].alias("at"),
            F.concat(acc["out"], F.array(text.substr(acc["at"] + 1, s["start"] - acc["at"]),
                                         name(s))).alias("out")),
        lambda acc: F.concat(F.array_join(acc["out"], ""),
                             text.substr(acc["at"] + 1, F.char_length(text))))
