"""Task parameters: JSON objects from names to arrays of strings.

Only the first element of each array counts. Invalid JSON, a missing name and
an empty array all give NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PARAMS_TYPE = "map<string,array<string>>"

# A whole text that is a JSON object from names to arrays of strings. The JSON
# reader alone also takes numbers for strings and text after the object.
_STRING = r'"[^"\\\x00-\x1f]*+(?:\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4})[^"\\\x00-\x1f]*+)*+"'
_ARRAY = rf"\[\s*(?:{_STRING}\s*(?:,\s*{_STRING}\s*)*)?\]"
_OBJECT = rf"^\s*\{{\s*(?:{_STRING}\s*:\s*{_ARRAY}\s*(?:,\s*{_STRING}\s*:\s*{_ARRAY}\s*)*)?\}}\s*\z"

# Names of the task parameters, as stored in the task table.
START_DATE = "startDate"
END_DATE = "endDate"
TOP_NUM = "topNum"
ROAD_FLOW = "roadFlow"
EXTRACT_NUM = "extractNum"
MIN_SHARED = "minShared"


def params_map(text: Column) -> Column:
    """The parsed parameter map; NULL when the text is not such an object."""
    return F.from_json(text, PARAMS_TYPE)


def params_valid(text: Column) -> Column:
    """Whether the text is a JSON object whose values are arrays of strings."""
    return F.coalesce(text.rlike(_OBJECT), F.lit(False))


def first_param(params: Column, name: str) -> Column:
    return F.try_element_at(params.getItem(name), F.lit(1))


def as_date(value: Column) -> Column:
    return F.when(value.rlike(r"^\d{4}-\d{2}-\d{2}\z"),
                  F.try_to_timestamp(value, F.lit("yyyy-MM-dd")).cast("date"))


def as_whole_number(value: Column) -> Column:
    trimmed = F.trim(value)
    return F.when(trimmed.rlike(r"^[+-]?\d+\z"), trimmed.try_cast("int"))


def as_route(value: Column) -> Column:
    """Comma-joined monitor ids, each trimmed; empty elements dropped."""
    parts = F.transform(F.split(value, ","), lambda x: F.trim(x))
    return F.filter(parts, lambda x: x != F.lit(""))
