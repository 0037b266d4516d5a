"""Time expressions that read UTC whatever the session time zone is.

Day, hour and bucket boundaries are computed from epoch seconds, so they do not
depend on ``spark.sql.session.timeZone``; text labels format the UTC wall clock.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Bucket sizes accepted by flow_by_time_bucket, in seconds. Each divides a day,
# so epoch-aligned buckets are also aligned to midnight UTC.
BUCKET_SECONDS = {"day": 86400, "hour": 3600, "5 minutes": 300, "minute": 60}


def epoch_seconds(ts: Column) -> Column:
    return F.unix_seconds(ts)


def utc_date(ts: Column) -> Column:
    """The UTC calendar day of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def bucket_start(ts: Column, seconds: int) -> Column:
    """Start of the epoch-aligned bucket of ``seconds`` that holds ``ts``."""
    secs = F.unix_seconds(ts)
    return F.timestamp_seconds(secs - F.pmod(secs, F.lit(seconds)))


def format_utc(ts: Column, pattern: str) -> Column:
    """``date_format`` of the UTC wall clock, independent of the session zone."""
    return F.date_format(F.to_utc_timestamp(ts, F.current_timezone()), pattern)


def hour_of_day(ts: Column) -> Column:
    return F.pmod(F.floor(F.unix_seconds(ts) / F.lit(3600)), F.lit(24)).cast("int")
