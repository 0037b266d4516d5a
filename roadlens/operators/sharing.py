"""Passes for people outside: no plates, and no hour in which few vehicles passed."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadlens.functions import timecols as TC
from roadlens.operators.common import spread

_BLOCK = 64      # bytes of a SHA-256 block


def keyed_hash(secret: str, message: Column) -> Column:
    """HMAC-SHA256 of a text as lowercase hex, in Spark's own expressions."""
    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > _BLOCK else key).ljust(_BLOCK, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, message.cast("binary")), 256))), 256)


def shareable_passes(passes: DataFrame, secret: str, min_cars: int = 5) -> DataFrame:
    """Passes with a token in place of the plate, where at least ``min_cars`` cars passed in the hour.

    A car has one token per UTC day and another the next day. Tokens are keyed
    hashes, so trying all plates finds none without ``secret``; whoever keeps the
    secret can make the same tokens again.
    """
    # Repeated passes share monitor and hour, so one shuffle serves their removal and the count of cars.
    hour = ["monitor_id", "hour"]
    rows = spread(passes.where("car is not null").select(
        "pass_id", "monitor_id", "car", "action_time", "road_id", "area_id", "speed",
        TC.bucket_start(F.col("action_time"), 3600).alias("hour")), *hour).distinct()
    by_hour = Window.partitionBy(*hour)
    counted = rows.withColumn("nth_car", F.dense_rank().over(by_hour.orderBy("car"))) \
        .withColumn("cars", F.max("nth_car").over(by_hour))
    day = TC.utc_date(F.col("action_time")).cast("string")
    return counted.where(F.col("cars") >= min_cars).select(
        "hour", "monitor_id", "road_id", "area_id", "speed",
        keyed_hash(secret, F.concat_ws(" ", day, "car")).alias("car_token"))
