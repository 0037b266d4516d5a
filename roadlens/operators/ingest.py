"""The raw feed as typed passes: parsing with a reject reason, producer
retries, lateness of deliveries, feed quality per day, landing, and merging
new feed passes into the pass table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.functions import timecols as TC
from roadlens.functions.feed import (BAD_TIME, FIELD_COUNT, NO_MONITOR, is_valid, parse_feed,
                                     parsed_where)
from roadlens.operators.common import unique_passes
from roadlens.sources.sinks import append_new, path_exists
from roadlens.sources.tables import PASS_COLUMNS, PASS_SCHEMA

PARSED_COLUMNS = ["message_id", "date", "monitor_id", "camera_id", "car", "action_time",
                  "speed", "road_id", "area_id", "reject_reason"]
PARSED_SCHEMA = ("message_id long, date date, monitor_id string, camera_id string, car string, "
                 "action_time timestamp, speed int, road_id string, area_id string, reject_reason string")
QUARANTINE_COLUMNS = [*PARSED_COLUMNS, "arrival_time", "value"]
NATURAL_KEY = ["monitor_id", "camera_id", "car", "action_time"]
DELIVERY_COLUMNS = ["message_id", "arrival_time", "value"]


def retry_copies(batch: DataFrame, earlier: DataFrame, horizon_seconds: int) -> DataFrame:
    """Rows of ``batch`` that repeat, byte for byte, the value of a delivery
    in ``earlier`` with a smaller message_id whose arrival is at most
    ``horizon_seconds`` away.

    The join key is (hash of value, value, arrival bucket as wide as the
    horizon); ``earlier`` is copied to the neighbouring buckets and the exact
    test runs after the join, so work grows with the deliveries of one value
    inside one horizon, never with all deliveries of a frequent value.
    """
    def bucket(c):
        return F.floor(F.unix_seconds(c) / F.lit(horizon_seconds))
    left = batch.select(*DELIVERY_COLUMNS, F.xxhash64("value").alias("_h"),
                        bucket(F.col("arrival_time")).alias("_b"))
    right = earlier.select(F.xxhash64("value").alias("_h"), F.col("value").alias("_v"),
                           F.col("message_id").alias("_mid"), F.col("arrival_time").alias("_at"),
                           F.explode(F.sequence(bucket(F.col("arrival_time")) - 1,
                                                bucket(F.col("arrival_time")) + 1)).alias("_b"))
    cond = ((left["_h"] == right["_h"]) & (left["_b"] == right["_b"])
            & (left["value"] == right["_v"]) & (right["_mid"] < left["message_id"])
            & (F.abs(F.unix_seconds(left["arrival_time"]) - F.unix_seconds(right["_at"]))
               <= horizon_seconds))
    return left.join(right, cond, "left_semi").select(*DELIVERY_COLUMNS)


def feed_id(id_column: str) -> Column:
    """The pass_id of a feed message from its message_id, or the other way round.

    Load ids and message ids are 0 or more, so passes from the feed have negative
    ids of their own, the same in every run and by every way into the pass table.
    """
    return F.lit(-1).cast("long") - F.col(id_column)


def ingest_pass_messages(messages: DataFrame) -> DataFrame:
    """One typed row per feed message, with ``reject_reason`` NULL if valid."""
    return parse_feed(messages, keep=["message_id"]).select(*PARSED_COLUMNS)


def valid_feed_passes(messages: DataFrame, *extra: str) -> DataFrame:
    parsed = parse_feed(messages, keep=["message_id", *extra])
    return parsed_where(parsed, is_valid).drop("reject_reason")


def late_message_counts(messages: DataFrame, threshold: int = 60) -> DataFrame:
    """Per UTC day of action time: valid deliveries, those later than
    ``threshold`` seconds, and the worst delay in seconds."""
    v = valid_feed_passes(messages, "arrival_time")
    delay = F.unix_seconds("arrival_time") - F.unix_seconds("action_time")
    return v.groupBy(TC.utc_date(F.col("action_time")).alias("action_date")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(delay > threshold).alias("late_messages"),
        F.max(delay).cast("long").alias("max_delay_seconds"))


def new_feed_passes(passes: DataFrame, messages: DataFrame) -> DataFrame:
    """Feed passes whose natural key (monitor, camera, car, action_time; NULL
    equals NULL) is in no stored pass: the earliest delivery of each."""
    feed = valid_feed_passes(messages)
    # Valid feed rows always have an action_time, a part of the key, so only
    # stored passes inside the feed's time span can match; the span becomes a
    # filter pushed into the scan of the stored table.
    span = feed.agg(F.min("action_time").alias("lo"), F.max("action_time").alias("hi")).first()
    stored = passes.select(*NATURAL_KEY)
    if span.lo is not None:
        stored = stored.where(F.col("action_time").between(F.lit(span.lo), F.lit(span.hi)))
    cond = [feed[c].eqNullSafe(stored[c]) for c in NATURAL_KEY]
    fresh = feed.join(stored, cond, "left_anti")
    first = fresh.groupBy(*[F.col(c) for c in NATURAL_KEY]).agg(
        F.min(F.struct("message_id", "date", "speed", "road_id", "area_id")).alias("m"))
    return first.select(
        feed_id("m.message_id").alias("pass_id"),
        F.col("m.date").alias("date"), "monitor_id", "camera_id", "car", "action_time",
        F.col("m.speed").alias("speed"), F.col("m.road_id").alias("road_id"),
        F.col("m.area_id").alias("area_id"), F.lit("feed").alias("source"))


def merge_passes(passes: DataFrame, messages: DataFrame) -> DataFrame:
    """The pass table (each pass once, source 'table') plus the feed passes it
    lacks (source 'feed'). Merging the same feed into the result adds nothing."""
    stored = unique_passes(passes, *passes.columns)
    if "source" not in passes.columns:
        stored = stored.withColumn("source", F.lit("table"))
    fresh = new_feed_passes(passes, messages)
    return stored.unionByName(fresh)


def land_parsed(parsed: DataFrame, pass_table: str, quarantine: str) -> None:
    """Land parsed messages (with arrival_time and value), see ``land_messages``."""
    ids = parsed.agg(F.min("message_id").alias("first"), F.max("message_id").alias("last")).first()
    if ids.first is None and path_exists(parsed.sparkSession, pass_table):
        return
    # Only stored rows in the id range of the new ones can be the same messages; the scan skips other files.
    first, last = ids.first or 0, ids.last or 0
    valid = parsed_where(parsed, is_valid).withColumn("pass_id", feed_id("message_id")).select(*PASS_COLUMNS)
    append_new(valid, pass_table, ["pass_id"], ["date"], F.col("pass_id").between(-1 - last, -1 - first))
    quarantine_rejected(parsed, quarantine, F.col("message_id").between(first, last))


def quarantine_rejected(parsed: DataFrame, quarantine: str, among: Column | None = None) -> None:
    """Append the rejected messages that ``quarantine`` lacks, with their fields, reason and raw value."""
    rejected = parsed_where(parsed, lambda r: ~is_valid(r)).select(*QUARANTINE_COLUMNS)
    append_new(rejected, quarantine, ["message_id"], among=among)


def land_messages(messages: DataFrame, pass_table: str, quarantine: str) -> None:
    """Write valid feed passes to the pass table at ``pass_table`` (partitioned by
    ``date``), one row per message, and rejected messages to ``quarantine``.

    Messages that landed before, in whatever way, are not written again, so a rerun
    over the same input adds nothing. Rows have the columns of all passes; see
    ``feed_id`` for their ids.
    """
    land_parsed(parse_feed(messages, keep=DELIVERY_COLUMNS), pass_table, quarantine)


def landed(spark: SparkSession, pass_table: str, quarantine: str) -> DataFrame:
    """Every message landed so far, as ``ingest_pass_messages`` returns it."""
    # The schema is given, since a feed may have had no valid line, or none to reject.
    passes = spark.read.schema(PASS_SCHEMA).parquet(pass_table).where(F.col("pass_id") < 0) \
        .withColumns({"message_id": feed_id("pass_id"), "reject_reason": F.lit(None).cast("string")})
    rejected = spark.read.schema(PARSED_SCHEMA).parquet(quarantine)
    return passes.select(*PARSED_COLUMNS).unionByName(rejected.select(*PARSED_COLUMNS))


def merge_into_table(spark, pass_table: str, messages: DataFrame) -> None:
    """Append to the day-partitioned pass table at ``pass_table`` the feed
    passes whose natural key it lacks (see ``new_feed_passes``).

    New rows go into new files of the ``date`` partitions that gain rows;
    no other partition is touched, and a rerun finds nothing to add.
    """
    stored = spark.read.schema(PASS_SCHEMA).parquet(pass_table)
    fresh = new_feed_passes(stored, messages).select(*PASS_COLUMNS)
    fresh.hint("rebalance", "date").write.mode("append").partitionBy("date").parquet(pass_table)


def _quality_counts(messages: DataFrame, horizon_seconds: int) -> tuple[DataFrame, dict[str, Column]]:
    """Each message with its reject reason and whether it is a retry, and the counts to take of them."""
    retries = retry_copies(messages, messages, horizon_seconds) \
        .select("message_id", F.lit(True).alias("_retry"))
    parsed = parse_feed(messages, keep=["message_id", "arrival_time"]) \
        .select("message_id", TC.utc_date(F.col("arrival_time")).alias("arrival_date"), "reject_reason")
    reason = F.col("reject_reason")
    return parsed.join(retries, "message_id", "left"), {
        "valid": F.count_if(reason.isNull()),
        FIELD_COUNT: F.count_if(reason == FIELD_COUNT),
        BAD_TIME: F.count_if(reason == BAD_TIME),
        NO_MONITOR: F.count_if(reason == NO_MONITOR),
        "retries": F.count_if(F.col("_retry").isNotNull())}


def feed_quality_by_day(messages: DataFrame, horizon_seconds: int = 3600) -> DataFrame:
    """Per UTC day of arrival: deliveries, valid ones, each reject reason, and
    producer retries (deliveries repeating an earlier delivery's value, byte
    for byte, at most ``horizon_seconds`` apart)."""
    rows, counts = _quality_counts(messages, horizon_seconds)
    return rows.groupBy("arrival_date").agg(
        F.count(F.lit(1)).alias("messages"), *[c.alias(name) for name, c in counts.items()])


def feed_quality_by_producer_day(messages: DataFrame, producers: DataFrame,
                                 horizon_seconds: int = 3600) -> DataFrame:
    """``feed_quality_by_day`` for each producer; messages without a known one form a group of their own.

    A retry counts for the producer that sent it, whoever sent the first copy.
    """
    rows, counts = _quality_counts(messages, horizon_seconds)
    return rows.join(producers.select("message_id", "producer_id"), "message_id", "left") \
        .groupBy("producer_id", "arrival_date").agg(
            F.count(F.lit(1)).alias("deliveries"), *[c.alias(name) for name, c in counts.items()])
