"""Streaming jobs over the live feed.

Windowed totals are written per micro-batch as partial aggregates (a replayed
batch replaces its own), older batches are added up into ever wider folders, and
the final answer sums the partials. Every message therefore counts however late
it arrives, and no window state has to be kept open for late data.
Landing adds the messages of a micro-batch that the pass table lacks, so a replay
repeats none; alerts use the file sink, whose commit log makes each row land
exactly once across restarts; retry removal checks each micro-batch against a
log of earlier deliveries, and sightings of watched cars check only theirs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadlens.functions import timecols as TC
from roadlens.functions.feed import is_valid, parse_feed, parsed_where
from roadlens.operators.common import bounded_broadcast
from roadlens.operators.ingest import DELIVERY_COLUMNS, land_parsed, retry_copies
from roadlens.session import kept
from roadlens.sources.sinks import path_exists, replace_jdbc_batch
from roadlens.streaming.batches import BatchTable, read_batches

SPEED_LIMIT = 120


def _start(writer, checkpoint: str, available_now: bool, processing_time: str | None):
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def run_to_end(query) -> None:
    """Wait for an ``availableNow`` query and raise its error, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def counted_passes(feed: DataFrame) -> DataFrame:
    """Valid parsed passes with a speed: the rows window totals count."""
    parsed = parse_feed(feed, keep=["message_id", "arrival_time"])
    return parsed_where(parsed, lambda r: is_valid(r) & r["speed"].isNotNull())


# --- windowed totals per monitor -------------------------------------------

def _window_partials(batch: DataFrame, length: int, slide: int,
                     time_column: str = "action_time") -> DataFrame:
    if slide > length:     # times between two windows belong to none
        seconds = F.unix_seconds(time_column)
        start = seconds - F.pmod(seconds, F.lit(slide))
        batch = batch.where(seconds < start + length)
        w = F.struct(F.timestamp_seconds(start).alias("start"),
                     F.timestamp_seconds(start + length).alias("end"))
    else:
        w = F.window(time_column, f"{length} seconds", f"{slide} seconds")
    return batch.groupBy(w.alias("w"), "monitor_id").agg(
        F.count(F.lit(1)).alias("car_count"), F.sum("speed").cast("long").alias("speed_sum")) \
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                "monitor_id", "car_count", "speed_sum")


def _summed(partials: DataFrame, *keys: str) -> DataFrame:
    """Partial counts and sums added up per ``keys``."""
    values = [c for c in partials.columns if c not in keys]
    return partials.groupBy(*keys).agg(*[F.sum(c).cast("long").alias(c) for c in values])


WINDOW_KEYS = ("window_start", "window_end", "monitor_id")
AREA_KEYS = ("area_id", "window_start", "car")


def _batch_writer(out: str | None, build, keys: tuple[str, ...], jdbc: dict | None = None):
    table = BatchTable(out, lambda partials: _summed(partials, *keys)) if out else None

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = build(batch)
        if jdbc:
            rows = rows.persist()
            replace_jdbc_batch(with_mean_speed(rows), jdbc["url"], jdbc["table"], batch_id,
                               jdbc.get("properties"))
        if table:
            table.write(rows, batch_id)
        if jdbc:
            rows.unpersist()
    return write


def start_window_totals(feed: DataFrame, out: str | None, checkpoint: str, length: int = 5,
                        slide: int | None = None, available_now: bool = False,
                        processing_time: str | None = "5 seconds", jdbc: dict | None = None,
                        time_column: str = "action_time"):
    """Per micro-batch, speed sum and pass count per monitor and window of
    ``length`` seconds starting every ``slide`` seconds (epoch aligned),
    written to ``out`` (the roadrealtimeanalyze table, see ``BatchTable``) and, with
    ``jdbc={"url": ..., "table": ..., "properties": {...}}``, with their mean speed to a
    relational table with a ``batch_id`` column; either way a replayed batch replaces
    its own rows. Windows follow ``action_time`` (when the photograph was
    taken) unless ``time_column="arrival_time"`` asks for arrival windows."""
    slide = slide or length
    rows = counted_passes(feed)
    writer = rows.writeStream.foreachBatch(
        _batch_writer(out, lambda b: _window_partials(b, length, slide, time_column), WINDOW_KEYS, jdbc))
    return _start(writer, checkpoint, available_now, processing_time)


def window_totals_from(rows: DataFrame, length: int = 5, slide: int | None = None) -> DataFrame:
    """Window totals of counted passes in one batch computation."""
    return _window_partials(rows, length, slide or length)


def window_totals(spark: SparkSession, out: str) -> DataFrame:
    """The totals so far: the per-batch partials summed per monitor and window."""
    return _summed(read_batches(spark, out), *WINDOW_KEYS)


def with_mean_speed(totals: DataFrame) -> DataFrame:
    """Window totals with the mean speed rounded toward zero."""
    return totals.withColumn("avg_speed", (F.col("speed_sum") / F.col("car_count")).cast("long"))


def live_road_state(totals: DataFrame) -> DataFrame:
    return with_mean_speed(totals).drop("window_end")


# --- passes and distinct plates per district and hour ----------------------

def _area_partials(batch: DataFrame) -> DataFrame:
    valid = batch.where(F.col("area_id").isNotNull())
    hour = F.window("action_time", "1 hour").getField("start")
    return valid.groupBy("area_id", hour.alias("window_start"), "car") \
        .agg(F.count(F.lit(1)).alias("passes"))


def start_area_flow(feed: DataFrame, out: str, checkpoint: str, available_now: bool = False,
                    processing_time: str | None = "5 seconds"):
    """Per micro-batch, passes per (district, hour, plate) into ``out``."""
    parsed = parsed_where(parse_feed(feed, keep=["message_id"]), is_valid)
    writer = parsed.writeStream.foreachBatch(_batch_writer(out, _area_partials, AREA_KEYS))
    return _start(writer, checkpoint, available_now, processing_time)


def area_flow(spark: SparkSession, out: str) -> DataFrame:
    return read_batches(spark, out).groupBy("area_id", "window_start").agg(
        F.sum("passes").cast("long").alias("passes"), F.countDistinct("car").alias("cars"))


# --- per-message outputs through the file sink -----------------------------

def start_speeding_alerts(feed: DataFrame, out: str, checkpoint: str, limit: int = SPEED_LIMIT,
                          available_now: bool = False,
                          processing_time: str | None = "5 seconds"):
    """One alert per valid message with speed above ``limit``, retries included."""
    parsed = parse_feed(feed, keep=["message_id", "arrival_time"])
    alerts = parsed_where(parsed, lambda r: is_valid(r) & (r["speed"] > limit)).select(
        "message_id", "arrival_time", "monitor_id", "car", "action_time", "speed")
    writer = alerts.writeStream.format("parquet").option("path", out).outputMode("append")
    return _start(writer, checkpoint, available_now, processing_time)


def _landing_writer(pass_table: str, quarantine: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_feed(batch, keep=DELIVERY_COLUMNS).persist()
        land_parsed(parsed, pass_table, quarantine)
        parsed.unpersist()
    return write


def start_landing(feed: DataFrame, pass_table: str, quarantine: str, checkpoint: str,
                  available_now: bool = False, processing_time: str | None = "5 seconds"):
    """Land the feed as ``land_messages`` does, into the same pass table and quarantine.

    One query reads the source once and parses each micro-batch once. A batch
    replayed after a failure adds only the messages that did not land yet, so
    each lands exactly once.
    """
    writer = feed.writeStream.foreachBatch(_landing_writer(pass_table, quarantine))
    return _start(writer, checkpoint, available_now, processing_time)


# --- monitors that fell silent ------------------------------------------------

SPAN_KEYS = ["monitor_id", "first_seen", "last_seen"]


def _lively_spans(spans: DataFrame, max_silence: int) -> DataFrame:
    """Spans of time joined wherever at most ``max_silence`` seconds lie between two of a monitor."""
    order = Window.partitionBy("monitor_id").orderBy("first_seen", "last_seen")
    so_far = F.max("last_seen").over(order.rowsBetween(Window.unboundedPreceding, -1))
    silent = F.unix_micros("first_seen") - F.unix_micros(so_far) > max_silence * 1_000_000
    return (spans.withColumn("silent", F.coalesce(silent, F.lit(True)).cast("int"))
            .withColumn("span", F.sum("silent").over(order)).groupBy("monitor_id", "span")
            .agg(F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen")).select(*SPAN_KEYS))


def _signs_of_life(batch: DataFrame, max_silence: int) -> DataFrame:
    """The lively spans of a batch; rejected messages count for the monitor null."""
    # Messages of one period of max_silence are never an outage apart, so each map task sends a row per period.
    period = F.floor(F.unix_seconds("arrival_time") / F.lit(max_silence))
    parsed = parse_feed(batch, keep=["message_id", "arrival_time"])
    monitor = F.when(F.col("reject_reason").isNull(), F.col("monitor_id"))
    return _lively_spans(
        parsed.groupBy(monitor.alias("monitor_id"), period.alias("period")).agg(
            F.min("arrival_time").alias("first_seen"), F.max("arrival_time").alias("last_seen")), max_silence)


def start_outages(feed: DataFrame, out: str, checkpoint: str, max_silence: int = 6 * 3600,
                  available_now: bool = False, processing_time: str | None = "5 seconds"):
    """Follow which monitors send valid messages, and when.

    Kept are only the spans in which a monitor was never silent for more than
    ``max_silence`` seconds (at least 1). Spans of different batches can be joined in any order,
    so late and replayed batches give the same result.
    """
    table = BatchTable(out, lambda spans: _lively_spans(spans, max_silence))
    writer = feed.writeStream.foreachBatch(
        lambda batch, batch_id: table.write(_signs_of_life(batch, max_silence), batch_id))
    return _start(writer, checkpoint, available_now, processing_time)


def outages(spark: SparkSession, out: str, max_silence: int = 6 * 3600) -> DataFrame:
    """Each monitor's outages so far: when it was last seen, and when it came back (null while it is silent).

    A silence without an end is measured up to the latest message of all.
    """
    spans = _lively_spans(read_batches(spark, out), max_silence)
    now = spans.agg(F.max("last_seen")).first()[0]      # one value
    back = F.lead("first_seen").over(Window.partitionBy("monitor_id").orderBy("first_seen"))
    silence = F.unix_micros(F.coalesce("back_at", F.lit(now))) - F.unix_micros("last_seen")
    return spans.where("monitor_id is not null").withColumn("back_at", back) \
        .where(silence > max_silence * 1_000_000).select("monitor_id", "last_seen", "back_at")


# --- producer retries -------------------------------------------------------

def _first_deliveries(rows: DataFrame, batch_id: int, log: str, horizon_seconds: int) -> DataFrame:
    """``rows`` of a batch less those that repeat one of them, or one that earlier batches logged."""
    spark = rows.sparkSession
    span = rows.agg(F.min("arrival_time").alias("lo"), F.max("arrival_time").alias("hi")).first()
    if span.lo is None:
        return rows
    earlier = rows.select(*DELIVERY_COLUMNS)
    reach = dt.timedelta(seconds=horizon_seconds)
    # One spare day each side: the span reads in the session zone, the
    # partitions are UTC days; the exact time filter follows.
    first = (span.lo - reach).date() - dt.timedelta(days=1)
    last = (span.hi + reach).date() + dt.timedelta(days=1)
    days = [f"{log}/arrival_date={first + dt.timedelta(days=i)}"
            for i in range((last - first).days + 1)]
    days = [d for d in days if path_exists(spark, d)]
    if days:
        window = F.col("arrival_time").between(F.lit(span.lo - reach), F.lit(span.hi + reach))
        before = spark.read.option("basePath", log).parquet(*days) \
            .where((F.col("batch_id") < batch_id) & window)
        earlier = earlier.unionByName(before.select(*DELIVERY_COLUMNS))
    return rows.join(retry_copies(rows, earlier, horizon_seconds), "message_id", "left_anti")


def _log_deliveries(rows: DataFrame, batch_id: int, log: str) -> None:
    (rows.select(*DELIVERY_COLUMNS)
     .withColumn("arrival_date", TC.utc_date(F.col("arrival_time")))
     .withColumn("batch_id", F.lit(batch_id).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("arrival_date", "batch_id").parquet(log))


def _dedup_writer(out: str, log: str, horizon_seconds: int):
    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*DELIVERY_COLUMNS).persist()
        _first_deliveries(rows, batch_id, log, horizon_seconds) \
            .write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")
        _log_deliveries(rows, batch_id, log)
        rows.unpersist()
    return write


def start_dedup(feed: DataFrame, out: str, checkpoint: str, horizon_seconds: int = 3600,
                available_now: bool = False, processing_time: str | None = "5 seconds"):
    """Drop producer retries: a message is dropped when an earlier delivery
    (smaller message_id) has the same value, byte for byte, and arrived at
    most ``horizon_seconds`` apart from it.

    Each micro-batch is checked against itself and against the deliveries of
    earlier batches within the horizon of its arrival span, which are kept in
    a delivery log beside the output (``<out>/_deliveries``), partitioned by
    UTC arrival day so a batch lists only the days its horizon touches.
    Output and log are written per ``batch_id``, so a replayed batch
    overwrites its own rows. Across batches the result is exact when
    deliveries reach the stream in message_id order, as they do when ids are
    assigned on arrival; inside a batch any order is handled.
    Everything runs in Spark SQL; no Python runs per value.
    """
    writer = feed.writeStream.foreachBatch(
        _dedup_writer(f"{out}/kept", f"{out}/_deliveries", horizon_seconds))
    return _start(writer, checkpoint, available_now, processing_time)


def deduplicated(spark: SparkSession, out: str) -> DataFrame:
    """The messages kept so far by ``start_dedup``."""
    return spark.read.parquet(f"{out}/kept").select(*DELIVERY_COLUMNS)


# --- sightings of watched cars -----------------------------------------------

SIGHTING_COLUMNS = ["message_id", "arrival_time", "car", "monitor_id", "area_id", "action_time", "speed"]


def _sighting_writer(plates: DataFrame, out: str, log: str, horizon_seconds: int):
    table = BatchTable(out)

    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = parsed_where(parse_feed(batch, keep=list(DELIVERY_COLUMNS)), is_valid)
        seen = parsed.join(plates, "car", "left_semi").persist()
        table.write(_first_deliveries(seen, batch_id, log, horizon_seconds).select(*SIGHTING_COLUMNS), batch_id)
        _log_deliveries(seen, batch_id, log)
        seen.unpersist()
    return write


def start_watchlist(feed: DataFrame, plates: DataFrame, out: str, checkpoint: str,
                    horizon_seconds: int = 3600, available_now: bool = False,
                    processing_time: str | None = "5 seconds"):
    """Report each valid message about a car in ``plates`` (column ``car``), producer retries left out.

    The watch list is computed once, when the job starts, and broadcast to the
    feed while it is small. A retry repeats the text of its message, so it names
    the same car: only deliveries about watched cars are logged and compared, see
    ``start_dedup`` for the rule. A replayed batch replaces its own sightings.
    """
    watched = bounded_broadcast(kept(plates.select("car").where(F.col("car").isNotNull()).distinct()))
    writer = feed.writeStream.foreachBatch(
        _sighting_writer(watched, f"{out}/sightings", f"{out}/_deliveries", horizon_seconds))
    return _start(writer, checkpoint, available_now, processing_time)


def sightings(spark: SparkSession, out: str) -> DataFrame:
    """The sightings reported so far by ``start_watchlist``."""
    return read_batches(spark, f"{out}/sightings")
