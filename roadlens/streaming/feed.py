"""Streaming sources for the live feed: (message_id, arrival_time, value)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.sources.tables import MESSAGE_SCHEMA


EPOCH_2020_MS = 1_577_836_800_000


def as_stream_path(spark: SparkSession, path: str) -> str:
    """``path`` as the file source accepts it: a folder or glob stays as it
    is; a single file becomes a glob that matches only that file."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        return f"{path[:-1]}[{path[-1]}]"
    return path


def file_feed(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The feed as Parquet files arriving in a folder (or one file)."""
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(as_stream_path(spark, path))


def kafka_feed(spark: SparkSession, bootstrap_servers: str, topic: str,
               starting_offsets: str = "latest",
               max_offsets_per_trigger: int | None = None) -> DataFrame:
    """The feed from a Kafka topic; needs the Kafka connector on the classpath.

    See :func:`kafka_messages` for the ids.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return kafka_messages(reader.load())


def kafka_messages(raw: DataFrame) -> DataFrame:
    """Kafka records as feed messages.

    ``message_id`` grows with arrival across partitions, so that a retry that
    lands in another partition still counts as the later delivery: milliseconds
    since 2020, then 10 bits of the partition and the last 12 of the offset. It
    is unique for up to 1,024 partitions with at most 4,096 records a
    millisecond each; the topic should stamp records on arrival
    (``message.timestamp.type=LogAppendTime``).
    """
    since = F.unix_millis("timestamp") - F.lit(EPOCH_2020_MS)
    return raw.select(
        (F.shiftleft(since, 22) + F.shiftleft(F.col("partition").cast("long"), 12)
         + F.pmod("offset", F.lit(4096))).alias("message_id"),
        F.col("timestamp").alias("arrival_time"),
        F.col("value").cast("string").alias("value"))
