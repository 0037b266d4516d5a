"""Readers for the road-checkpoint tables.

Every reader passes an explicit schema, so no job pays for schema inference
and Catalyst can prune columns and push filters down to the Parquet scan (and
prune ``date`` partitions when the pass table is partitioned by day).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PASS_SCHEMA = T.StructType([
    T.StructField("pass_id", T.LongType(), False),
    T.StructField("date", T.DateType(), False),
    T.StructField("monitor_id", T.StringType(), False),
    T.StructField("camera_id", T.StringType(), True),
    T.StructField("car", T.StringType(), True),
    T.StructField("action_time", T.TimestampType(), False),
    T.StructField("speed", T.IntegerType(), True),
    T.StructField("road_id", T.StringType(), True),
    T.StructField("area_id", T.StringType(), True),
])

PASS_COLUMNS = [f.name for f in PASS_SCHEMA.fields]

REGISTRY_SCHEMA = T.StructType([
    T.StructField("monitor_id", T.StringType(), False),
    T.StructField("camera_id", T.StringType(), False),
])

AREA_SCHEMA = T.StructType([
    T.StructField("area_id", T.StringType(), False),
    T.StructField("area_name", T.StringType(), False),
])

TASK_SCHEMA = T.StructType([
    T.StructField("task_id", T.LongType(), False),
    T.StructField("task_name", T.StringType(), False),
    T.StructField("create_time", T.StringType(), False),
    T.StructField("start_time", T.StringType(), True),
    T.StructField("finish_time", T.StringType(), True),
    T.StructField("task_type", T.StringType(), False),
    T.StructField("task_status", T.StringType(), False),
    T.StructField("task_params", T.StringType(), False),
])

MESSAGE_SCHEMA = T.StructType([
    T.StructField("message_id", T.LongType(), False),
    T.StructField("arrival_time", T.TimestampType(), False),
    T.StructField("value", T.StringType(), False),
])

PRODUCER_SCHEMA = T.StructType([
    T.StructField("message_id", T.LongType(), False),
    T.StructField("producer_id", T.StringType(), True),
])

TABLE_SCHEMAS = {
    "monitor_flow_action": PASS_SCHEMA,
    "monitor_camera_info": REGISTRY_SCHEMA,
    "area_info": AREA_SCHEMA,
    "task": TASK_SCHEMA,
    "pass_messages": MESSAGE_SCHEMA,
    "message_producers": PRODUCER_SCHEMA,
}


def read_parquet(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


@dataclass(frozen=True)
class Tables:
    """The tables of one dataset, stored as ``<base>/<name>.parquet``.

    ``base`` may equally hold folders (for example a pass table partitioned by
    ``date``); Spark reads both the same way.
    """

    spark: SparkSession
    base: str

    def path(self, name: str) -> str:
        return f"{self.base.rstrip('/')}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return read_parquet(self.spark, self.path(name), TABLE_SCHEMAS[name])

    def register_views(self) -> None:
        """Expose the tables as temporary views under their names, for
        ``spark.sql``."""
        for name in TABLE_SCHEMAS:
            self.read(name).createOrReplaceTempView(name)

    @property
    def passes(self) -> DataFrame:
        return self.read("monitor_flow_action")

    @property
    def registry(self) -> DataFrame:
        return self.read("monitor_camera_info")

    @property
    def areas(self) -> DataFrame:
        return self.read("area_info")

    @property
    def tasks(self) -> DataFrame:
        return self.read("task")

    @property
    def messages(self) -> DataFrame:
        return self.read("pass_messages")

    @property
    def producers(self) -> DataFrame:
        return self.read("message_producers")
