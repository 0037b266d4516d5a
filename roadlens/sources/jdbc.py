"""Relational stores over JDBC: the district table and task rows.

Spark's JDBC source pushes the ``task_id`` filter into the query, so a task
lookup reads one row. Any JDBC driver on the classpath works; tests use the
embedded Derby database that ships with Spark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_jdbc_table(spark: SparkSession, url: str, table: str,
                    properties: dict | None = None) -> DataFrame:
    return spark.read.jdbc(url, table, properties=dict(properties or {}))


def read_areas(spark: SparkSession, url: str, table: str = "area_info",
               properties: dict | None = None) -> DataFrame:
    """The district dimension: (area_id, area_name)."""
    df = read_jdbc_table(spark, url, table, properties)
    cols = {c.lower(): c for c in df.columns}
    return df.select(F.col(cols["area_id"]).cast("string").alias("area_id"),
                     F.col(cols["area_name"]).cast("string").alias("area_name"))


def read_task(spark: SparkSession, url: str, task_id: int, table: str = "task",
              properties: dict | None = None) -> DataFrame:
    """The task row with ``task_id`` (the filter runs in the database)."""
    df = read_jdbc_table(spark, url, table, properties)
    cols = {c.lower(): c for c in df.columns}
    renamed = df.select(*[F.col(orig).alias(low) for low, orig in cols.items()])
    return renamed.where(F.col("task_id") == F.lit(task_id)) \
        .withColumn("task_id", F.col("task_id").cast("long"))
