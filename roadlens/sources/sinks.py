"""Sinks: tab-separated text folders, catalog tables, JDBC tables and
idempotent appends to Parquet tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _flatten_for_text(df: DataFrame) -> DataFrame:
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, T.ArrayType):
            cols.append(F.array_join(F.col(field.name).cast("array<string>"), ",")
                        .alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


def write_text(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Rows as tab-separated text; arrays are joined with commas, spaces around values stay."""
    _flatten_for_text(df).write.mode(mode).csv(
        path, sep="\t", ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)


def replace_table(df: DataFrame, table: str, path: str | None = None) -> None:
    """Drop and recreate ``table`` (``db.name``) in the catalog from ``df``.

    The database is created when it is missing. With ``path`` the table is
    external and its files live there.
    """
    spark = df.sparkSession
    if "." in table:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {table.split('.')[0]}")
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    writer = df.write.mode("overwrite")
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(table)


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None,
                batch_size: int = 1000) -> None:
    """Append rows to a relational table, one transaction per partition."""
    props = dict(properties or {})
    props.setdefault("batchsize", str(batch_size))
    df.write.mode("append").jdbc(url, table, properties=props)


def replace_jdbc_batch(df: DataFrame, url: str, table: str, batch_id: int,
                       properties: dict | None = None, batch_size: int = 1000) -> None:
    """Write one micro-batch's rows to a relational table so that a replayed
    batch replaces its earlier rows: rows carry ``batch_id``; any rows with
    this id are deleted before the append."""
    spark = df.sparkSession
    props = dict(properties or {})
    jvm = spark.sparkContext._jvm
    conn_props = jvm.java.util.Properties()
    for key, value in props.items():
        if key in ("user", "password"):
            conn_props.setProperty(key, value)
    if "driver" in props:
        jvm.java.lang.Class.forName(props["driver"])
    conn = jvm.java.sql.DriverManager.getConnection(url, conn_props)
    try:
        meta = conn.getMetaData()
        found = any(meta.getTables(None, None, name, None).next()
                    for name in (table, table.upper(), table.lower()))
        if found:
            # Spark's JDBC writer creates quoted column names.
            q = meta.getIdentifierQuoteString().strip()
            stmt = conn.prepareStatement(f"DELETE FROM {table} WHERE {q}batch_id{q} = ?")
            stmt.setLong(1, batch_id)
            stmt.executeUpdate()
            stmt.close()
    finally:
        conn.close()
    append_jdbc(df.withColumn("batch_id", F.lit(batch_id).cast("long")), url, table, props,
                batch_size)


def append_new(df: DataFrame, path: str, key: list[str], partition_by: list[str] | None = None,
               among: Column | None = None) -> None:
    """Append the rows of ``df`` whose ``key`` is not yet in the Parquet table at
    ``path``; a rerun over the same input adds nothing.

    New rows go into new files, so only the partitions that gain rows are
    touched. The existing files are listed when the plan is built, so the
    files being written are not read back. ``among`` may narrow down the stored
    rows that can have one of the new keys.
    """
    spark = df.sparkSession
    fresh = df
    if path_exists(spark, path):
        existing = spark.read.schema(df.schema).parquet(path)
        fresh = df.join((existing if among is None else existing.where(among)).select(*key), key, "left_anti") \
            .select(*df.columns)
    if partition_by:
        fresh.hint("rebalance", *partition_by).write.mode("append").partitionBy(*partition_by).parquet(path)
    else:
        fresh.write.mode("append").parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def write_by_date(df: DataFrame, path: str) -> DataFrame:
    """Write a pass table partitioned by ``date`` to the new folder ``path`` and read it back.

    Rebalancing gives small days one file each and splits busy ones over several tasks.
    """
    df.hint("rebalance", "date").write.partitionBy("date").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
