"""Spark session settings and the shared work folder.

Jobs never pick a machine-local folder for state: checkpoints, staging tables
and stream outputs live under the shared folder the cluster names in
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: adaptive execution (runtime broadcast
# conversion, partition coalescing, skew-join splitting) and UTC wall clocks.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Checkpointed rows leave the shared folder once nothing refers to them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "roadlens",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the settings above (an existing one is reused)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder from ``spark.checkpoint.dir``.

    When it is unset, a session running in local mode (one machine, as in
    tests) gets a new temporary folder; any other session fails, since
    executors on other machines could not reach a local folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; jobs that keep state or stage "
                "tables need a folder every executor can reach")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="roadlens-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared work folder."""
    return "/".join([checkpoint_root(spark), *[p.strip("/") for p in parts]])


def kept(df: DataFrame) -> DataFrame:
    """Compute once and cut the lineage, with the rows in the shared checkpoint folder."""
    spark = df.sparkSession
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return df.checkpoint()


class StepFolder:
    """Rows that a job of several steps writes for its next ones, in a new folder of its own.

    Unlike a checkpoint, a written table lets Spark plan each step from real sizes.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.folder = work_path(spark, "roadlens", name, uuid.uuid4().hex)
        self.written: set[str] = set()

    def store(self, df: DataFrame, step: str) -> DataFrame:
        df.write.parquet(f"{self.folder}/{step}")
        self.written.add(step)
        return self.spark.read.schema(df.schema).parquet(f"{self.folder}/{step}")

    def drop(self, step: str) -> None:
        """Remove a step that this folder wrote and nothing reads any more."""
        if step in self.written:
            path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{step}")
            path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
            self.written.remove(step)
