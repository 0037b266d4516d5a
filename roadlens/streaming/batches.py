"""A table that a stream writes one micro-batch at a time, in a bounded number of folders."""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

WIDTH = 16      # folders of one size that are merged into the next


def _files(spark: SparkSession, path: str):
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def finished_ranges(spark: SparkSession, path: str) -> list[tuple[int, int]]:
    """The (first, last) batches of the completed folders at ``path``, less those that a wider one holds."""
    hpath, files = _files(spark, path)
    found = []
    for status in files.listStatus(hpath) if files.exists(hpath) else []:
        name = re.fullmatch(r"batches_(\d+)_(\d+)", status.getPath().getName())
        if name and files.exists(_files(spark, f"{status.getPath().toString()}/_SUCCESS")[0]):
            found.append((int(name[1]), int(name[2])))
    return sorted(r for r in found if not any(o != r and o[0] <= r[0] and r[1] <= o[1] for o in found))


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """The rows of all batches so far, each once."""
    return spark.read.parquet(*[f"{path}/batches_{a}_{b}" for a, b in finished_ranges(spark, path)])


class BatchTable:
    """Writes each batch once, however often it is replayed, and merges older ones.

    Every ``width`` batches go into one folder, as many of those into a wider
    one, and so on; ``merge`` may add rows up on the way. A wider folder counts
    only when complete, and from then on in place of the ones it holds. Those are
    removed one merge later, so that readers can end, if this object wrote them;
    what an earlier run left behind stays unread.
    """

    def __init__(self, path: str, merge: Callable[[DataFrame], DataFrame] = lambda rows: rows, width: int = WIDTH):
        self.path, self.merge, self.width = path, merge, width
        self.made: set[tuple[int, int]] = set()
        self.replaced: list[tuple[int, int]] = []

    def _store(self, rows: DataFrame, first: int, last: int) -> None:
        rows.write.mode("overwrite").parquet(f"{self.path}/batches_{first}_{last}")
        self.made.add((first, last))

    def write(self, rows: DataFrame, batch_id: int) -> None:
        spark = rows.sparkSession
        merged = [r for r in finished_ranges(spark, self.path) if r[0] < r[1]]
        if not any(first <= batch_id <= last for first, last in merged):
            self._store(rows, batch_id, batch_id)
        size = self.width
        while (batch_id + 1) % size == 0:
            first = batch_id + 1 - size
            parts = [r for r in finished_ranges(spark, self.path) if first <= r[0] and r[1] <= batch_id]
            if len(parts) > 1:
                for a, b in self.replaced:
                    hpath, files = _files(spark, f"{self.path}/batches_{a}_{b}")
                    files.delete(hpath, True)
                self._store(self.merge(spark.read.parquet(*[f"{self.path}/batches_{a}_{b}" for a, b in parts])),
                            first, batch_id)
                self.replaced = [r for r in parts if r in self.made]
                self.made -= set(self.replaced)
            size *= self.width
