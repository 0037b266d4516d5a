"""Vectors in clusters around centroids, found by a progressive Walsh-Hadamard search.

Components become integers, so every distance and every centroid is exact and
the same on any cluster. The Walsh-Hadamard transform keeps distances (times
its size) and sorts a vector's content from coarse to fine. The search adds up
squared differences of coefficients in that order. The centroid that leads after
the coarsest ones is measured in full, and every centroid whose sum so far is
already larger can't be the nearest: it is dropped, the others go on to the end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SIZE = 64                                   # components of a vector
SCALE = 1024                                # integer steps per unit of a component
STEPS = ((0, 16), (16, 32), (32, SIZE))     # coefficients added between two comparisons
EXACT = 2 ** 19                             # components below this have exact sums as floats


def _walsh() -> np.ndarray:
    """The Walsh-Hadamard matrix, rows with the fewest sign changes first."""
    rows = np.ones((1, 1))
    while len(rows) < SIZE:
        rows = np.block([[rows, rows], [rows, -rows]])
    return rows[np.argsort((np.diff(rows, axis=1) != 0).sum(axis=1))]


WALSH = _walsh()


def whole_vectors(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The rows with SIZE finite components, and those components as whole numbers."""
    fits = pc.fill_null(pc.equal(pc.list_value_length(column), SIZE), False)
    values = column.filter(fits).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    values = values.reshape(-1, SIZE)
    good = np.isfinite(values).all(axis=1)
    return np.flatnonzero(fits.to_numpy(zero_copy_only=False))[good], np.floor(values[good] * SCALE)


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per vector the number of its nearest centroid (of equal ones the first) and the squared distance.

    Whole numbers are held as floats while all sums are exact in them, else as Python integers.
    """
    if max(np.abs(vectors).max(initial=0), np.abs(centroids).max(initial=0)) >= EXACT:
        whole = np.frompyfunc(int, 1, 1)
        vectors, centroids, walsh = whole(vectors), whole(centroids), whole(WALSH)
    else:
        walsh = WALSH
    coarse_to_fine, marks = vectors @ walsh.T, centroids @ walsh.T
    every = np.arange(len(vectors))
    sums = np.zeros((len(vectors), len(marks)), vectors.dtype)
    live = np.ones(sums.shape, bool)
    limit = None
    for first, last in STEPS:
        for c, mark in enumerate(marks):
            rows = slice(None) if limit is None else np.flatnonzero(live[:, c])
            part = coarse_to_fine[rows, first:last] - mark[first:last]
            sums[rows, c] += (part * part).sum(axis=1)
        if limit is None:
            leader = sums.argmin(axis=1)
            rest = coarse_to_fine[:, last:] - marks[leader, last:]
            limit = sums[every, leader] + (rest * rest).sum(axis=1)
        live &= sums <= limit[:, None]
    sums[~live] = np.inf
    found = sums.argmin(axis=1)
    return found, sums[every, found] // SIZE


def _starts(vectors: DataFrame, clusters: int, seed: int) -> np.ndarray:
    """The vectors whose ids have the smallest hashes; rows without an id come last."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, values = whole_vectors(batch.column(1))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows)), pa.array(list(values), pa.list_(pa.float64()))],
                names=["id", "cells"])

    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = vectors.mapInArrow(run, "id string, cells array<double>") \
        .orderBy(order.asc_nulls_last(), "cells").limit(clusters)
    return np.array([row.cells for row in first.collect()]).reshape(-1, SIZE)


def _totals(vectors: DataFrame, centroids: np.ndarray) -> dict[int, list[int]]:
    """Per cluster with vectors: their number, the sum of their distances and the sums of their components.

    Each task sends one row per cluster.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = [[0] * (SIZE + 2) for _ in centroids]
        for batch in batches:
            rows, values = whole_vectors(batch.column(1))
            if not len(rows):
                continue
            found, distance = nearest(values, centroids)
            for c, total in enumerate(sums):
                mine = found == c
                new = [mine.sum(), distance[mine].sum(), *values[mine].sum(axis=0)]
                sums[c] = [a + int(b) for a, b in zip(total, new)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(len(sums)), pa.int32()), pa.array(sums, pa.list_(pa.int64()))],
            names=["cluster", "sums"])

    rows = vectors.mapInArrow(run, "cluster int, sums array<long>") \
        .select("cluster", F.posexplode("sums").alias("place", "part")) \
        .groupBy("cluster", "place").agg(F.sum(F.col("part").cast("decimal(38,0)")).alias("total"))
    found: dict[int, dict[int, int]] = {}
    for row in rows.collect():       # clusters x (SIZE + 2) rows
        found.setdefault(row.cluster, {})[row.place] = int(row.total)
    return {c: [sums[i] for i in range(SIZE + 2)] for c, sums in found.items() if sums[0]}


def centroid_clusters(vectors: DataFrame, clusters: int = 8, rounds: int = 10, seed: int = 3,
                      id_column: str = "vec_id", column: str = "embedding") -> DataFrame:
    """Each vector's cluster, its squared distance, and the cluster's spread and centroid.

    Vectors of exactly SIZE finite components take part, as whole numbers
    ``floor(SCALE * x)``; others are left out. The first centroids are the
    vectors whose ids hash lowest with ``seed``. A round assigns every vector to
    the nearest centroid and moves each centroid to the floor of its vectors'
    mean; one without vectors stays. Repeated ids are rows of their own, fewer
    vectors than ``clusters`` give fewer centroids, and no vectors give no rows.
    A squared distance too large for a long raises an error.

    Columns: the id, cluster, distance, cluster_inertia and inertia (distances
    summed over the cluster and over all) and centroid. The table is read once
    per round; only sums per cluster reach the driver.
    """
    spark = vectors.sparkSession
    kind = vectors.schema[id_column].dataType.simpleString()
    by_text = vectors.select(F.col(id_column).cast("string").alias("id"), column)
    centroids = _starts(by_text, clusters, seed)
    for _ in range(rounds):
        for c, (count, _, *sums) in _totals(by_text, centroids).items():
            centroids[c] = [total // count for total in sums]
    spread = {c: total[1] for c, total in _totals(by_text, centroids).items()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, values = whole_vectors(batch.column(1))
            if len(rows):
                found, distance = nearest(values, centroids)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows)), pa.array(found, pa.int32()),
                     pa.array([int(d) for d in distance], pa.int64())],
                    names=[id_column, "cluster", "distance"])

    assigned = vectors.select(id_column, column) \
        .mapInArrow(run, f"`{id_column}` {kind}, cluster int, distance long")
    groups = spark.createDataFrame(
        [(c, spread.get(c, 0), sum(spread.values()), [int(x) for x in centroid])
         for c, centroid in enumerate(centroids)],
        "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return assigned.join(F.broadcast(groups), "cluster") \
        .select(id_column, "cluster", "distance", "cluster_inertia", "inertia", "centroid")
