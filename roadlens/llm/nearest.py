"""Nearest vectors by inner product, through multi-index hashing.

A learned rotation turns vectors into binary codes. Codes are split into
one-byte substrings and each substring has an index of its own. If two codes
differ in at most r bits, then some substring differs in at most its share of
r, so probing all substrings within their share retrieves every code in the
radius. What is retrieved is ranked again by exact inner products.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


SAMPLE_ROWS = 4_096       # vectors the rotation and the radius are learned from at most
CODE_BITS = 128
BLOCK_ROWS = 16_384       # vectors indexed together
QUERY_ROWS = 1_024        # queries that visit a block together
FOUND = 0.98              # share of true neighbours in the sample that the radius must cover
DISTANCE_TO = np.array([bin(v).count("1") for v in range(256)])
NEAR_BYTES = [np.flatnonzero(DISTANCE_TO <= r).astype(np.uint8) for r in range(9)]


@dataclass
class Coder:
    """Rotations that give codes, the largest norm of all vectors, and the search radius."""

    rotations: list[np.ndarray]
    norm: float
    radius: int = 0

    def codes(self, vectors: np.ndarray, queries: bool = False) -> np.ndarray:
        """Codes as bytes. One more coordinate makes all norms equal, so near codes mean large products."""
        rest = np.zeros(len(vectors)) if queries else np.sqrt(
            np.maximum(self.norm ** 2 - (vectors ** 2).sum(1), 0))
        full = np.column_stack([vectors, rest])
        bits = np.hstack([full @ r > 0 for r in self.rotations])[:, :CODE_BITS]
        return np.packbits(bits, axis=1)


def learn_coder(sample: np.ndarray, norm: float, rows: int, k: int, seed: int = 11) -> Coder:
    """Rotations that bring the sample close to the corners of a cube, and a radius that finds enough."""
    rng = np.random.default_rng(seed)
    full = np.column_stack([sample, np.sqrt(np.maximum(norm ** 2 - (sample ** 2).sum(1), 0))])
    size = full.shape[1]
    rotations = []
    while len(rotations) * size < CODE_BITS:
        turn = np.linalg.qr(rng.normal(size=(size, size)))[0]
        for _ in range(20):
            u, _, v = np.linalg.svd(np.where(full @ turn > 0, 1.0, -1.0).T @ full)
            turn = (u @ v).T
        rotations.append(turn)
    coder = Coder(rotations, norm)
    asked = sample[:256]
    products = asked @ sample.T
    np.fill_diagonal(products, -np.inf)
    near = max(1, min(len(sample) - 1, round(k * len(sample) / max(rows, 1))))
    if len(sample) > 1:
        best = np.argsort(-products, axis=1)[:, :near]
        apart = DISTANCE_TO[coder.codes(asked, True)[:, None] ^ coder.codes(sample)[best]].sum(2)
        coder.radius = int(np.quantile(apart, FOUND))
    return coder


class SubstringIndex:
    """The codes of one block, with an index per byte of the code."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.order = [np.argsort(c, kind="stable") for c in codes.T]
        self.starts = [np.searchsorted(c[o], np.arange(257)) for c, o in zip(codes.T, self.order)]

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """Places of all codes at most ``radius`` bits from ``code``."""
        n = len(code)
        if radius >= 8 * n:
            return np.arange(len(self.codes))
        hit = np.zeros(len(self.codes), bool)
        share, extra = divmod(radius, n)
        for at in range(n):
            near = share if at <= extra else share - 1
            if near < 0:
                break
            probes = NEAR_BYTES[min(near, 8)] ^ code[at]
            first, last = self.starts[at][probes], self.starts[at][probes.astype(int) + 1]
            sizes = last - first
            places = np.repeat(first - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
            hit[self.order[at][places]] = True
        found = np.flatnonzero(hit)
        return found[np.bitwise_count(self.codes[found] ^ code).sum(1) <= radius]


def usable(vector: Column) -> Column:
    """Whether a vector takes part: not null or zero, and all components finite numbers."""
    return F.coalesce(
        F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """The ``k`` largest inner products found for each query: (query_id, rank, vec_id, score).

    ``vectors`` has vec_id and embedding; ``is_query`` marks the rows that are
    queries, which are compared with every row but themselves. Ties go to the
    smaller vec_id. Vectors that are null, zero or hold a null or non-finite
    component take no part, nor do those of another length than most. Queries
    get fewer than ``k`` rows only if there are fewer candidates.
    """
    rows = vectors.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull()).select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.col("embedding").cast("array<double>").alias("vector"), is_query.alias("asks"))
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x))
    sizes = (rows.groupBy(F.size("vector").alias("size"))
             .agg(F.count(F.lit(1)).alias("n"), F.max(norm).alias("norm"))
             .orderBy(F.desc("n"), "size").first())
    schema = "query_id long, vec_id long, score double"
    if sizes is None:
        return rows.select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id",
                           F.lit(0.0).alias("score")).where(F.lit(False))
    rows = rows.where(F.size("vector") == sizes["size"])
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).select("vector").collect()
    coder = learn_coder(np.array([r.vector for r in sample]), sizes["norm"], sizes["n"], k)
    shared = vectors.sparkSession.sparkContext.broadcast(coder)
    blocks = -(-sizes["n"] // BLOCK_ROWS)
    query_blocks = max(1, -(-rows.where("asks").count() // QUERY_ROWS))
    least = -(-k // blocks)

    def deal(column: str, count: int) -> Column:
        return F.pmod(F.xxhash64(F.col("vec_id"), F.lit(column)), F.lit(count)).cast("int")

    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    stored = rows.select("vec_id", "vector", F.lit(False).alias("asks"),
                         deal("block", blocks).alias("block"), every(query_blocks).alias("query_block"))
    asking = rows.where("asks").select("vec_id", "vector", "asks",
                                       deal("query", query_blocks).alias("query_block"),
                                       every(blocks).alias("block")).select(stored.columns)

    def search(group: pd.DataFrame) -> pd.DataFrame:
        own = shared.value
        asks = group["asks"].to_numpy(bool)
        if asks.all() or not asks.any():
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        data = np.stack(group["vector"].to_numpy())
        ids = group["vec_id"].to_numpy()
        held, held_ids = data[~asks], ids[~asks]
        index = SubstringIndex(own.codes(held))
        out = []
        for query, vector, code in zip(ids[asks], data[asks], own.codes(data[asks], True)):
            radius = own.radius
            while True:
                found = index.within(code, radius)
                found = found[held_ids[found] != query]
                if len(found) >= least or radius >= 8 * len(code):
                    break
                radius += 8
            scores = (held[found] * vector).sum(1)
            if len(found) > k:
                edge = np.partition(scores, len(scores) - k)[len(scores) - k]
                found, scores = found[scores >= edge], scores[scores >= edge]
            best = np.lexsort((held_ids[found], -scores))[:k]
            out.append((np.full(len(best), query), held_ids[found[best]], scores[best]))
        columns = [np.concatenate(c) for c in zip(*out)]
        return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), columns)))

    found = stored.union(asking).groupBy("block", "query_block").applyInPandas(search, schema)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
