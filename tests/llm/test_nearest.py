"""The nearest-vector search against brute force."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from roadlens.llm.nearest import SubstringIndex, nearest_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, vector string"


def test_recall_order_and_odd_vectors(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(12, 24))
    rows = [(i, (centres[i % 12] + rng.normal(size=24)).tolist(), 1, "v") for i in range(1500)]
    rows[40] = (40, rows[20][1], 1, "v")                     # a copy
    odd = [(2000, None), (2020, [0.0] * 24), (2040, [None] + [1.0] * 23), (2060, [float("nan")] * 24),
           (2080, [float("inf")] * 24), (2100, [1.0, 2.0]), (2120, [])]
    vectors = spark.createDataFrame(rows + [(i, v, None, None) for i, v in odd], SCHEMA)
    got: dict[int, list] = {}
    for r in nearest_vectors(vectors, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    data = np.array([r[1] for r in rows], np.float32).astype(float)
    assert sorted(got) == list(range(0, 1500, 20))
    hits = 0
    for query, found in got.items():
        scores = data @ data[query]
        scores[query] = -np.inf
        best = np.lexsort((np.arange(1500), -scores))[:20]
        hits += len(set(best) & {i for i, _ in found})
        assert len(found) == 20 and query not in {i for i, _ in found}
        assert found == sorted(found, key=lambda x: (-x[1], x[0]))
        assert all(abs(scores[i] - s) < 1e-9 for i, s in found)
    assert hits >= 0.9 * 20 * len(got)


def test_few_and_no_vectors(spark):
    few = spark.createDataFrame([(i, [1.0, float(i)], 1, "v") for i in range(5)], SCHEMA)
    assert nearest_vectors(few, F.col("vec_id") == 0).count() == 4
    assert nearest_vectors(few.where("false"), F.col("vec_id") == 0).count() == 0


def test_probing_finds_every_code_in_the_radius():
    codes = np.random.default_rng(2).integers(0, 256, (3000, 8), dtype=np.uint8)
    index = SubstringIndex(codes)
    for radius in (0, 5, 12, 20, 27):
        want = np.flatnonzero(np.bitwise_count(codes ^ codes[7]).sum(1) <= radius)
        assert (index.within(codes[7], radius) == want).all()
