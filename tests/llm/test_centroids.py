"""Clusters of vectors, against a plain version in exact integers."""

import hashlib
import math
import random

import numpy as np
import pytest

from roadlens.llm.centroids import SIZE, centroid_clusters, nearest

COLUMNS = "vec_id long, embedding array<float>, cluster string"


def plain_clusters(rows, clusters=8, rounds=10, seed=3):
    """Every distance written out."""
    cells = [(i, [math.floor(1024 * x) for x in v]) for i, v, *_ in rows
             if v is not None and len(v) == SIZE and all(x is not None and math.isfinite(x) for x in v)]
    order = sorted(cells, key=lambda r: (r[0] is None, hashlib.sha256(f"{seed}:{r[0]}".encode()).hexdigest(), r[1]))
    marks = [v for _, v in order[:clusters]]

    def find(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, m)), c) for c, m in enumerate(marks))

    for _ in range(rounds):
        found = [find(v)[1] for _, v in cells]
        for c in range(len(marks)):
            mine = [v for (_, v), f in zip(cells, found) if f == c]
            if mine:
                marks[c] = [sum(column) // len(mine) for column in zip(*mine)]
    found = [find(v) for _, v in cells]
    spread = [sum(d for d, f in found if f == c) for c in range(len(marks))]
    return sorted((i is None, i, c, d, spread[c], sum(spread), marks[c]) for (i, _), (d, c) in zip(cells, found))


def vectors(count, seed=1, scale=1.0):
    draw = random.Random(seed)
    return [float(np.float32(draw.gauss(0, scale))) for _ in range(count)]


def check(spark, rows, **settings):
    got = centroid_clusters(spark.createDataFrame(rows, COLUMNS), **settings).collect()
    assert sorted((r[0] is None, *r[:5], list(r[5])) for r in got) == plain_clusters(rows, **settings)
    return got


def test_equals_plain_version_with_odd_rows(spark):
    rows = [(i, vectors(SIZE, i), "x") for i in range(60)]
    rows += [(100 + i, rows[3][1], "copy") for i in range(5)] + [(7, vectors(SIZE, 99), "same id")]
    rows += [(200, None, None), (201, [], "x"), (202, vectors(SIZE - 1), "x"), (203, vectors(SIZE + 1), "x"),
             (204, [None] + vectors(SIZE - 1), "x"), (205, [float("nan")] + vectors(SIZE - 1), "x"),
             (206, [float("inf")] + vectors(SIZE - 1), "x"), (207, [0.0] * SIZE, "zero"), (None, vectors(SIZE, 5), "x")]
    got = check(spark, rows)
    assert len(got) == 68


def test_large_components_stay_exact(spark):
    check(spark, [(i, vectors(SIZE, i, 30_000.0), "x") for i in range(20)], clusters=3, rounds=2)


def test_few_or_no_vectors(spark):
    assert len({r.cluster for r in check(spark, [(i, vectors(SIZE, i), "x") for i in range(3)])}) == 3
    assert centroid_clusters(spark.createDataFrame([(1, None, "x")], COLUMNS)).count() == 0
    assert centroid_clusters(spark.createDataFrame([], COLUMNS)).count() == 0


@pytest.mark.parametrize("seed", range(5))
def test_equal_distances_take_the_first_centroid(seed):
    draw = np.random.default_rng(seed)
    vectors, marks = draw.integers(-1, 2, (200, SIZE)).astype(float), draw.integers(-1, 2, (6, SIZE)).astype(float)
    marks[4] = marks[1]
    want = ((vectors[:, None] - marks) ** 2).sum(axis=2)
    found, distance = nearest(vectors, marks)
    assert (found == want.argmin(axis=1)).all() and (distance == want.min(axis=1)).all()
