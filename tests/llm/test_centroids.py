"""Centroid clustering against plain whole-number rounds, on vectors made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm import centroids


def plain_clusters(rows, clusters, rounds, width):
    kept = [(i, tuple(math.floor(1024 * x) for x in v)) for i, v in rows
            if v is not None and len(v) == width and all(x is not None and math.isfinite(x) for x in v)]
    centres = [v for _, v in sorted(kept, key=lambda x: hashlib.sha256(f"3:{x[0]}".encode()).hexdigest())[:clusters]]

    def nearest(vector):
        return min((sum((a - b) ** 2 for a, b in zip(vector, c, strict=True)), n) for n, c in enumerate(centres))

    for _ in range(rounds):
        members = [[] for _ in centres]
        for _, vector in kept:
            members[nearest(vector)[1]].append(vector)
        centres = [tuple(sum(x) // len(m) for x in zip(*m, strict=True)) if m else c
                   for m, c in zip(members, centres, strict=True)]
    found = [(i, *nearest(v)) for i, v in kept]
    inertia = [sum(d for _, d, n in found if n == c) for c in range(len(centres))]
    return sorted((i, n, d, inertia[n], sum(inertia), hashlib.sha256(",".join(map(str, centres[n])).encode()).hexdigest())
                  for i, d, n in found)


@pytest.mark.parametrize("size, spread, clusters", [(160, 2.0, 8), (90, 30_000.0, 3), (5, 1.0, 8)])
def test_clusters_match_plain_rounds(spark, size, spread, clusters):
    rng = random.Random(size)
    rows = [(i, [rng.choice([-1, 0, 1]) * spread / 2 + rng.uniform(-spread, spread) / 5 for _ in range(6)])
            for i in range(size)]
    rows += [(1000 + i, v) for i, (_, v) in enumerate(rows[:20])]
    rows += [(2000, None), (2001, []), (2002, [1.0] * 5), (2003, [1.0] * 5 + [None]), (2004, [1.0] * 5 + [math.inf]),
             (2005, [1.0] * 5 + [math.nan]), (2006, [0.0] * 6), (2007, [0.0] * 6)]
    vectors = (spark.createDataFrame(rows, "vec_id long, embedding array<double>")
               .withColumns({"cluster": F.lit("x"), "vector": F.lit(None).cast("int")}))
    found = centroids.cluster_vectors(vectors, clusters=clusters, width=6).collect()
    assert sorted(map(tuple, found)) == plain_clusters(rows, clusters, 10, 6)


def test_no_clusters_of_an_empty_table_and_no_silent_overflow(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert centroids.cluster_vectors(empty).collect() == []
    large = spark.createDataFrame([(1, [1e9])], "vec_id long, embedding array<double>")
    with pytest.raises(Exception, match="vec_id 1"):
        centroids.cluster_vectors(large, width=1)


def test_bounds_never_exceed_distances_and_leave_work_out():
    rng = np.random.default_rng(2)
    groups = rng.integers(-3000, 3000, (8, 16))
    rows = np.repeat(groups, 200, axis=0) + rng.integers(-200, 200, (1600, 16))
    pivots = centroids.choose_pivots(rows, 4)
    to_pivots = centroids.pivot_distances(rows, pivots)
    bounds = centroids.lower_bounds(to_pivots, centroids.pivot_distances(groups, pivots),
                                    centroids.pivot_distances(pivots, pivots))
    exact = np.stack([centroids.distances(rows, c) for c in groups], axis=1)
    assert (bounds <= exact).all()
    cluster, distance, measured = centroids.nearest_centres(rows, to_pivots, groups, pivots)
    assert (cluster == exact.argmin(axis=1)).all() and (distance == exact.min(axis=1)).all()
    assert measured < exact.size / 2
