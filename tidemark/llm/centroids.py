"""Centroid clustering with exact whole-number distances, pruned through pivots.

A few fixed vectors serve as pivots, and every vector's distances to them are stored once.
For a vector v, a centroid c and two pivots p and s, Ptolemy's inequality gives

    d(v, c) * d(p, s)  >=  | d(v, p) * d(c, s)  -  d(v, s) * d(c, p) |

so a round needs no more than the stored distances to bound each centroid's distance from
below.  The most promising centroid is measured first.  Any other is measured only if its
bound, rounded down, does not exceed that distance.  Distances that decide are whole
numbers, so the result is that of a full comparison.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import materialize
from tidemark.sources.tables import read_table

CLUSTERS, ROUNDS, WIDTH, SCALE, SEED = 8, 10, 64, 1024, 3
#: Pivots are chosen among so many vectors.
PIVOTS, PIVOT_SAMPLE = 4, 64
#: Scaled components stay below this, so a squared distance of 2,048 components fits a long.
LARGEST = 2 ** 25
_BATCH_ROWS = 8192
#: Relative error allowed in bounds, far above that of the few operations behind them.
_SLACK = 1e-12


def distances(rows: np.ndarray, point: np.ndarray) -> np.ndarray:
    """Exact squared distances of whole-number rows from a point."""
    apart = rows - point
    return np.einsum("ij,ij->i", apart, apart)


def choose_pivots(rows: np.ndarray, number: int) -> np.ndarray:
    """Up to ``number`` distinct rows, each the farthest from those before it."""
    chosen, nearest = [0], distances(rows, rows[0])
    while len(chosen) < number and nearest.max() > 0:
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, distances(rows, rows[chosen[-1]]))
    return rows[chosen]


def pivot_distances(rows: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Distances of rows from all pivots, a row each."""
    return np.sqrt(np.stack([distances(rows, pivot) for pivot in pivots], axis=1).astype(np.float64))


def lower_bounds(to_pivots: np.ndarray, centres_to_pivots: np.ndarray, between: np.ndarray) -> np.ndarray:
    """A bound for the squared distance of each row from each centroid, rounded down."""
    bound = np.zeros((len(to_pivots), len(centres_to_pivots)))
    for p, s in combinations(range(len(between)), 2):
        one = to_pivots[:, p, None] * centres_to_pivots[None, :, s]
        other = to_pivots[:, s, None] * centres_to_pivots[None, :, p]
        np.maximum(bound, (np.abs(one - other) - _SLACK * (one + other)) / between[p, s], out=bound)
    return bound ** 2 * (1 - _SLACK)


def nearest_centres(rows: np.ndarray, to_pivots: np.ndarray, centres: np.ndarray,
                    pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Each row's nearest centroid, the smaller number among equals, and its squared distance.

    Also returns how many distances were measured.
    """
    bound = lower_bounds(to_pivots, pivot_distances(centres, pivots), pivot_distances(pivots, pivots))
    first = bound.argmin(axis=1)
    found = np.full(bound.shape, np.iinfo(np.int64).max)
    apart = rows - centres[first]
    reached = np.einsum("ij,ij->i", apart, apart)
    found[np.arange(len(rows)), first] = reached
    open_pairs = bound <= reached[:, None]
    open_pairs[np.arange(len(rows)), first] = False
    for number, centre in enumerate(centres):
        near = np.flatnonzero(open_pairs[:, number])
        found[near, number] = distances(rows[near], centre)
    cluster = found.argmin(axis=1)
    return cluster, found[np.arange(len(rows)), cluster], len(rows) + int(open_pairs.sum())


def _matrix(column: pa.Array, dtype: type, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype).reshape(-1, width)


def _scaled(vectors: DataFrame, width: int) -> DataFrame:
    """``vec_id, vector`` with whole-number components, of all vectors that take part."""
    finite = F.forall("embedding", lambda x: F.coalesce(
        (x > float("-inf")) & (x < float("inf")) & ~F.isnan(x), F.lit(False)))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE))
    fits = F.forall(whole, lambda x: F.abs(x) < LARGEST)
    checked = F.when(fits, whole).otherwise(F.raise_error(F.concat(
        F.lit(f"vector component of {LARGEST // SCALE} or more, vec_id "), F.col("vec_id").cast("string"))))
    return vectors.where((F.size("embedding") == width) & finite).select(F.col("vec_id").cast("long"), checked.alias("vector"))


def _update(vectors: DataFrame, centres: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The centroids after one round; one without vectors stays."""
    clusters, width = centres.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((clusters, width), object), np.zeros(clusters, np.int64)
        for batch in batches:
            rows = _matrix(batch.column("vector"), np.int32, width).astype(np.int64)
            cluster, _, _ = nearest_centres(rows, _matrix(batch.column("to_pivots"), np.float64, len(pivots)), centres, pivots)
            for number in np.unique(cluster):
                members = rows[cluster == number]
                sums[number] += members.sum(axis=0)
                counts[number] += len(members)
        filled = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(filled, width)), pa.array(np.tile(np.arange(width), len(filled))),
             pa.array([str(x) for x in sums[filled].ravel()], pa.string()), pa.array(np.repeat(counts[filled], width))],
            names=["cluster", "at", "total", "members"])

    partial = vectors.select("vector", "to_pivots").mapInArrow(add_up, "cluster long, at long, total string, members long")
    centres = centres.copy()
    for row in partial.groupBy("cluster", "at").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"),
                                                    F.sum("members").alias("members")).collect():
        centres[row["cluster"], row["at"]] = int(row["total"]) // row["members"]
    return centres


def cluster_vectors(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, seed: int = SEED,
                    width: int = WIDTH) -> DataFrame:
    """Assign each vector to the nearest of ``clusters`` centroids after ``rounds`` rounds.

    ``vectors`` has ``vec_id`` and ``embedding``; other columns are ignored.  Vectors take part
    if they have ``width`` components, none of them null or non-finite.  A component x counts
    as ``floor(1024 * x)``; one beyond +-32,768 raises an error, as distances would no longer
    fit a long.  Repeated rows count each time.

    The first centroids are the vectors with the smallest SHA-256 of ``<seed>:<vec_id>``; with
    fewer vectors there are fewer centroids.  A round assigns every vector to the nearest
    centroid, the smaller number among equals, and replaces each centroid that has vectors by
    their componentwise mean, rounded down.

    Returns ``vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256``: the
    squared distance, its sums over the cluster and over all vectors, and the SHA-256 of the
    centroid's components, joined by commas.
    """
    spark = vectors.sparkSession
    whole = _scaled(vectors, width)
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    sample = np.array([row["vector"] for row in whole.orderBy(order, "vector").limit(max(PIVOT_SAMPLE, clusters)).collect()],
                      np.int64)
    if not len(sample):
        return spark.createDataFrame([], "vec_id long, cluster int, distance long, cluster_inertia long, "
                                         "inertia long, centroid_sha256 string")
    centres, pivots = sample[:clusters], choose_pivots(sample, PIVOTS)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole_batch in batches:
            for start in range(0, whole_batch.num_rows, _BATCH_ROWS):
                batch = whole_batch.slice(start, _BATCH_ROWS)
                rows = batch.column("vector").flatten().to_numpy().reshape(-1, width)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id"), pa.array([x.tobytes() for x in rows.astype(np.int32)], pa.binary()),
                     pa.array([x.tobytes() for x in pivot_distances(rows, pivots)], pa.binary())],
                    names=["vec_id", "vector", "to_pivots"])

    measured = materialize(whole.mapInArrow(measure, "vec_id long, vector binary, to_pivots binary"), "vectors")
    for _ in range(rounds):
        following = _update(measured, centres, pivots)
        if (following == centres).all():
            break  # all later rounds would repeat this one
        centres = following

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _matrix(batch.column("vector"), np.int32, width).astype(np.int64)
            cluster, distance, _ = nearest_centres(rows, _matrix(batch.column("to_pivots"), np.float64, len(pivots)),
                                                   centres, pivots)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(cluster, pa.int32()), pa.array(distance)],
                                             names=["vec_id", "cluster", "distance"])

    assigned = materialize(measured.mapInArrow(assign, "vec_id long, cluster int, distance long"), "assigned")
    inertias = {row["cluster"]: row["inertia"] for row in
                assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    per_cluster = spark.createDataFrame(
        [(i, inertias[i], sum(inertias.values()), ",".join(map(str, centres[i].tolist()))) for i in inertias],
        "cluster int, cluster_inertia long, inertia long, components string")
    return assigned.join(F.broadcast(per_cluster), "cluster").select(  # a row per centroid
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", F.sha2("components", 256).alias("centroid_sha256"))


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight clusters of all embeddings after ten rounds."""
    return cluster_vectors(read_table(spark, data_dir, "embeddings"))
