"""Exact top-k search by inner product with a cover tree over queries and data.

The tree is fitted on a bounded sample.  A node whose share of all rows is too large for
one block is split around points that lie far apart, level by level, so its depth
follows the number of rows.  Every row goes down to the nearest point of each level.
Rows of a leaf form blocks of bounded size; where a leaf holds more, its blocks are
split by distance as well.  Queries form groups in the same tree.

The search goes down both sides at once.  Each query group first searches the data below
its own node, which gives a score that its worst query reaches already.  Another node can
be left out when the inner product of the two centres plus what both covering radii allow
stays below it: whole branches first, then blocks.  What remains is computed in full, so
results are exact whatever the sample.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.session import materialize
from tidemark.sources.tables import read_table

SCALE = 256
#: Numbers in the sample that the tree is fitted on: 65,536 vectors of 64 components.
SAMPLE_NUMBERS = 1 << 22
FANOUT = 4
BLOCK_ROWS, GROUP_QUERIES = 4096, 512
_LEAST_SPLIT = 32


def scaled(vectors: pa.Array, width: int) -> np.ndarray:
    """Whole-number vectors ``floor(256 * x)``, a row each, shorter ones padded with 0."""
    values = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * SCALE)
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    rows = np.zeros((len(vectors), width))
    rows[np.arange(width) < lengths[:, None]] = values
    return rows


def farthest_first(points: np.ndarray, number: int) -> np.ndarray:
    """Up to ``number`` distinct points, each the farthest from those before it."""
    chosen, distance = [0], np.linalg.norm(points - points[0], axis=1)
    while len(chosen) < number and distance.max() > 0:
        chosen.append(int(distance.argmax()))
        distance = np.minimum(distance, np.linalg.norm(points - points[chosen[-1]], axis=1))
    return points[chosen]


def nearest_point(rows: np.ndarray, points: np.ndarray) -> np.ndarray:
    """The number of the nearest point for each row."""
    return ((points ** 2).sum(axis=1) - 2 * rows @ points.T).argmin(axis=1)


def split_points(rows: np.ndarray) -> np.ndarray:
    """Up to ``FANOUT`` distinct rows that lie far apart.

    They come from a few rows spread over all, so that single outliers don't take every
    place; from all rows only where those few are equal.
    """
    few = farthest_first(rows[::max(1, len(rows) // 32)], FANOUT)
    return few if len(few) > 1 else farthest_first(rows, FANOUT)


def split_rows(rows: np.ndarray, most: int) -> list[np.ndarray]:
    """Places of the rows in parts of at most ``most``, near ones together, each ascending."""
    todo, done = [np.arange(len(rows))], []
    while todo:
        part = todo.pop()
        if len(part) <= most:
            done.append(part)
            continue
        near = nearest_point(rows[part], split_points(rows[part]))
        if (near == near[0]).all():  # equal rows, or too close to tell apart
            done += np.array_split(part, math.ceil(len(part) / most))
        else:
            todo += [part[near == i] for i in np.unique(near)]
    return done


@dataclass(frozen=True)
class CoverTree:
    """Nodes in order of depth, node 0 the root; the children of a node follow each other."""

    points: np.ndarray
    parent: np.ndarray
    first_child: np.ndarray
    children: np.ndarray

    def leaf_of(self, rows: np.ndarray) -> np.ndarray:
        """The leaf of each row: from the root on, the child with the nearest point."""
        node = np.zeros(len(rows), np.int64)
        active = np.flatnonzero(self.children[node])
        while len(active):
            active = active[np.argsort(node[active], kind="stable")]
            here, begins = np.unique(node[active], return_index=True)
            for parent, mine in zip(here, np.split(active, begins[1:]), strict=True):
                first = self.first_child[parent]
                node[mine] = first + nearest_point(rows[mine], self.points[first:first + self.children[parent]])
            active = active[self.children[node[active]] > 0]
        return node

    def total(self, leaves: np.ndarray) -> np.ndarray:
        """Sums over all leaves below each node."""
        sums = leaves.copy()
        for node in range(len(sums) - 1, 0, -1):
            sums[self.parent[node]] += sums[node]
        return sums

    def reach(self, leaves: np.ndarray) -> np.ndarray:
        """Covering radii of all nodes from those of the leaves, -1 where no row is."""
        radii = leaves.copy()
        for node in range(len(radii) - 1, 0, -1):
            if radii[node] >= 0:
                above = self.parent[node]
                apart = np.linalg.norm(self.points[node] - self.points[above])
                radii[above] = max(radii[above], apart + radii[node])
        return radii

    def homes(self, small: np.ndarray) -> np.ndarray:
        """The highest node at or above each node for which ``small`` holds, else the node itself."""
        home = np.arange(len(small))
        for node in range(1, len(small)):
            above = home[self.parent[node]]
            home[node] = above if small[above] else node
        return home


def fit_tree(sample: np.ndarray, rows: int, most: int) -> CoverTree:
    """Split the sample until each leaf stands for at most ``most`` of all ``rows``."""
    points, parent, first_child, children = [sample[0]], [0], [0], [0]
    todo = [sample]
    for node, members in enumerate(todo):  # grows while it is read
        todo[node] = None
        if len(members) * rows <= most * len(sample) or len(members) < _LEAST_SPLIT:
            continue
        centres = split_points(members)
        near = nearest_point(members, centres)
        if (near == near[0]).all():
            continue
        first_child[node], children[node] = len(points), len(centres)
        for i, centre in enumerate(centres):
            points.append(centre)
            parent.append(node)
            first_child.append(0)
            children.append(0)
            todo.append(members[near == i])
    return CoverTree(np.array(points), np.array(parent), np.array(first_child), np.array(children))


def best_rows(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of each query's ``k`` best scores; ``ids`` ascend, and of equal scores the first wins."""
    width = len(ids)
    if len(scores) and width > k and np.abs(scores).max() >= 2.0 ** 62 / width:  # too large to carry the place
        return np.argsort(-scores, axis=1, kind="stable")[:, :k]
    order = scores.astype(np.int64) * width - np.arange(width)
    return np.argpartition(-order, k - 1, axis=1)[:, :k] if width > k else np.tile(np.arange(width), (len(scores), 1))


def _finite(vector: Column) -> Column:
    return F.forall(
        vector, lambda x: F.coalesce((x > float("-inf")) & (x < float("inf")) & ~F.isnan(x), F.lit(False)))


def _pack(rows: DataFrame, key: str, name: str, most: int, width: int, kind: type, tree: CoverTree) -> DataFrame:
    """Rows of equal ``key``, a node of the tree, as blocks ``name, key, ids, vectors, centre, radius, reach``.

    Many rows of one key are dealt over tasks by a hash of the id and split by distance
    there.  ``reach`` is the covering radius around the node's point.
    """
    tasks = rows.groupBy(key).agg(F.ceil(F.count("*") / (4 * most)).alias("tasks"))
    dealt = rows.join(tasks, key).withColumn("task", F.pmod(F.xxhash64("vec_id"), F.col("tasks")))
    gathered = dealt.groupBy(key, "task").agg(F.sort_array(F.collect_list(F.struct("vec_id", "vector"))).alias("rows"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                members = batch.column("rows")[i].values
                ids = members.field("vec_id").to_numpy()
                vectors = np.frombuffer(b"".join(members.field("vector").to_pylist()), kind).reshape(-1, width)
                node, task = batch.column(key)[i].as_py(), batch.column("task")[i].as_py()
                whole = vectors.astype(np.float64)
                for number, part in enumerate(split_rows(whole, most)):
                    centre = whole[part].mean(axis=0)
                    radius = float(np.linalg.norm(whole[part] - centre, axis=1).max())
                    yield pa.RecordBatch.from_pydict({
                        name: [f"{node}-{task}-{number}"], key: pa.array([node], pa.int64()),
                        "ids": [ids[part].tobytes()], "vectors": [vectors[part].tobytes()], "centre": [centre.tolist()],
                        "radius": [radius], "reach": [radius + float(np.linalg.norm(centre - tree.points[node]))]})

    return materialize(gathered.mapInArrow(
        pack, f"{name} string, {key} long, ids binary, vectors binary, centre array<double>, radius double, reach double"), name)


def _search(pairs: DataFrame, groups: DataFrame, blocks: DataFrame, k: int, width: int, kind: type) -> DataFrame:
    """The ``k`` best rows of each block for each query of its group, for ``pairs (query_node, data_node)``."""
    exact = np.int64 if kind is np.int64 else np.float64

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                x = batch.slice(i, 1).to_pylist()[0]
                queries, ids = np.frombuffer(x["query_ids"], np.int64), np.frombuffer(x["ids"], np.int64)
                a, b = (np.frombuffer(x[name], kind).reshape(-1, width).astype(exact) for name in ("query_vectors", "vectors"))
                scores = a @ b.T
                best = best_rows(scores, ids, k + 1)  # one more, as the query itself may be among them
                query = np.repeat(queries, best.shape[1])
                found, score = ids[best.ravel()], np.take_along_axis(scores, best, axis=1).ravel().astype(np.int64)
                other = found != query
                yield pa.RecordBatch.from_arrays(
                    [pa.array([x["query_node"]] * int(other.sum()), pa.string()), pa.array(query[other]), pa.array(found[other]),
                     pa.array(score[other])], names=["query_node", "query_id", "vec_id", "score"])

    queries = groups.select("query_node", F.col("ids").alias("query_ids"), F.col("vectors").alias("query_vectors"))
    return materialize(pairs.join(queries, "query_node").join(blocks.select("data_node", "ids", "vectors"), "data_node")
                       .mapInArrow(search, "query_node string, query_id long, vec_id long, score long"), "found")


def _ranked(found: DataFrame, k: int) -> DataFrame:
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def _norm(vector: str) -> Column:
    return F.sqrt(_dot(vector, vector))


def _dot(a: str, b: str) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)


def _descend(groups: DataFrame, tree: CoverTree, reach: np.ndarray, home: np.ndarray) -> DataFrame:
    """The leaves outside its own node that may hold a better row for each query group:
    the group's columns and ``leaf``."""
    lengths = np.linalg.norm(tree.points, axis=1)

    def descend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                group = batch.slice(i, 1).to_pylist()[0]
                centre, radius, worst = np.array(group["query_centre"]), group["query_radius"], group["worst"]
                nodes, leaves = np.zeros(1, np.int64), []
                while len(nodes):
                    nodes = nodes[reach[nodes] >= 0]
                    if worst is not None:
                        most = (np.linalg.norm(centre) + radius) * (lengths[nodes] + reach[nodes])
                        allowed = (tree.points[nodes] @ centre + np.linalg.norm(centre) * reach[nodes]
                                   + lengths[nodes] * radius + radius * reach[nodes])
                        nodes = nodes[allowed + most * 1e-9 + 1e-3 >= worst]
                    inner = tree.children[nodes] > 0
                    leaves.append(nodes[~inner])
                    nodes = np.concatenate([np.zeros(0, np.int64), *(
                        np.arange(tree.first_child[x], tree.first_child[x] + tree.children[x]) for x in nodes[inner])])
                found = np.concatenate(leaves)
                found = found[home[found] != group["home"]]
                if len(found):
                    yield pa.RecordBatch.from_pydict({"query_node": [group["query_node"]] * len(found), "leaf": found})

    near = groups.mapInArrow(descend, "query_node string, leaf long")
    return near.join(groups.drop("home"), "query_node")


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, block_rows: int = BLOCK_ROWS,
          group_queries: int = GROUP_QUERIES) -> DataFrame:
    """Each query's ``k`` other rows of the largest inner product: ``query_id, rank, vec_id, score``.

    ``vectors`` has ``vec_id long`` and ``embedding``, an array of numbers, which are
    scaled to ``floor(256 * x)``.  ``is_query`` marks the rows that are queries.  Of
    equal scores the smaller ``vec_id`` comes first; with fewer other rows, all are
    returned.  Rows with a null id take no part, nor do vectors that are null or
    hold a null or non-finite component; an empty vector scores 0.  Vectors of different
    length are compared on the components that both have.  Of rows that repeat a
    ``vec_id``, one takes part.
    Components so large that a score might not fit a long raise an error.
    """
    spark = vectors.sparkSession
    rows = (vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & _finite(F.col("embedding")))
            .select(F.col("vec_id").cast("long"), "embedding", is_query.alias("is_query")))
    size = F.transform("embedding", lambda x: F.abs(x.cast("double")))
    width, largest, number = rows.agg(F.max(F.size("embedding")), F.max(F.array_max(size)), F.count("*")).first()
    if width is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    width, largest = max(width, 1), (largest or 0.0) * SCALE + 1
    if largest ** 2 * width >= 2.0 ** 62:
        raise ValueError(f"scores of components up to {largest / SCALE:g} don't fit a long")
    # Floating-point products are exact up to 2 ** 53, and 32-bit components up to 2 ** 24.
    kind = np.float32 if largest < 2 ** 24 and largest ** 2 * width < 2 ** 53 else np.int64
    most = max(SAMPLE_NUMBERS // width, 1)
    share = F.pmod(F.xxhash64("vec_id"), F.lit(1 << 40)) < int(min(most / number, 1) * (1 << 40))
    # The limit only matters where one id repeats very often.
    sample = rows.where(share).select("vec_id", "embedding").limit(2 * most).toArrow().sort_by("vec_id")
    if not len(sample):
        sample = rows.select("vec_id", "embedding").limit(1).toArrow()
    points = scaled(sample.column("embedding").combine_chunks(), width)
    tree = fit_tree(points[np.random.default_rng(1).permutation(len(points))], number, block_rows)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                whole = scaled(batch.column("embedding"), width)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id"), batch.column("is_query"), pa.array(tree.leaf_of(whole)),
                     pa.array([x.tobytes() for x in whole.astype(kind)], pa.binary())],
                    names=["vec_id", "is_query", "leaf", "vector"])

    placed = materialize(rows.mapInArrow(
        place, "vec_id long, is_query boolean, leaf long, vector binary").dropDuplicates(["vec_id"]), "placed")
    # Of equal vectors only those with the smallest ids can be among the best.
    copies = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    data = placed.withColumn("copy", copies).where(F.col("copy") <= k + 1)
    blocks = _pack(data.select("vec_id", "vector", "leaf"), "leaf", "data_node", block_rows, width, kind, tree)

    # One row per leaf comes to the driver; their number is bounded by the sample.
    def per_leaf(found: DataFrame, empty: float) -> np.ndarray:
        values = np.full(len(tree.points), empty)
        for leaf, value in found.collect():
            values[leaf] = value
        return values

    reach = tree.reach(per_leaf(blocks.groupBy("leaf").agg(F.max("reach")), -1.0))
    held = tree.total(per_leaf(placed.groupBy("leaf").agg(F.count("*")), 0.0))
    asked = tree.total(per_leaf(placed.where("is_query").groupBy("leaf").agg(F.count("*")), 0.0))
    home = tree.homes((asked <= group_queries) & (held <= 4 * block_rows))
    homes = F.broadcast(spark.createDataFrame(list(enumerate(home.tolist())), "leaf long, home long"))
    groups = _pack(placed.where("is_query").join(homes, "leaf").select("vec_id", "vector", "home"), "home", "query_node",
                   group_queries, width, kind, tree)

    own = _search(groups.select("query_node", "home").join(blocks.select("data_node", "leaf").join(homes, "leaf"), "home")
                  .select("query_node", "data_node"), groups, blocks, k, width, kind)
    reached = (_ranked(own, k).groupBy("query_node", "query_id")
               .agg(F.when(F.count("*") == k, F.min("score")).alias("worst"))
               .groupBy("query_node").agg(F.when(F.count("worst") == F.count("*"), F.min("worst")).alias("worst")))
    searching = groups.select("query_node", "home", F.col("centre").alias("query_centre"),
                              F.col("radius").alias("query_radius")).join(reached, "query_node", "left")

    most_allowed = (_norm("query_centre") + F.col("query_radius")) * (_norm("centre") + F.col("radius"))
    allowed = (_dot("centre", "query_centre") + _norm("query_centre") * F.col("radius")
               + _norm("centre") * F.col("query_radius") + F.col("radius") * F.col("query_radius"))
    pairs = (_descend(searching, tree, reach, home).join(blocks.select("data_node", "leaf", "centre", "radius"), "leaf")
             .where(F.col("worst").isNull() | (allowed + most_allowed * 1e-9 + 1e-3 >= F.col("worst")))
             .select("query_node", "data_node"))
    found = own.union(_search(pairs, groups, blocks, k, width, kind))
    return _ranked(found, k).select("query_id", F.col("rank").cast("int"), "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 nearest other vectors of each vector whose id is divisible by 50."""
    return top_k(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)
