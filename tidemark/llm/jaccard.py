"""Near-duplicate documents: a Jaccard join on sets of word runs.

Documents link when the share of common word runs in all their word runs reaches a
threshold.  The join never compares all pairs:

1. Texts with equal sets form a class, and only one member goes on.
2. A class is filed under 40 keys, each made of three smallest hashes of its set under
   random permutations.  Two sets that link at 0.75 miss all common keys with a
   chance of 3e-10, less than that of any stored hash being wrong on a large corpus.
3. Each key's members are compared with its smallest member.  That joins large groups
   of copies in a number of comparisons that grows with the group, not its square.
4. Members that are still apart meet in tiles.  A tile holds two buckets of a key's
   members, so no task grows with the key, with bitmap signatures.  Differing bits bound the common runs from above, and pairs that
   may reach the threshold are settled by intersecting their sorted hash arrays.  At
   first each member tries only its most promising partner, which joins most of them;
   then all pairs that may link and are still apart are settled.

Links make components; a component is named by its smallest ``doc_id``.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components
from tidemark.llm.textbytes import mix, shingle_sets, text_slices
from tidemark.session import materialize
from tidemark.sources.tables import read_table

WORDS = 5
PERCENT = 75
KEYS, HASHES_PER_KEY = 40, 3
TILE_ROWS = 4096
_LEAST_BITS, _MOST_BITS = 256, 1 << 16
_FACTORS = np.random.default_rng(5).integers(0, 2**31, KEYS * HASHES_PER_KEY, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SALTS = mix(np.arange(1, KEYS + 1, dtype=np.uint64))


def group_keys(runs: np.ndarray) -> np.ndarray:
    """The keys of a set: each combines the smallest hashes under some permutations."""
    short = (runs >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(_FACTORS), np.iinfo(np.uint32).max, np.uint32)
    for part in np.array_split(short, len(short) // 4096 + 1):
        least = np.minimum(least, (part * _FACTORS[:, None]).min(axis=1))
    key = _SALTS
    for column in least.reshape(KEYS, HASHES_PER_KEY).T:
        key = mix(key + column)
    return key.view(np.int64)


def signature(runs: np.ndarray) -> bytes:
    """A bitmap with four to eight bits per run, in which each run flips one bit.

    Two bitmaps of equal length differ in at most as many bits as their sets differ
    in runs.
    """
    bits = min(_MOST_BITS, max(_LEAST_BITS, 4 << int(len(runs)).bit_length()))
    flips = np.bincount((runs & np.uint64(bits - 1)).astype(np.int64), minlength=bits)
    return np.packbits((flips & 1).astype(np.uint8), bitorder="little").tobytes()


def common_runs(a: np.ndarray, b: np.ndarray) -> int:
    """The size of the intersection of two sorted arrays without repeats."""
    merged = np.sort(np.concatenate([a, b]), kind="stable")
    return int(np.count_nonzero(merged[1:] == merged[:-1]))


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in text_slices(batches):
        sizes, digests, keys = [], [], []
        for runs in shingle_sets(part.column("text"), WORDS):
            sizes.append(len(runs))
            digests.append(hashlib.blake2b(runs.tobytes(), digest_size=16).digest() if len(runs) else None)
            keys.append(group_keys(runs) if len(runs) else None)
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
             pa.array(keys, pa.list_(pa.int64()))], names=["doc_id", "n_shingles", "digest", "keys"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in text_slices(batches):
        sets = list(shingle_sets(part.column("text"), WORDS))
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id"), pa.array([x.tobytes() for x in sets], pa.binary()),
             pa.array([signature(x) for x in sets], pa.binary()),
             pa.array([group_keys(x).tobytes() for x in sets], pa.binary())], names=["doc_id", "runs", "bitmap", "keys"])


def _linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = []
        for x, y in zip(batch.column("a_runs"), batch.column("b_runs"), strict=True):
            a, b = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
            common = common_runs(a, b)
            keep.append(100 * common >= PERCENT * (len(a) + len(b) - common))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _links(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those of ``pairs (a, b)`` that reach the threshold."""
    a = sets.select(F.col("doc_id").alias("a"), F.col("runs").alias("a_runs"))
    b = sets.select(F.col("doc_id").alias("b"), F.col("runs").alias("b_runs"))
    enough = (100 * F.least(F.length("a_runs"), F.length("b_runs"))
              >= PERCENT * F.greatest(F.length("a_runs"), F.length("b_runs")))
    return pairs.join(a, "a").join(b, "b").where(enough).mapInArrow(_linked, "a long, b long")


def _folded(bitmaps: np.ndarray) -> np.ndarray:
    """Signatures of half the length: bits that fall together are added modulo 2."""
    half = bitmaps.shape[1] // 2
    return bitmaps[:, :half] ^ bitmaps[:, half:]


def candidate_pairs(key: int, ids: np.ndarray, sizes: np.ndarray, components: np.ndarray, bitmaps: list[bytes],
                    keys: list[bytes], roving: np.ndarray, first: np.ndarray, within: np.ndarray,
                    nearest: bool) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a tile that may link and lie in different components.

    A pair belongs to the first key that its rows share, so that it is found once.  Rows
    of the tile's ``first`` bucket are compared with those of the other, and where they
    are marked ``within``, also with each other.  With ``nearest``, only each ``roving``
    row's most promising pair is returned.
    """
    lengths = np.array([len(x) for x in bitmaps])
    filed = np.frombuffer(b"".join(keys), np.int64).reshape(len(keys), -1)
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    for length in np.unique(lengths):
        band = np.flatnonzero(lengths == length)
        own = np.frombuffer(b"".join(bitmaps[i] for i in band), np.uint64).reshape(len(band), -1)
        above = np.flatnonzero(lengths == 2 * length)
        if len(above):
            larger = np.frombuffer(b"".join(bitmaps[i] for i in above), np.uint64).reshape(len(above), -1)
            band, own = np.concatenate([band, above]), np.concatenate([own, _folded(larger)])
        for i in range(int((lengths == length).sum())):
            a, rest = band[i], band[i + 1:]
            fits = (components[rest] != components[a]) & ((first[rest] != first[a]) | (within[rest] & within[a]))
            low, high = np.minimum(sizes[rest], sizes[a]), np.maximum(sizes[rest], sizes[a])
            rows = np.flatnonzero(fits & (100 * low >= PERCENT * high))
            if len(rows):
                differ = np.bitwise_count(own[i + 1:][rows] ^ own[i]).sum(axis=1, dtype=np.int64)
                total = sizes[rest[rows]] + sizes[a]
                may = 100 * (total - differ) >= PERCENT * (total + differ)
                shared = filed[rest[rows]] == filed[a]
                may &= filed[a][shared.argmax(axis=1)] == key
                found.append((np.full(may.sum(), a), rest[rows[may]], (differ / total)[may]))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    a, b, distance = map(np.concatenate, zip(*found, strict=True))
    if nearest:
        order = np.argsort(distance, kind="stable")
        a, b = a[order], b[order]
        one, other = np.concatenate([a, b]), np.concatenate([b, a])
        place = np.concatenate([np.arange(len(a))] * 2)
        order = np.lexsort((place, one))
        best = order[np.concatenate([[True], one[order][1:] != one[order][:-1]])[:len(order)]]
        best = best[roving[one[best]]]
        a, b = one[best], other[best]
    return ids[a], ids[b]


def _tiles(batches: Iterator[pa.RecordBatch], nearest: bool) -> Iterator[pa.RecordBatch]:
    """Candidate pairs of each tile; rows come sorted by key and tile."""
    waiting: list[pa.RecordBatch] = []

    def compare(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        key, tile = (rows.column(x).to_numpy() for x in ("key", "tile"))
        edges = np.flatnonzero((key[1:] != key[:-1]) | (tile[1:] != tile[:-1])) + 1
        ids, sizes, components, roving, first, within = (
            rows.column(x).to_numpy() for x in ("doc_id", "n_shingles", "component", "roving", "first", "within"))
        bitmaps, keys = rows.column("bitmap").to_pylist(), rows.column("keys").to_pylist()
        for a, b in zip([0, *edges], [*edges, len(key)], strict=True):
            if b - a < 2:
                continue
            x, y = candidate_pairs(key[a], ids[a:b], sizes[a:b], components[a:b], bitmaps[a:b], keys[a:b],
                                   roving[a:b], first[a:b], within[a:b], nearest)
            if len(x):
                yield pa.RecordBatch.from_arrays([pa.array(np.minimum(x, y)), pa.array(np.maximum(x, y))],
                                                 names=["a", "b"])

    for batch in batches:
        if not batch.num_rows:
            continue
        key, tile = batch.column("key").to_numpy(), batch.column("tile").to_numpy()
        last = int(np.flatnonzero((key != key[-1]) | (tile != tile[-1])).max(initial=-1)) + 1
        if last or (waiting and (waiting[-1].column("key")[-1] != batch.column("key")[0]
                                 or waiting[-1].column("tile")[-1] != batch.column("tile")[0])):
            yield from compare(pa.Table.from_batches([*waiting, batch.slice(0, last)]))
            waiting = []
        waiting.append(batch.slice(last))
    if waiting:
        yield from compare(pa.Table.from_batches(waiting))


def _dealt(members: DataFrame, components: DataFrame) -> DataFrame:
    """The members of keys with several components, dealt over tiles of two buckets each.

    The members in the component of a key's smallest need no comparison with each other;
    the others rove.  Both are dealt into buckets of about ``TILE_ROWS``, the roving ones
    first.  Each roving bucket meets every later bucket in a tile, and the rows within it
    meet in the tile with the next one, so every pair is met once.
    """
    named = members.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn(
        "component", F.coalesce("component", "doc_id"))
    parts = named.groupBy("key", "component").agg(F.min("doc_id").alias("least"), F.count("*").alias("rows"))
    apart = (parts.groupBy("key").agg(F.sum("rows").alias("all"), F.count("*").alias("parts"),
                                      F.min_by(F.struct("component", "rows"), "least").alias("home"))
             .where("parts > 1")
             .select("key", F.col("home.component").alias("home"),
                     F.ceil((F.col("all") - F.col("home.rows")) / TILE_ROWS).alias("rovers"),
                     F.ceil(F.col("home.rows") / TILE_ROWS).alias("settled")))
    roving, buckets = F.col("component") != F.col("home"), F.col("rovers") + F.col("settled")
    place = F.hash("doc_id").cast("long")
    low, high = F.least("own", "other"), F.greatest("own", "other")
    return (named.join(apart, "key").withColumn("roving", roving)
            .withColumn("own", F.when(F.col("roving"), F.pmod(place, "rovers"))
                        .otherwise(F.col("rovers") + F.pmod(place, "settled")))
            .withColumn("other", F.explode(F.sequence(
                F.lit(0).cast("long"), F.when(F.col("roving"), buckets).otherwise(F.col("rovers")) - 1)))
            .where("own <> other")
            .select("key", (low * buckets + high).alias("tile"), "doc_id", "n_shingles", "component", "roving",
                    (F.col("own") == low).alias("first"), (F.col("own") + 1 == F.col("other")).alias("within")))


def _apart(members: DataFrame, components: DataFrame, sets: DataFrame, nearest: bool) -> DataFrame:
    """Pairs ``(a, b)`` that share a key and may link, but lie in different components."""
    return (_dealt(members, components).join(sets.select("doc_id", "bitmap", "keys"), "doc_id")
            .repartition("key", "tile").sortWithinPartitions("key", "tile", "doc_id")
            .mapInArrow(partial(_tiles, nearest=nearest), "a long, b long"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every row of ``docs (doc_id long, text, ...)``.

    ``n_shingles`` is the number of distinct runs of five words, and ``component_id``
    the smallest ``doc_id`` that links lead to, the row's own included.  A text with
    fewer words is one run; a null text or one without words has none and links with
    nothing.  Rows that share a ``doc_id`` are told apart by their texts but name the
    same document, so their links are joined.  Rows without ``doc_id`` link with
    nothing and have no component.
    """
    described = materialize(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _describe, "doc_id long, n_shingles long, digest binary, keys array<long>"), "sets")
    filed = described.where("digest is not null and doc_id is not null")
    classes = materialize(filed.groupBy("digest").agg(
        F.min(F.struct("doc_id", "n_shingles", "keys")).alias("first")).select("digest", "first.*"), "classes")

    members = classes.select("doc_id", "n_shingles", F.explode("keys").alias("key"))
    groups = (members.groupBy("key").agg(F.min("doc_id").alias("smallest"), F.count("*").alias("members"))
              .where("members > 1"))
    members = materialize(members.join(groups, "key"), "members")
    grouped = members.select("doc_id").distinct()
    sets = materialize(docs.select(F.col("doc_id").cast("long"), "text").join(grouped, "doc_id", "left_semi")
                       .mapInArrow(_sets, "doc_id long, runs binary, bitmap binary, keys binary"), "runs")

    stars = members.where("doc_id <> smallest").select(F.col("doc_id").alias("a"), F.col("smallest").alias("b"))
    links = materialize(_links(stars.distinct(), sets), "links")
    for nearest in (True, False):
        pairs = materialize(_apart(members, connected_components(links), sets, nearest).distinct(), "pairs")
        links = links.union(materialize(_links(pairs, sets), "links"))
    components = connected_components(links)

    named_classes = (classes.select("digest", "doc_id").join(
        components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .select("digest", F.coalesce("component", "doc_id").alias("component")))
    return described.join(named_classes, "digest", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each component: the one with the smallest ``doc_id``.

    Of rows that repeat a ``doc_id``, one stays.  Rows without ``doc_id`` all stay.
    """
    components = materialize(near_duplicates(docs).where("doc_id is not null"), "components")
    copies = components.where("doc_id <> component_id").select("doc_id").distinct()
    repeated = materialize(components.groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated")
    single = docs.join(materialize(copies.union(repeated), "copies"), "doc_id", "left_anti")
    first = docs.join(repeated, "doc_id", "left_semi").join(copies, "doc_id", "left_anti").dropDuplicates(["doc_id"])
    return single.unionByName(first).select(*docs.columns)


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate component of every document."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
