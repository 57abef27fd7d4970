"""Exact deduplication of texts against an index of all texts seen before.

Texts are compared by the SHA-256 digest of their text with A-Z lower-cased.  The index
of past texts holds their distinct digests behind a minimal perfect hash: a function that
gives each of ``n`` known digests its own slot from 0 to ``n - 1``.  A slot holds the whole
digest, where the copy that stays is found, and the number of copies.  An unknown digest
also lands in some slot, so all its bytes are compared with those in the slot.  Members
join the known group; all others are grouped among themselves.

Digests are dealt over buckets of bounded size, each with a function of its own.  The
function is a sequence of bitmaps.  A digest takes the first bitmap in which it hits a bit
that no other remaining digest hits; its slot is the number of set bits before that one.
"""

from __future__ import annotations


import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.textbytes import mix
from tidemark.session import materialize
from tidemark.sources.tables import read_table

BUCKET_DIGESTS = 1 << 16
#: Groups with at least one in so many rows are joined apart, so there are at most so many of them.
LARGE_GROUPS = 1000

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_SEEDS = np.random.default_rng(17).integers(1, 2**63, (64, 4), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _places(digests: np.ndarray, level: int, size: int) -> np.ndarray:
    """The bit of a bitmap of ``size`` bits that each digest, a row of four integers, hits."""
    return mix((digests * _SEEDS[level % 64]).sum(axis=1, dtype=np.uint64) + np.uint64(level)) % np.uint64(size)


def build_slots(digests: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """The bitmaps of a minimal perfect hash of distinct digests, and each digest's slot."""
    bitmaps, slots, taken = [], np.zeros(len(digests), np.int64), 0
    left = np.arange(len(digests))
    while len(left):
        size = 2 * len(left) + 6
        place = _places(digests[left], len(bitmaps), size).astype(np.int64)
        bitmap = np.bincount(place, minlength=size) == 1
        alone = bitmap[place]
        slots[left[alone]] = taken + (np.cumsum(bitmap) - 1)[place[alone]]
        taken += int(alone.sum())
        left = left[~alone]
        bitmaps.append(bitmap)
    return bitmaps, slots


def find_slots(bitmaps: list[np.ndarray], digests: np.ndarray) -> np.ndarray:
    """The slot of each digest; unknown digests get any slot, or -1 where they hit no bit."""
    slots, taken = np.full(len(digests), -1, np.int64), 0
    left = np.arange(len(digests))
    for level, bitmap in enumerate(bitmaps):
        place = _places(digests[left], level, len(bitmap)).astype(np.int64)
        hit = bitmap[place]
        slots[left[hit]] = taken + (np.cumsum(bitmap) - 1)[place[hit]]
        taken += int(bitmap.sum())
        left = left[~hit]
    return slots


def _words(digests: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Binary digests of 32 bytes as rows of four integers."""
    return np.frombuffer(b"".join(digests.to_pylist()), np.uint64).reshape(-1, 4)


def text_digests(docs: DataFrame) -> DataFrame:
    """``doc_id, digest`` of every row; a null text counts as empty."""
    text = F.translate(F.coalesce("text", F.lit("")), _UPPER, _LOWER)
    return docs.select(F.col("doc_id").cast("long"), F.unhex(F.sha2(text, 256)).alias("digest"))


def group_digests(digests: DataFrame) -> DataFrame:
    """``digest, keep_id, copies``: each digest once, with its largest id and its number of rows."""
    return digests.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("copies"))


def _bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64("digest"), F.lit(buckets))


def index_digests(groups: DataFrame) -> tuple[DataFrame, int]:
    """Index ``groups (digest, keep_id, copies)``, a digest a row; also returns the number of buckets.

    A row of the index is a bucket: ``bucket, bits, sizes, digests, keep_ids, copies``, the
    last three in slot order.
    """
    buckets = max(1, -(-groups.count() // BUCKET_DIGESTS))

    def build(table: pa.Table) -> pa.Table:
        digests = _words(table.column("digest"))
        bitmaps, slots = build_slots(digests)
        order = np.argsort(slots)
        return pa.table({
            "bucket": table.column("bucket").slice(0, 1), "bits": [np.packbits(np.concatenate(bitmaps)).tobytes()],
            "sizes": pa.array([[len(x) for x in bitmaps]], pa.list_(pa.int64())), "digests": [digests[order].tobytes()],
            "keep_ids": [table.column("keep_id").take(order).to_pylist()],
            "copies": [table.column("copies").take(order).to_pylist()]})

    index = groups.withColumn("bucket", _bucket(buckets)).groupBy("bucket").applyInArrow(
        build, "bucket long, bits binary, sizes array<long>, digests binary, keep_ids array<long>, copies array<long>")
    return materialize(index, "digest-index"), buckets


def look_up(groups: DataFrame, index: DataFrame, buckets: int) -> DataFrame:
    """``groups (digest, keep_id, copies)`` merged with the index, where that knows the digest.

    Returns every digest of ``groups`` and of the index once, with the larger id and all
    copies of both.
    """
    def merge(new: pa.Table, known: pa.Table) -> pa.Table:
        if not known.num_rows:
            return new.select(["digest", "keep_id", "copies"])
        row = known.to_pylist()[0]
        stored = np.frombuffer(row["digests"], np.uint64).reshape(-1, 4)
        keep_ids, copies = row["keep_ids"], np.array(row["copies"], np.int64)
        unknown = np.zeros(0, np.int64)
        if new.num_rows:
            bits = np.unpackbits(np.frombuffer(row["bits"], np.uint8), count=sum(row["sizes"])).view(bool)
            digests = _words(new.column("digest"))
            slots = find_slots(np.split(bits, np.cumsum(row["sizes"])[:-1]), digests)
            member = (slots >= 0) & (stored[slots] == digests).all(axis=1)
            copies[slots[member]] += new.column("copies").to_numpy()[member]
            for at, keep_id in zip(slots[member], new.column("keep_id").filter(pa.array(member)).to_pylist(), strict=True):
                keep_ids[at] = max(keep_ids[at], keep_id, key=lambda x: (x is not None, x))
            unknown = np.flatnonzero(~member)
        found = pa.table({"digest": pa.array([x.tobytes() for x in stored], pa.binary()),
                          "keep_id": pa.array(keep_ids, pa.int64()), "copies": pa.array(copies)})
        return pa.concat_tables([found, new.select(["digest", "keep_id", "copies"]).take(unknown)])

    return (groups.withColumn("bucket", _bucket(buckets)).groupBy("bucket").cogroup(index.groupBy("bucket"))
            .applyInArrow(merge, "digest binary, keep_id long, copies long"))


def mark_repeats(docs: DataFrame, is_past: Column) -> DataFrame:
    """For each row of ``docs (doc_id, text, ...)``, which copy of its text stays.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``, a row per document.
    ``is_past`` (on ``doc_id``) marks the rows that are indexed first; the others are then
    looked up.  The result is the same for any choice.

    Texts are equal if they are identical after lower-casing A-Z; a null text counts as
    empty.  Of equal texts the row with the largest ``doc_id`` stays.  Rows that share id and
    text are one document and get the same mark.  A null id stays only in a group without
    any other id.
    """
    digests = materialize(text_digests(docs).withColumn("is_past", F.coalesce(is_past, F.lit(False))), "digests")
    index, buckets = index_digests(materialize(group_digests(digests.where("is_past")), "past"))
    groups = materialize(look_up(group_digests(digests.where("not is_past")), index, buckets), "groups")

    large = F.col("copies") * LARGE_GROUPS >= max(digests.count(), LARGE_GROUPS)
    rows = digests.select("doc_id", "digest")
    apart = rows.join(F.broadcast(groups.where(large).select("digest")), "digest", "left_anti").join(groups, "digest")
    joined = rows.join(F.broadcast(groups.where(large)), "digest").unionByName(apart)
    return joined.select("doc_id", "keep_id", F.col("copies").alias("group_size"),
                         F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                         F.lower(F.hex("digest")).alias("text_sha256"))


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which copy of each text stays, with the upper half of the ids as the indexed past.

    The largest id of a group stays, so what the upper half decides is final for its texts.
    """
    docs = read_table(spark, data_dir, "documents")
    ids = docs.agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).first()
    middle = (ids["first"] + ids["last"]) // 2 if ids["first"] is not None else 0
    return mark_repeats(docs, F.col("doc_id") > middle)
