"""Even and stable placement of documents on shards.

Each shard has its own preference order of the slots of a prime-sized table: an
offset and a step taken from hashes of its name.  Shards take turns, each claiming
its next free slot, until the table is full.  A document's hash picks a slot, and
the slot names the shard.  Shards get equal shares of the slots, to one slot, and a
changed shard list moves few documents between the shards that stay.
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tidemark.session import scratch_root
from tidemark.sources.tables import read_table

TABLE_SIZE = 65_537
SHARDS = tuple(f"shard-{i:03d}" for i in range(64))


def fill_slots(shards: Sequence[str], size: int = TABLE_SIZE) -> list[int]:
    """The number of the shard that owns each slot; ``size`` must be prime.

    The work depends on the table's size alone, never on the data.
    """
    if not shards or len(set(shards)) != len(shards) or len(shards) > size:
        raise ValueError("shards must be distinct names, at least one and at most one per slot")
    if size < 2 or any(size % i == 0 for i in range(2, int(size ** 0.5) + 1)):
        raise ValueError(f"{size} is not prime")
    place = [zlib.crc32(b"offset:" + name.encode()) % size for name in shards]
    step = [zlib.crc32(b"step:" + name.encode()) % (size - 1) + 1 for name in shards]
    owner = [-1] * size
    for turn in range(size):
        shard = turn % len(shards)
        while owner[place[shard]] >= 0:
            place[shard] = (place[shard] + step[shard]) % size
        owner[place[shard]] = shard
    return owner


def slot_table(spark: SparkSession, shards: Sequence[str], size: int = TABLE_SIZE) -> DataFrame:
    """``slot, shard`` for every slot of the lookup table."""
    owners = F.split(F.lit(",".join(map(str, fill_slots(shards, size)))), ",").cast("array<int>")
    names = F.split(F.lit("\n".join(shards)), "\n")
    return (spark.range(1).select(F.posexplode(owners).alias("slot", "owner"))
            .select("slot", F.get(names, F.col("owner")).alias("shard")))


def assign_shards(docs: DataFrame, shards: Sequence[str] = SHARDS, key: str = "doc_id",
                  size: int = TABLE_SIZE) -> DataFrame:
    """``docs`` with the column ``shard``, replacing one of that name.

    Rows with equal keys share a shard, null keys too.  The lookup table is
    broadcast: it has ``size`` rows, whatever the data.
    """
    slot = F.pmod(F.xxhash64(F.col(key)), F.lit(size)).cast("int")
    lookup = slot_table(docs.sparkSession, shards, size).select(
        F.col("slot").alias("__slot"), F.col("shard").alias("__shard"))
    placed = docs.drop("shard").withColumn("__slot", slot).join(F.broadcast(lookup), "__slot", "left")
    return placed.drop("__slot").withColumnRenamed("__shard", "shard")


def write_shards(docs: DataFrame, path: str, shards: Sequence[str] = SHARDS) -> None:
    """Write whole rows to a new folder ``path`` with one subfolder per shard.

    Adaptive execution splits a shard over as many tasks as its measured size asks for
    (``spark.sql.adaptive.advisoryPartitionSizeInBytes`` each) and merges small ones.
    """
    assign_shards(docs, shards).hint("rebalance", F.col("shard")).write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to 64 shards; return each document's ``doc_id, shard, n_bytes`` from them."""
    path = scratch_root(spark, "shards")
    docs = read_table(spark, data_dir, "documents")
    write_shards(docs, path)
    return spark.read.schema(StructType([*docs.schema, StructField("shard", StringType())])).parquet(path).select(
        "doc_id", "shard", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
