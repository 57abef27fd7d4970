"""Token-id files with direct access to any token.

Texts become token ids, and ids are stored as directly addressable codes.  An id
is split into 8-bit chunks.  Level 0 holds the lowest chunk of every id; a
continuation bitmap says which ids go on in level 1, and so forth.  A rank
directory holds the number of set bits before each 512-bit block of a bitmap, so
the chunks of the i-th token are found by counting bits inside one block, without
decoding its neighbours.

The store is a folder of Parquet files.  A row is a segment: consecutive whole
documents in ascending ``doc_id`` order, with their ids, where each ends, and the
levels, bitmaps and directories.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.textbytes import text_slices, utf8, word_bounds, word_hashes
from tidemark.session import scratch_root
from tidemark.sources.tables import read_table

END_OF_DOCUMENT = 2
SEGMENT_TOKENS = 1 << 20
#: A worker remembers up to twice so many words, and word parts, at about 200 bytes each.
CACHED_WORDS, CACHED_PARTS = 150_000, 100_000
#: Text encoded at once.
ENCODED_BYTES = 2 << 20
_BLOCK_BITS = 512

#: Plain words have only Latin letters, digits and ASCII marks other than apostrophes, and
#: hold no special token.
_NOT_PLAIN = re.compile(r"[^A-Za-zÀ-ÖØ-öø-ÿ0-9!-&(-/:-@\[-`{-~]|<\|").search
#: The parts into which the tokenizer splits plain words, and the breaks between words.
_PARTS = re.compile(r"[A-Za-zÀ-ÖØ-öø-ÿ]+|[0-9\n]|[!-&(-/:-@\[-`{-~]+")
#: Stands between the ids of two words; ids are smaller.
_BREAK = b"\xff\xff\xff\xff"
#: Byte-level vocabularies write these bytes as characters from U+0100 on.
_SHIFTED = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_LETTERS = {byte: 0x100 + i for i, byte in enumerate(_SHIFTED)}


class Memory(dict):
    """A dictionary of bounded size that keeps what was used lately.

    When it is full, its entries become the older ones, and those older still are
    forgotten.  :meth:`missing` brings used older entries back.
    """

    def __init__(self, size: int):
        super().__init__()
        self._size, self._older = size, {}

    def missing(self, keys: Iterable) -> list:
        """The keys that are not remembered."""
        if len(self) > self._size:
            self._older = dict(self)
            self.clear()
        unseen = [key for key in keys if key not in self]
        if not self._older:
            return unseen
        self.update((key, self._older[key]) for key in unseen if key in self._older)
        return [key for key in unseen if key not in self]


class WordEncoder:
    """Token ids of whole texts, remembering the ids of words already seen.

    It serves tokenizers that drop white space and never join words across it, so
    a text's ids are those of its words.  All new plain words of many texts are split
    together, and their parts go straight to the model of the tokenizers library; all
    others pass its whole normalising and splitting.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._model = self._tokenizer.model
        self._words, self._parts = Memory(CACHED_WORDS), Memory(CACHED_PARTS)

    def _part(self, part: str) -> bytes:
        if not part.isascii():
            part = part.encode().decode("latin-1").translate(_BYTE_LETTERS)
        return array("I", [token.id for token in self._model.tokenize(part)]).tobytes()

    def _learn(self, codes: list[int], words: list[bytes]) -> None:
        texts = b"\n".join(words).decode().split("\n")
        odd = {i for i, text in enumerate(texts) if _NOT_PLAIN(text)}
        for i in odd:
            self._words[codes[i]] = array("I", self._tokenizer.encode(texts[i], add_special_tokens=False).ids).tobytes()
        if odd:
            codes = [code for i, code in enumerate(codes) if i not in odd]
            texts = [text for i, text in enumerate(texts) if i not in odd]
        if codes:
            parts = _PARTS.findall("\n".join(texts).lower())
            for part in self._parts.missing(set(parts)):
                self._parts[part] = _BREAK if part == "\n" else self._part(part)
            ids = b"".join(map(self._parts.__getitem__, parts)).split(_BREAK)
            self._words.update(zip(codes, ids, strict=True))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, and where each text starts (one more than texts).

        A null text has no ids.  Words are told apart by a 64-bit hash, and each distinct
        word of the texts is looked up once.
        """
        data, offsets = utf8(texts)
        starts, ends, first = word_bounds(data, offsets)
        codes, at, word = np.unique(word_hashes(data, starts, ends, cased=True), return_index=True, return_inverse=True)
        keys = codes.tolist()
        missing = self._words.missing(keys)
        if missing:
            at = at[np.searchsorted(codes, np.array(missing, np.uint64))]
            content = data.tobytes()
            self._learn(missing, [content[a:b] for a, b in zip(starts[at].tolist(), ends[at].tolist(), strict=True)])
        found = list(map(self._words.__getitem__, keys))
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        lengths = sizes[word]
        before = np.concatenate([[0], np.cumsum(lengths)])
        places = np.repeat((np.cumsum(sizes) - sizes)[word] - before[:-1], lengths) + np.arange(before[-1])
        return np.frombuffer(b"".join(found), "<u4")[places], before[first]


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str) -> WordEncoder:
    return WordEncoder(tokenizer_json)


def pack(ids: np.ndarray) -> dict[str, list[bytes]]:
    """Levels, continuation bitmaps and rank directories of unsigned 32-bit ids."""
    levels, bitmaps, ranks = [], [], []
    rest = ids.astype(np.uint32)
    while True:
        levels.append((rest & 255).astype(np.uint8).tobytes())
        more = rest > 255
        if not more.any():
            return {"levels": levels, "bitmaps": bitmaps, "ranks": ranks}
        bits = np.packbits(more, bitorder="little")
        bits = np.concatenate([bits, np.zeros(-len(bits) % (_BLOCK_BITS // 8), np.uint8)])
        in_block = np.bitwise_count(bits).reshape(-1, _BLOCK_BITS // 8).sum(axis=1, dtype=np.int64)
        bitmaps.append(bits.tobytes())
        ranks.append((np.cumsum(in_block) - in_block).astype("<u4").tobytes())
        rest = rest[more] >> 8


def unpack(segment: dict[str, list[bytes]]) -> np.ndarray:
    """All ids of a segment."""
    levels = [np.frombuffer(x, np.uint8) for x in segment["levels"]]
    ids = levels[-1].astype(np.uint32)
    for level, bitmap in zip(levels[-2::-1], segment["bitmaps"][::-1], strict=True):
        more = np.unpackbits(np.frombuffer(bitmap, np.uint8), count=len(level), bitorder="little").view(bool)
        above, ids = ids, level.astype(np.uint32)
        ids[more] |= above << 8
    return ids


def token_at(segment: dict[str, list[bytes]], place: int) -> int:
    """The id at ``place`` of a segment, read without decoding other ids."""
    value = 0
    for depth, level in enumerate(segment["levels"]):
        value |= level[place] << (8 * depth)
        if depth == len(segment["bitmaps"]):
            break
        bitmap = segment["bitmaps"][depth]
        if not bitmap[place >> 3] >> (place & 7) & 1:
            break
        block = place // _BLOCK_BITS
        rank = int.from_bytes(segment["ranks"][depth][4 * block:4 * block + 4], "little")
        bits = int.from_bytes(bitmap[block * _BLOCK_BITS // 8:(place >> 3) + 1], "little")
        place = rank + (bits & ((1 << (place - block * _BLOCK_BITS)) - 1)).bit_count()
    return value


_SEGMENT = ("part int, part_start long, n_tokens long, doc_ids array<long>, doc_ends array<long>, "
            "levels array<binary>, bitmaps array<binary>, ranks array<binary>")


def write_tokens(docs: DataFrame, path: str, tokenizer_json: str,
                 end_id: int = END_OF_DOCUMENT) -> None:
    """Write the token ids of ``docs (doc_id, text, ...)`` to a new folder ``path``.

    Documents lie in ascending ``doc_id`` order, null ids first; rows that share an
    id follow one another.  ``end_id`` closes each document, so a null or empty
    text has that one token.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_json)
        end = np.array([end_id], "<u4").tobytes()
        part, written = TaskContext.get().partitionId(), 0
        ids, texts, size = [], [], 0

        def segment() -> pa.RecordBatch:
            packed = pack(np.frombuffer(b"".join(texts), "<u4"))
            ends = np.cumsum([len(x) // 4 for x in texts])
            row = {"part": part, "part_start": written, "n_tokens": size, "doc_ids": ids,
                   "doc_ends": ends.tolist(), **packed}
            binaries = pa.list_(pa.binary())
            return pa.RecordBatch.from_pylist([row], schema=pa.schema(
                [("part", pa.int32()), ("part_start", pa.int64()), ("n_tokens", pa.int64()),
                 ("doc_ids", pa.list_(pa.int64())), ("doc_ends", pa.list_(pa.int64())),
                 ("levels", binaries), ("bitmaps", binaries), ("ranks", binaries)]))

        for rows in text_slices(batches, limit=ENCODED_BYTES):
            tokens, starts = encoder.encode(rows.column("text"))
            for doc_id, a, b in zip(rows.column("doc_id").to_pylist(), starts[:-1], starts[1:], strict=True):
                ids.append(doc_id)
                texts.append(tokens[a:b].tobytes() + end)
                size += len(texts[-1]) // 4
                if size >= SEGMENT_TOKENS:
                    yield segment()
                    written, ids, texts, size = written + size, [], [], 0
        if ids:
            yield segment()

    order = [F.col("doc_id"), F.xxhash64("text")]
    (docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange(*order)
     .sortWithinPartitions(*order).mapInArrow(encode, _SEGMENT).write.parquet(path))


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Each stored document's ``doc_id, start, n_tokens, ids_crc32``, from the files.

    ``start`` counts the ids of all documents before it, and the checksum covers its
    ids as little-endian unsigned 32-bit integers.
    """
    segments = spark.read.schema(_SEGMENT).parquet(path)
    sizes = segments.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # a row per written file
    offsets = sizes.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("offset"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                x = batch.slice(row, 1).to_pylist()[0]
                ids, ends = unpack(x).astype("<u4"), np.array(x["doc_ends"], np.int64)
                starts = np.concatenate([[0], ends[:-1]])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x["doc_ids"], pa.int64()), pa.array(starts + x["offset"] + x["part_start"]),
                     pa.array(ends - starts),
                     pa.array([zlib.crc32(ids[a:b]) for a, b in zip(starts, ends, strict=True)], pa.int64())],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return segments.drop("n_tokens").join(offsets, "part").mapInArrow(
        digest, "doc_id long, start long, n_tokens long, ids_crc32 long")


def store_documents(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Write ``docs`` to a new token store in the shared folder and list what it holds.

    The tokenizer is ``word_bpe_49k.json`` of ``$TOKENIZER_DIR`` unless a file is given.
    """
    spark = docs.sparkSession
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer_json = file.read()
    path = scratch_root(spark, "tokens")
    write_tokens(docs, path, tokenizer_json)
    return read_documents(spark, path)


def document_token_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the token ids of all documents and return each one's place, size and checksum."""
    return store_documents(read_table(spark, data_dir, "documents"))
