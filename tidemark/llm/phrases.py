"""Mine collocations: word runs that occur together more often than their parts suggest.

Texts are cut into pieces at punctuation and line ends, and pieces into words.  Counting
goes through these steps, and all counts are exact:

1. Text is stored in slices.  A slice has a dictionary of its own, so its words are small
   numbers; summing the dictionaries counts all words.
2. Words that occur often enough get global numbers, which are joined to the slice
   dictionaries.  All other words end a run, as no frequent phrase can hold them.
3. Runs of two words are packed into integers and counted in quotient filters, one per
   task and range of keys.  Filters of a range are merged, and frequent runs stay.  Runs of
   three and four words follow in the same way.  A longer run is counted only where both
   runs inside it are frequent, as a bitmap of bounded size tells; where that bitmap is
   wrong, a rare run is counted and then dropped.

A phrase's score compares its count with those of its parts at the weakest cut.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm import quotient
from tidemark.llm.textbytes import text_slices
from tidemark.session import materialize
from tidemark.sources.tables import read_table

MINIMUM, LONGEST, COVERED, TOP = 30, 4, 80, 2000
SLICE_BYTES = 8 << 20
#: Runs that a task counts before it writes filters, and runs of a range of keys.
COUNTED_RUNS, SHARD_RUNS = 1 << 22, 1 << 22
#: The bitmap of frequent runs takes at most 2 ** 27 bits, 16 MB.
SIEVE_BITS = 27

_ENDS = b".,;:!?\n\x0b\x0c\r"
_UPPER, _LOWER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz"
_PLAIN = bytes.maketrans(_UPPER + b"\t" + _ENDS, _LOWER + b" " + b"\n" * len(_ENDS))


class _Numbers(dict):
    """Numbers words from 1 in order of appearance."""

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self) + 1
        return number


def stretches(text: bytes, limit: int = SLICE_BYTES) -> Iterator[bytes]:
    """Cut text behind line ends, into parts of at most ``limit`` bytes where lines allow it."""
    start = 0
    while len(text) - start > limit:
        cut = text.rfind(b"\n", start, start + limit) + 1 or text.find(b"\n", start + limit) + 1
        if not cut:
            break
        yield text[start:cut]
        start = cut
    yield text[start:]


def number_words(text: bytes) -> tuple[np.ndarray, list[bytes]]:
    """Word numbers with a 0 between pieces, and the words in order of their number.

    ``text`` has only spaces and line ends between words.
    """
    numbers = _Numbers()
    words = text.split()
    ids = np.fromiter(map(numbers.__getitem__, words), np.int32, len(words))
    data = np.frombuffer(text, np.uint8)
    letter = (data != 32) & (data != 10)
    starts = np.flatnonzero(letter & ~np.concatenate([[False], letter[:-1]]))
    piece = np.cumsum(data == 10)[starts]
    gaps = np.cumsum(np.concatenate([[0], piece[1:] != piece[:-1]])) if len(ids) else piece
    out = np.zeros(len(ids) + int(gaps[-1]) if len(ids) else 0, np.int32)
    out[np.arange(len(ids)) + gaps] = ids
    return out, list(numbers)


def _store_slices(docs: DataFrame) -> DataFrame:
    """``slice, lang, n, content, words, counts``: texts of one language with their own dictionary."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for rows in text_slices(batches, limit=SLICE_BYTES):
            by_lang: dict[str, list[bytes]] = {}
            for lang, text in zip(rows.column("lang").to_pylist(), rows.column("text").cast(pa.binary()).to_pylist(),
                                  strict=True):
                by_lang.setdefault(lang, []).append(text)
            for lang, texts in by_lang.items():
                for part in stretches(b"\n".join(texts).translate(_PLAIN)):
                    content, words = number_words(part)
                    if not words:
                        continue
                    counts = np.bincount(content, minlength=len(words) + 1)[1:]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([number]), pa.array([lang], pa.string()), pa.array([counts.sum()]),
                         pa.array([content.tobytes()], pa.binary()),
                         pa.array([words], pa.list_(pa.binary())).cast(pa.list_(pa.string())), pa.array([counts])],
                        names=["slice", "lang", "n", "content", "words", "counts"])
                    number += 1

    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.col("text")).where("text is not null")
    return materialize(texts.mapInArrow(
        encode, "slice long, lang string, n long, content binary, words array<string>, counts array<long>"), "slices")


def _vocabulary(slices: DataFrame, minimum: int) -> DataFrame:
    """``id, lang, word, a`` of all words with at least ``minimum`` occurrences; ids start at 1."""
    counted = (slices.select("lang", F.explode(F.arrays_zip("words", "counts")).alias("x"))
               .groupBy("lang", F.col("x.words").alias("word")).agg(F.sum("x.counts").alias("a"))
               .where(F.col("a") >= minimum))
    deal = F.pmod(F.xxhash64("lang", "word"), F.lit(256))
    place = F.row_number().over(Window.partitionBy("deal").orderBy("lang", "word"))
    return materialize(counted.withColumn("deal", deal)
                       .select((place.cast("long") * 256 + F.col("deal")).alias("id"), "lang", "word", "a"), "words")


def _number_slices(slices: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Each slice's text as global word numbers, with a 0 wherever a run ends."""
    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                content = np.frombuffer(batch.column("content")[i].as_buffer(), np.int32)
                known = batch.column("known")[i].values
                ids = np.zeros(content.max() + 1, np.uint32)
                ids[known.field("at").to_numpy() + 1] = known.field("id").to_numpy()
                runs = ids[content]
                kept = np.ones(len(runs), bool)
                kept[1:] = (runs[1:] != 0) | (runs[:-1] != 0)
                yield pa.RecordBatch.from_arrays([pa.array([runs[kept].tobytes()], pa.binary())], names=["runs"])

    known = (slices.select("slice", "lang", F.posexplode("words").alias("at", "word"))
             .join(vocabulary.select("lang", "word", "id"), ["lang", "word"])
             .groupBy("slice").agg(F.collect_list(F.struct("at", "id")).alias("known")))
    return materialize(slices.select("slice", "content").join(known, "slice").mapInArrow(number, "runs binary"), "runs")


def pack_runs(runs: np.ndarray, size: int, bits: int) -> quotient.Columns:
    """All runs of ``size`` word numbers of ``bits`` bits, packed into one or two columns."""
    count = max(len(runs) - size + 1, 0)
    halves = [range(size)] if size * bits <= 64 else [range(2), range(2, size)]
    columns = []
    for places in halves:
        column = np.zeros(count, np.uint64)
        for i in places:
            column = column << np.uint64(bits) | runs[i:i + count]
        columns.append(column)
    return columns


def unpack_runs(columns: quotient.Columns, size: int, bits: int) -> np.ndarray:
    """The word numbers of packed runs, a row each."""
    mask = np.uint64((1 << bits) - 1)
    halves = [(columns[0], size)] if len(columns) == 1 else [(columns[0], 2), (columns[1], size - 2)]
    return np.stack([column >> np.uint64(bits * (n - 1 - i)) & mask for column, n in halves for i in range(n)],
                    axis=1).astype(np.int64)


def _sieve(frequent: DataFrame, size: int) -> tuple[np.ndarray, int]:
    """A bitmap of the leading bits of all frequent runs' codes, and the number of those bits."""
    bits = min(SIEVE_BITS, max(10, (16 * size).bit_length()))
    place = F.shiftrightunsigned("code", 64 - bits)
    found = frequent.groupBy(F.shiftright(place, 6).alias("at")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), (place % 64).cast("int"))).alias("bits")).toArrow()
    sieve = np.zeros(1 << (bits - 6), np.int64)
    sieve[found.column("at").to_numpy()] = found.column("bits").to_numpy()
    return sieve.view(np.uint64), bits


def _passes(sieve: tuple[np.ndarray, int], code: np.ndarray) -> np.ndarray:
    words, bits = sieve
    place = code >> np.uint64(64 - bits)
    return (words[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)


def _frequent_runs(numbered: DataFrame, size: int, bits: int, shard_bits: int, minimum: int,
                   sieve: tuple[np.ndarray, int] | None) -> DataFrame:
    """``ids, a, code`` of all runs of ``size`` words with at least ``minimum`` occurrences."""
    columns = 1 if size * bits <= 64 else 2

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, amount = [], 0

        def filters() -> Iterator[pa.RecordBatch]:
            key, counts = quotient.merge([np.concatenate(x) for x in zip(*waiting, strict=True)],
                                         np.ones(amount, np.int64))
            shards = np.uint64(64 - shard_bits)
            edges = np.searchsorted(key[0], np.arange(1, 1 << shard_bits, dtype=np.uint64) << shards)
            for shard, (a, b) in enumerate(zip([0, *edges], [*edges, len(counts)], strict=True)):
                if b > a:
                    row = quotient.pack([x[a:b] for x in key], counts[a:b], shard, shard_bits)
                    yield pa.RecordBatch.from_pylist([{"shard": shard, **row}], schema=filter_schema)

        filter_schema = pa.schema([("shard", pa.int64()), *((x, pa.binary()) for x in ("runs", "remainders", "counts"))])
        for batch in batches:
            for value in batch.column("runs"):
                runs = np.frombuffer(value.as_buffer(), np.uint32).astype(np.uint64)
                whole = np.ones(max(len(runs) - size + 1, 0), bool)
                for i in range(size):
                    whole &= runs[i:i + len(whole)] != 0
                if sieve is not None and len(whole):
                    inner = _passes(sieve, quotient.permute(pack_runs(runs, size - 1, bits))[0])
                    whole &= inner[:-1] & inner[1:]
                waiting.append(quotient.permute([x[whole] for x in pack_runs(runs, size, bits)]))
                amount += int(whole.sum())
                if amount >= COUNTED_RUNS:
                    yield from filters()
                    waiting, amount = [], 0
        if amount:
            yield from filters()

    def combine(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        parts = [quotient.unpack(row, columns, row["shard"], shard_bits) for row in rows]
        key, counts = quotient.merge([np.concatenate(x) for x in zip(*(part[0] for part in parts), strict=True)],
                                     np.concatenate([part[1] for part in parts]))
        often = counts >= minimum
        key = [x[often] for x in key]
        ids = unpack_runs(quotient.restore(key), size, bits)
        return pa.table({"ids": pa.ListArray.from_arrays(np.arange(0, ids.size + 1, size, np.int32), ids.ravel()),
                         "a": counts[often], "code": key[0].view(np.int64)})

    filters = numbered.mapInArrow(count, "shard long, runs binary, remainders binary, counts binary")
    return materialize(filters.groupBy("shard").applyInArrow(combine, "ids array<long>, a long, code long"), "frequent")


def count_phrases(docs: DataFrame, minimum: int = MINIMUM, longest: int = LONGEST) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Exact counts of the frequent words and phrases of ``docs (text, lang, ...)``.

    Returns the vocabulary ``id, lang, word, a``, the phrases of 2 to ``longest`` (at most
    4) words ``ids, a``, and each language's number of words ``lang, n``.
    """
    slices = _store_slices(docs)
    sizes = slices.groupBy("lang").agg(F.sum("n").alias("n"))
    vocabulary = _vocabulary(slices, minimum)
    last = vocabulary.agg(F.max("id")).first()[0]
    phrases = docs.sparkSession.createDataFrame([], "ids array<long>, a long")
    if last is None:
        return vocabulary, phrases, sizes
    bits = int(last).bit_length()
    words = slices.agg(F.sum("n")).first()[0]
    shard_bits = max(int(words) // SHARD_RUNS, 1).bit_length()
    numbered, sieve = _number_slices(slices, vocabulary), None
    for size in range(2, longest + 1):
        frequent = _frequent_runs(numbered, size, bits, shard_bits, minimum, sieve)
        found = frequent.count()
        if not found:
            break
        phrases = phrases.unionByName(frequent.drop("code"))
        sieve = _sieve(frequent, found)
    return vocabulary, phrases, sizes


def _inner(ids: Column) -> Column:
    """All shorter runs of at least two words inside a run."""
    size = F.size(ids)
    return F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda n: F.transform(
        F.sequence(F.lit(1), size - n + 1), lambda start: F.slice(ids, start, n))))


def mine_phrases(docs: DataFrame, minimum: int = MINIMUM, longest: int = LONGEST, covered: int = COVERED,
                 top: int = TOP) -> DataFrame:
    """Each language's ``top`` collocations: ``lang, rank, phrase, a, l, r, n, score``.

    ``docs`` has ``text`` and ``lang``; other columns are ignored.  A null text holds no
    words and a null language is ``und``.  Only A-Z are lower-cased.  Repeated rows count
    each time.

    Candidates are phrases of 2 to ``longest`` words with a count ``a`` of at least
    ``minimum``, overlaps included.  A cut into two parts with counts ``l`` and ``r`` scores
    ``floor(2000000 * a / (l + r))``.  The lowest cut counts, the first one among equals.
    Candidates are left out if a longer one contains them and has at least ``covered``
    percent of their count.  Equal scores are ranked by ``a``, then by the bytes of the phrase.
    """
    vocabulary, phrases, sizes = count_phrases(docs, minimum, longest)
    counts = materialize(phrases.unionByName(vocabulary.select(F.array("id").alias("ids"), "a")), "counts")
    candidates = counts.where(F.size("ids") > 1)
    longer = (counts.where(F.size("ids") > 2).select(F.explode(F.array_distinct(_inner(F.col("ids")))).alias("ids"), "a")
              .groupBy("ids").agg(F.max("a").alias("longer")))
    kept = (candidates.join(longer, "ids", "left")
            .where(F.col("longer").isNull() | (100 * F.col("longer") < covered * F.col("a"))).select("ids", "a"))

    cuts = kept.select("ids", "a", F.explode(F.sequence(F.lit(1), F.size("ids") - 1)).alias("k"))
    first = counts.select(F.col("ids").alias("first"), F.col("a").alias("l"))
    rest = counts.select(F.col("ids").alias("rest"), F.col("a").alias("r"))
    cuts = (cuts.withColumns({"first": F.slice("ids", 1, F.col("k")),
                              "rest": F.slice("ids", F.col("k") + 1, F.size("ids") - F.col("k"))})
            .join(first, "first").join(rest, "rest")
            .withColumn("score", F.expr("(2000000 * cast(a as decimal(20,0))) div (cast(l as decimal(20,0)) + r)")))
    scored = cuts.groupBy("ids", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    spelled = (scored.select("ids", "a", "cut", F.posexplode("ids").alias("at", "id"))
               .join(vocabulary.select("id", "lang", "word"), "id")
               .groupBy("ids", "a", "cut").agg(F.any_value("lang").alias("lang"),
                                               F.sort_array(F.collect_list(F.struct("at", "word"))).alias("words")))
    phrase = F.array_join(F.col("words.word"), " ")
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = (spelled.select("lang", phrase.alias("phrase"), "a", "cut.l", "cut.r", "cut.score")
              .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top))
    return ranked.join(sizes, "lang").select(
        "lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 strongest collocations of each language in all documents."""
    return mine_phrases(read_table(spark, data_dir, "documents"))
