"""Finding benchmark items inside documents by greedy string tiling.

Words are runs of letters and digits in lower case, so changed punctuation, line breaks
and capitals don't hide a passage.  In scripts without spaces between words, such as
Chinese, Japanese and Thai, each character is a word.

1. Rolling hashes of five consecutive words (Karp-Rabin) are the seeds.  All seeds of
   the benchmark set bits in a filter of fixed size; documents keep the places of seeds
   that pass it.
2. A join on the seed's hash gives the pairs of document and item that share text.  Seeds
   that many items share, such as those of a common prompt, are left out of this join as
   far as a leak can't consist of them alone.
3. For each pair, the longest run of common seeds that touches no word already covered
   is marked as a tile, again and again until none is left.  Tiles may lie in any order,
   so reordered passages count in full.

An item is leaked when tiles cover at least half of its words.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.textbytes import PUNCTUATION, run_hashes, text_slices, utf8, word_bounds, word_hashes
from tidemark.session import materialize
from tidemark.sources.tables import read_table

TILE_WORDS = 5
COVERAGE = 0.5
FILTER_BITS = 1 << 22
#: Characters that are words of their own, and non-ASCII characters that separate words.
_ALONE = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsBopomofo}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}&&[^\p{P}]]"
_BETWEEN = r"[\p{P}\p{S}\p{Z}\x{200B}&&[^\x00-\x7F]]"


def _spaced(text: Column) -> Column:
    """The text in lower case, with spaces around words that only non-ASCII characters tell apart."""
    lower = F.lower(text)
    return F.when(F.octet_length(text) > F.length(text),
                  F.regexp_replace(lower, rf"(?=[^\x00-\x7F])(?:({_ALONE})|{_BETWEEN})", " $1 ")).otherwise(lower)


def _seeds(texts: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """Each text's number of words, and the hash of the seed that starts at each word."""
    data, offsets = utf8(texts)
    starts, ends, first = word_bounds(data, offsets, PUNCTUATION)
    runs = run_hashes(word_hashes(data, starts, ends), TILE_WORDS).view(np.int64)
    for a, b in zip(first[:-1], first[1:], strict=True):
        yield int(b - a), runs[a:max(a, b - TILE_WORDS + 1)]


def greedy_tiles(text: np.ndarray, places: np.ndarray, item: np.ndarray) -> list[tuple[int, int, int]]:
    """Tiles ``(place in text, place in item, words)`` of two seed sequences.

    ``text`` holds the seeds at the word positions ``places``, in order; ``item`` holds
    all seeds of the item.  The longest match comes first; of equal matches, the first
    in the item, then in the text.
    """
    at = dict(zip(places.tolist(), text.tolist(), strict=True))
    where = defaultdict(list)
    for place, seed in at.items():
        where[seed].append(place)
    runs = []
    for j, seed in enumerate(item.tolist()):
        for i in where.get(seed, ()):
            if j and at.get(i - 1) == item[j - 1]:
                continue  # part of a longer run
            length = 1
            while j + length < len(item) and at.get(i + length) == item[j + length]:
                length += 1
            runs.append((length + TILE_WORDS - 1, j, i))
    covered, used = np.zeros(len(item) + TILE_WORDS - 1, bool), set()
    tiles = []
    by_length = defaultdict(list)
    for length, j, i in runs:
        by_length[length].append((j, i))
    for length in range(max(by_length, default=0), TILE_WORDS - 1, -1):
        for j, i in sorted(by_length.pop(length, [])):
            free = [not covered[j + k] and i + k not in used for k in range(length)]
            if all(free):
                tiles.append((i, j, length))
                covered[j:j + length] = True
                used.update(range(i, i + length))
                continue
            start = None
            for k, is_free in enumerate([*free, False]):
                if is_free and start is None:
                    start = k
                elif not is_free and start is not None:
                    if k - start >= TILE_WORDS:  # what is left of the match waits for its turn
                        by_length[k - start].append((j + start, i + start))
                    start = None
    return tiles


def telling_seeds(seeds: np.ndarray, shared_by: np.ndarray, item_words: int, coverage: float) -> np.ndarray:
    """The distinct seeds of an item of which every leak has at least one.

    ``seeds`` holds the seed at each word, and ``shared_by`` how many items have it.  The
    most common seeds are left out while the words under them are too few for a leak.
    """
    covered = np.zeros(item_words, bool)
    kept = []
    distinct, first = np.unique(seeds, return_index=True)
    for i in np.argsort(-shared_by[first], kind="stable"):
        under = covered.copy()
        for place in np.flatnonzero(seeds == distinct[i]):
            under[place:place + TILE_WORDS] = True
        if shared_by[first[i]] > 1 and under.sum() < coverage * item_words:
            covered = under
        else:
            kept.append(distinct[i])
    return np.array(kept, np.int64)


def _seed_filter(seeds: DataFrame) -> np.ndarray:
    """A bitmap of fixed size with the bits of all benchmark seeds set."""
    bit = F.pmod(F.col("seed"), F.lit(FILTER_BITS))
    words = (seeds.groupBy(F.floor(bit / 32).alias("word"))
             .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), (bit % 32).cast("int"))).alias("bits")).toArrow())
    filled = np.zeros(FILTER_BITS // 32, np.uint32)
    filled[words.column("word").to_numpy()] = words.column("bits").to_numpy()
    return np.unpackbits(filled.view(np.uint8), bitorder="little").view(bool)


def find_leaks(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """Benchmark items that documents contain.

    ``docs`` has ``doc_id long, text``, and ``benchmark`` has ``item_id long, text``.
    Returns ``doc_id, item_id, covered, item_words, coverage, tiles``, one row for each
    distinct pair whose coverage is high enough; ``tiles`` lists word positions in the
    document and in the item, and lengths.  Null or empty texts match nothing, nor do
    items of fewer than five words, which ordinary text would contain by chance.  Rows
    with a null id take no part.
    """
    def item_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            sizes, seeds = zip(*_seeds(part.column("text")), strict=True)
            yield pa.RecordBatch.from_arrays(
                [part.column("item_id"), pa.array(sizes, pa.int64()), pa.array(seeds, pa.list_(pa.int64()))],
                names=["item_id", "item_words", "item_seeds"])

    items = materialize(benchmark.where("item_id is not null").select(F.col("item_id").cast("long"), _spaced(F.col("text")).alias("text")).distinct()
                        .mapInArrow(item_seeds, "item_id long, item_words long, item_seeds array<long>"), "items")
    item_of_seed = items.select("item_id", F.explode(F.array_distinct("item_seeds")).alias("seed"))
    in_benchmark = docs.sparkSession.sparkContext.broadcast(_seed_filter(item_of_seed))

    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            rows, places, seeds = [], [], []
            for row, (_, found) in enumerate(_seeds(part.column("text"))):
                hits = np.flatnonzero(in_benchmark.value[found & (FILTER_BITS - 1)])
                if len(hits):
                    rows.append(row)
                    places.append(hits)
                    seeds.append(found[hits])
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(rows)), pa.array(places, pa.list_(pa.int64())),
                     pa.array(seeds, pa.list_(pa.int64()))], names=["doc_id", "places", "seeds"])

    def tell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pylist()
            kept = []
            for x in rows:
                places = sorted(x["places"], key=lambda place: place["at"])
                seeds, shared_by = (np.array([place[name] for place in places], np.int64) for name in ("seed", "shared_by"))
                kept.append(telling_seeds(seeds, shared_by, x["item_words"], coverage))
            yield pa.RecordBatch.from_arrays([batch.column("item_id"), pa.array(kept, pa.list_(pa.int64()))],
                                             names=["item_id", "seeds"])

    shared_by = item_of_seed.groupBy("seed").agg(F.count_distinct("item_id").alias("shared_by"))
    telling = (items.select("item_id", "item_words", F.posexplode("item_seeds").alias("at", "seed")).join(shared_by, "seed")
               .groupBy("item_id", "item_words").agg(F.collect_list(F.struct("at", "seed", "shared_by")).alias("places"))
               .mapInArrow(tell, "item_id long, seeds array<long>").select("item_id", F.explode("seeds").alias("seed")))

    hits = materialize(docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), _spaced(F.col("text")).alias("text"))
                       .mapInArrow(shared, "doc_id long, places array<long>, seeds array<long>"), "hits")
    pairs = (hits.select("doc_id", F.explode(F.array_distinct("seeds")).alias("seed"))
             .join(telling, "seed").select("doc_id", "item_id").distinct())

    def tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for x in batch.to_pylist():
                tiles = greedy_tiles(np.array(x["seeds"]), np.array(x["places"]), np.array(x["item_seeds"]))
                covered = sum(length for *_, length in tiles)
                if tiles and covered >= coverage * x["item_words"]:
                    found.append({"doc_id": x["doc_id"], "item_id": x["item_id"], "covered": covered,
                                  "item_words": x["item_words"], "coverage": covered / x["item_words"],
                                  "tiles": [list(t) for t in tiles]})
            yield pa.RecordBatch.from_pylist(found, schema=pa.schema(
                [("doc_id", pa.int64()), ("item_id", pa.int64()), ("covered", pa.int64()),
                 ("item_words", pa.int64()), ("coverage", pa.float64()), ("tiles", pa.list_(pa.list_(pa.int64())))]))

    return pairs.join(items, "item_id").join(hits, "doc_id").mapInArrow(
        tile, "doc_id long, item_id long, covered long, item_words long, coverage double, "
              "tiles array<array<bigint>>").dropDuplicates(["doc_id", "item_id"])


def remove_leaks(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """``docs`` without the documents that contain a benchmark item; all others stay."""
    leaked = materialize(find_leaks(docs, benchmark, coverage).select("doc_id").distinct(), "leaked")
    return docs.join(leaked, "doc_id", "left_anti").select(*docs.columns)


def document_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document that contains benchmark items, with the number of items and the best coverage."""
    leaks = find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return leaks.groupBy("doc_id").agg(F.count("*").alias("n_items"), F.max("coverage").alias("coverage"))
