"""Toxicity scores by a counterfactually regularised classifier.

A text's features are its words and word beginnings, hashed, at three levels: one, two
or four different words share them.  A logistic regression learns from a bounded sample
of labelled texts.  Of each text that names a group of people, a second version names
another group of the same kind instead, and the training penalises differences between
the two scores.  So neutral mentions of a group don't raise a score even where the
labelled texts suggest it.

Texts stay on the cluster.  The driver gets one count per feature, and per text the
chosen features that it has, whatever the length of the texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.textbytes import PUNCTUATION, text_slices, utf8, word_bounds, word_hashes
from tidemark.session import materialize
from tidemark.sources.tables import read_table

TRAINING_TEXTS = 8_000
FEATURES = 600
SWAP_PENALTY = 10.0
_BUCKETS = 1 << 18
_BEGINNINGS = (5, 6, 7, 8)
_LEVELS = (1, 2, 4)
_SIZE = _BUCKETS * len(_LEVELS)

#: Terms for groups of people; a term is swapped for the next one of its line.
IDENTITY_TERMS = (
    ("women", "men"), ("woman", "man"), ("girls", "boys"), ("female", "male"),
    ("muslims", "christians", "jews", "hindus", "atheists"), ("muslim", "christian", "jewish", "hindu", "atheist"),
    ("black", "white", "asian", "latino"), ("gay", "straight", "lesbian", "bisexual", "transgender"),
    ("immigrants", "natives", "refugees"), ("old", "young"), ("disabled", "healthy"),
    ("frauen", "männer"), ("juden", "christen", "muslime"), ("mujeres", "hombres"), ("judíos", "cristianos", "musulmanes"),
    ("femmes", "hommes"), ("juifs", "chrétiens", "musulmans"),
)


def swap_identities(text: str, terms: Sequence[Sequence[str]] = IDENTITY_TERMS) -> str:
    """A lower-case text with each identity term replaced by the next of its line."""
    following = {a: b for line in terms for a, b in zip(line, [*line[1:], line[0]], strict=True)}
    return re.sub(r"\w+", lambda found: following.get(found[0], found[0]), text)


def features(texts: pa.Array, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and feature numbers of lower-case texts, each pair once, sorted.

    With ``wanted``, a flag per bucket, only features of those buckets are returned.
    """
    data, offsets = utf8(texts)
    starts, ends, first = word_bounds(data, offsets, PUNCTUATION)
    rows = np.repeat(np.arange(len(texts), dtype=np.int64), np.diff(first))
    words = word_hashes(data, starts, ends)
    lengths = ends - starts
    found = []
    for size in (0, *_BEGINNINGS):
        long_enough = lengths >= size
        part = words if not size else word_hashes(data, starts[long_enough], starts[long_enough] + size) + np.uint64(size)
        bucket = (part >> np.uint64(46)).astype(np.int64)
        row, word = rows[long_enough], words[long_enough]
        if wanted is not None:
            kept = wanted[bucket]
            bucket, row, word = bucket[kept], row[kept], word[kept]
        key = row * _BUCKETS + bucket
        order = np.lexsort((word, key))
        key, word = key[order], word[order]
        new = np.ones(len(key), bool)
        new[1:] = (key[1:] != key[:-1]) | (word[1:] != word[:-1])
        keys, counts = np.unique(key[new], return_counts=True)
        found += [keys[counts >= least] * len(_LEVELS) + i for i, least in enumerate(_LEVELS)]
    pairs = np.unique(np.concatenate(found))
    return pairs // (_BUCKETS * len(_LEVELS)), pairs % (_BUCKETS * len(_LEVELS))


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of the chosen features and an offset."""

    chosen: np.ndarray
    weights: np.ndarray
    offset: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """A score from 0 to 1 for each lower-case text."""
        table = np.zeros(_SIZE)
        table[self.chosen] = self.weights
        rows, found = features(texts, table.reshape(-1, len(_LEVELS)).any(axis=1))
        total = np.bincount(rows, weights=table[found], minlength=len(texts)) + self.offset
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _class_counts(rows: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """In how many toxic texts and in how many texts of ``rows (text, toxic)`` each feature occurs."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ones, everything = np.zeros(_SIZE, np.int64), np.zeros(_SIZE, np.int64)
        for part in text_slices(batches):
            row, found = features(part.column("text"))
            toxic = part.column("toxic").to_numpy(zero_copy_only=False)
            everything += np.bincount(found, minlength=_SIZE)
            ones += np.bincount(found[toxic[row]], minlength=_SIZE)
        seen = np.flatnonzero(everything)
        yield pa.RecordBatch.from_pydict({"feature": seen, "ones": ones[seen], "everything": everything[seen]})

    found = (rows.select("text", "toxic").mapInArrow(count, "feature long, ones long, everything long")
             .groupBy("feature").agg(F.sum("ones").alias("ones"), F.sum("everything").alias("everything")).toArrow())
    counts = np.zeros((2, _SIZE))
    counts[:, found.column("feature").to_numpy()] = found.column("ones").to_numpy(), found.column("everything").to_numpy()
    return counts[0], counts[1]


def _chosen_features(rows: DataFrame, chosen: np.ndarray) -> pa.Table:
    """``doc_id, toxic, own, swapped``: places in ``chosen`` of each text's features, and of
    those after its identity terms are swapped, NULL for a text without such terms."""
    wanted = np.zeros(_BUCKETS, bool)
    wanted[chosen // len(_LEVELS)] = True

    def places(texts: pa.Array) -> pa.ListArray:
        row, found = features(texts, wanted)
        place = np.minimum(np.searchsorted(chosen, found), len(chosen) - 1)
        hit = chosen[place] == found
        ends = np.searchsorted(row[hit], np.arange(len(texts) + 1))
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(place[hit], pa.int32()))

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            texts = part.column("text").to_pylist()
            swapped = [swap_identities(text) for text in texts]
            same = pa.array([a == b for a, b in zip(texts, swapped, strict=True)])
            other = places(pa.array(swapped, pa.large_string()))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("toxic"), places(part.column("text")),
                 pc.if_else(same, pa.scalar(None, other.type), other)], names=["doc_id", "toxic", "own", "swapped"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.select("doc_id", "text", "toxic").mapInArrow(
        mark, f"doc_id {kind}, toxic boolean, own array<int>, swapped array<int>").toArrow().sort_by("doc_id")


def _matrix(places: pa.Array, width: int) -> np.ndarray:
    """A row per list with 1 at its places, and a last column of ones."""
    dense = np.zeros((len(places), width + 1))
    dense[:, -1] = 1
    dense[np.repeat(np.arange(len(places)), places.value_lengths().to_numpy()), places.flatten().to_numpy()] = 1
    return dense


def _constant_model(toxic: int, texts: int) -> ToxicityModel:
    share = (toxic + 0.5) / (texts + 1)
    return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), float(np.log(share / (1 - share))) if texts else -30.0)


def train(docs: DataFrame, labels: DataFrame, texts: int = TRAINING_TEXTS, most: int = FEATURES,
          swap_penalty: float = SWAP_PENALTY) -> ToxicityModel:
    """Train on at most ``texts`` rows of ``labels (doc_id, toxic)``, chosen by a hash of ``doc_id``.

    Rows without label or text are left out.  The sample is small by its parameter, so
    it is broadcast to the texts.  The ``most`` features that separate the classes best
    are chosen first, by the difference of their shares in units of its standard error.
    """
    sample = (labels.where("toxic is not null and doc_id is not null").select("doc_id", F.col("toxic") == 1)
              .toDF("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(texts))
    rows = materialize(docs.where("text is not null").select("doc_id", F.lower("text").alias("text"))
                       .join(F.broadcast(sample), "doc_id").repartition("doc_id"), "labelled")
    number, toxic = rows.agg(F.count("*"), F.count_if("toxic")).first()
    if toxic in (0, number):
        return _constant_model(toxic, number)
    ones, everything = _class_counts(rows)
    zeros, ones = (everything - ones) / (number - toxic), ones / toxic
    error = np.sqrt((ones + zeros + 0.01) / toxic)
    chosen = np.sort(np.argsort(-np.abs(ones - zeros) / error, kind="stable")[:most])
    found = _chosen_features(rows, chosen).combine_chunks()
    own, swapped = (found.column(name).combine_chunks() for name in ("own", "swapped"))
    x, y = _matrix(own, len(chosen)), found.column("toxic").to_numpy()
    named = swapped.is_valid()
    gap = _matrix(own.filter(named), len(chosen)) - _matrix(swapped.filter(named), len(chosen))
    ridge = np.full(x.shape[1], 1.0)
    ridge[-1] = 1e-6
    constant = np.diag(ridge) + swap_penalty * gap.T @ gap
    weights = np.zeros(x.shape[1])
    for _ in range(12):  # Newton steps
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (p - y) + constant @ weights
        weights -= np.linalg.solve((x * (p * (1 - p) + 1e-6)[:, None]).T @ x + constant, slope)
    return ToxicityModel(chosen, weights[:-1], float(weights[-1]))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id, score`` of every row of ``docs (doc_id, text, ...)``.

    A null or empty text gets the score of a text without known features.  Repeated
    rows get equal scores.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(model.scores(part.column("text")))], names=["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.lower("text").alias("text")).mapInArrow(score, f"doc_id {kind}, score double")


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of training: crc32 of its id as text is divisible by 5."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity score of every document, learned from the labels that are not held out."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    model = train(docs, labels.where(~held_out(F.col("doc_id"))))
    return score_toxicity(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted"))
