"""Language identification in two steps: the family first, then the language.

Each text becomes a histogram of its hashed letter trigrams.  One linear classifier
per family separates the families.  Inside a family, one-versus-one linear support
vector machines compare each pair of languages and the language with most votes
wins.  All are trained here, on a bounded sample of labelled documents; whole texts
are used for training and prediction alike.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from tidemark.llm.textbytes import text_slices, utf8
from tidemark.sources.tables import read_table

UNDETERMINED = "und"
DIMENSIONS = 4096
TRAINING_DOCUMENTS = 6_000

#: Language families by ISO 639-1 code; a code that is missing here is its own family.
FAMILIES = {
    "en": "germanic", "de": "germanic", "nl": "germanic", "sv": "germanic", "da": "germanic", "no": "germanic",
    "es": "romance", "fr": "romance", "it": "romance", "pt": "romance", "ro": "romance", "ca": "romance",
    "ru": "slavic", "uk": "slavic", "pl": "slavic", "cs": "slavic", "bg": "slavic", "sr": "slavic",
}

_LETTER = np.array([chr(b).isalpha() and b < 128 or b >= 128 for b in range(256)])
_FOLDED = np.where(_LETTER, np.arange(256), 32).astype(np.uint32)
_FOLDED[65:91] += 32


def trigram_shares(texts: pa.Array) -> np.ndarray:
    """Square roots of the shares of each text's hashed byte trigrams, a row per text.

    Letters are folded to lower case in ASCII, all else counts as a gap, and trigrams
    of gaps alone are left out.
    """
    data, offsets = utf8(texts)
    folded = np.concatenate([[np.uint32(32)], _FOLDED[data], [np.uint32(32)]]).astype(np.uint32)
    grams = (folded[:-2] << 16) | (folded[1:-1] << 8) | folded[2:]
    hashed = (grams * np.uint32(2654435761)) >> np.uint32(32 - (DIMENSIONS - 1).bit_length())
    row = np.repeat(np.arange(len(texts)), np.diff(offsets))
    seen = folded[1:-1] != 32
    counts = np.bincount(row[seen] * DIMENSIONS + hashed[seen], minlength=len(texts) * DIMENSIONS)
    counts = counts.reshape(len(texts), DIMENSIONS).astype(np.float32)
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


def fit_svm(rows: np.ndarray, members: np.ndarray, positive: np.ndarray, passes: int = 30,
            penalty: float = 1e-4) -> np.ndarray:
    """Weights (the last one is the offset) of a linear support vector machine.

    It learns from ``rows[members]``, which are read in small parts, never copied
    whole.  Both classes carry equal weight.  Averaged stochastic subgradient steps minimise
    the hinge loss.
    """
    rng = np.random.default_rng(3)
    sign = np.where(positive, 1.0, -1.0).astype(np.float32)
    share = np.where(positive, 0.5 / max(positive.sum(), 1), 0.5 / max((~positive).sum(), 1)) * len(members)
    weights, average = np.zeros(rows.shape[1] + 1, np.float32), np.zeros(rows.shape[1] + 1, np.float64)
    steps = 0
    for _ in range(passes):
        for part in np.array_split(rng.permutation(len(members)), max(1, len(members) // 32)):
            steps += 1
            x, y = rows[members[part]].astype(np.float32), sign[part]
            short = (y * (x @ weights[:-1] + weights[-1]) < 1) * y * share[part]
            rate = 4.0 / (1 + steps * 0.01)
            weights[:-1] += rate * (short @ x / len(part) - penalty * weights[:-1])
            weights[-1] += rate * short.mean() * 0.1
            average += (weights - average) * (2.0 / (steps + 1))
    return average.astype(np.float32)


@dataclass(frozen=True)
class LanguageModel:
    """Family classifiers and pairwise language classifiers."""

    families: tuple[str, ...]
    family_weights: np.ndarray
    languages: Mapping[str, tuple[str, ...]]
    pair_weights: Mapping[tuple[str, str], np.ndarray]

    def predict(self, shares: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each row's language, and how sure it is, from 0 to 1.

        The certainty is a logistic function of the smallest margin on the way.  Without
        any language learned, all rows are undetermined.
        """
        if not self.families:
            return np.full(len(shares), UNDETERMINED, object), np.zeros(len(shares))
        margins = shares @ self.family_weights[:, :-1].T + self.family_weights[:, -1]
        chosen = margins.argmax(axis=1)
        in_order = np.sort(margins, axis=1)
        sure = in_order[:, -1] - in_order[:, -2] if len(self.families) > 1 else np.full(len(shares), 4.0)
        result = np.empty(len(shares), object)
        for i, family in enumerate(self.families):
            rows = np.flatnonzero(chosen == i)
            names = self.languages[family]
            votes = np.zeros((len(rows), len(names)))
            least = np.full((len(rows), len(names)), np.inf)
            for a, b in combinations(range(len(names)), 2):
                weights = self.pair_weights[names[a], names[b]]
                margin = shares[rows] @ weights[:-1] + weights[-1]
                votes[:, a] += margin >= 0
                votes[:, b] += margin < 0
                least[:, a] = np.minimum(least[:, a], margin)
                least[:, b] = np.minimum(least[:, b], -margin)
            best = votes.argmax(axis=1)
            result[rows] = np.array(names, object)[best]
            sure[rows] = np.minimum(sure[rows], least[np.arange(len(rows)), best])
        return result, 1 / (1 + np.exp(-2 * np.clip(sure, -20, 20).astype(np.float64)))


def fit_languages(labelled: DataFrame, documents: int = TRAINING_DOCUMENTS,
                  families: Mapping[str, str] = FAMILIES) -> LanguageModel:
    """Train on ``labelled (doc_id, text, lang, ...)``.

    At most ``documents`` rows are used, chosen by a hash of ``doc_id``, in equal
    numbers per language as far as there are any.  Rows without text or language are
    left out; without any other row the model knows no language.
    """
    usable = labelled.where(F.col("lang").isNotNull() & (F.length("text") > 0))
    sizes = {x["lang"]: x["count"] for x in usable.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel((), np.zeros((0, DIMENSIONS + 1), np.float32), {}, {})
    each = max(1, documents // len(sizes))
    share = F.create_map(*(F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, 1.2 * each / n))))
    draw = F.pmod(F.xxhash64("doc_id", F.lit(5)), F.lit(1 << 30)) / float(1 << 30)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            shares = trigram_shares(part.column("text")).astype(np.float16)
            yield pa.RecordBatch.from_arrays(
                [part.column("place"), part.column("lang"), pa.array([x.tobytes() for x in shares], pa.binary())],
                names=["place", "lang", "shares"])

    sample = (usable.where(draw < F.element_at(share, F.col("lang")))
              .select(F.xxhash64("doc_id", "text").alias("place"), "lang", "text")
              .mapInArrow(features, "place long, lang string, shares binary").limit(2 * documents).toArrow())
    langs = np.array(sample.column("lang").to_pylist(), object)
    width = 2 * DIMENSIONS
    shares = sample.column("shares").cast(pa.binary(width)).combine_chunks()
    rows = np.frombuffer(shares.buffers()[1], np.float16, len(langs) * DIMENSIONS, shares.offset * width)
    rows = rows.reshape(len(langs), DIMENSIONS)
    in_order = np.argsort(sample.column("place").to_numpy(), kind="stable")  # however the rows arrived
    names = sorted(set(langs))
    family = {x: families.get(x, x) for x in names}
    groups = {f: tuple(x for x in names if family[x] == f) for f in sorted(set(family.values()))}
    of = np.array([family[x] for x in langs], object)

    def pair(a: str, b: str) -> np.ndarray:
        members = in_order[(langs[in_order] == a) | (langs[in_order] == b)]
        return fit_svm(rows, members, langs[members] == a)

    return LanguageModel(
        tuple(groups), np.stack([fit_svm(rows, in_order, of[in_order] == f) for f in groups]), groups,
        {(a, b): pair(a, b) for group in groups.values() for a, b in combinations(group, 2)})


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs (text, ...)`` with the columns ``lang_pred`` and ``score``, replacing any of those names.

    A text that is null or has no letter gets ``und`` with score 0.  Repeated rows get
    equal results.
    """
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            langs, scores = model.predict(trigram_shares(part.column("text")))
            known = np.array(part.column("__letters").to_pylist(), bool)
            found = [pa.array(np.where(known, langs, UNDETERMINED), pa.string()), pa.array(np.where(known, scores, 0.0))]
            yield pa.RecordBatch.from_arrays([*part.columns[:-1], *found], names=[*part.schema.names[:-1], "lang_pred", "score"])

    rows = docs.drop("lang_pred", "score")
    schema = StructType([*rows.schema, StructField("lang_pred", StringType()), StructField("score", DoubleType())])
    return rows.withColumn("__letters", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))).mapInArrow(predict, schema)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of training: crc32 of its id as text leaves 1 modulo 3."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def fit_held_out(docs: DataFrame) -> LanguageModel:
    """Train on the labelled documents that are not held out."""
    return fit_languages(docs.where(~held_out(F.col("doc_id"))))


def keep_identified(docs: DataFrame) -> DataFrame:
    """``docs (doc_id, text, lang, ...)`` with the predicted language as ``lang``.

    Rows whose text has no letter are left out.  Without any labelled text to learn from,
    the others keep their language.
    """
    model = fit_held_out(docs)
    if not model.families:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return (identify(docs, model).where(F.col("lang_pred") != UNDETERMINED)
            .withColumn("lang", F.col("lang_pred")).select(*docs.columns))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document."""
    docs = read_table(spark, data_dir, "documents")
    return identify(docs.select("doc_id", "text"), fit_held_out(docs)).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
