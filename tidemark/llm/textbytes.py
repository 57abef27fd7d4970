"""Vectorised word and shingle hashing over Arrow text columns.

Texts reach Python as Arrow columns, whose UTF-8 bytes NumPy can read in place.
Words, their 64-bit hashes and the hashes of word runs are computed for many
documents at once, without a Python string per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 4 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_POSITION = np.random.default_rng(11).integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

#: Bytes 0x20 and 0x09-0x0D separate words.
SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
#: Everything but ASCII letters, digits and non-ASCII bytes separates words.
PUNCTUATION = np.array([not (chr(b).isalnum() or b >= 128) for b in range(256)])

_exact = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_codes = _exact.copy()
_codes[65:91] = _codes[97:123]  # A-Z count as a-z


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that all of their bits depend on all input bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text",
                limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that a slice holds about ``limit`` bytes of text, or one row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = utf8(batch.column(column))[1][1:]
        first = 0
        while first < batch.num_rows:
            before = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, before + limit, "right")))
            yield batch.slice(first, last - first)
            first = last


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes end to end, and where each row starts (one more than rows).

    A null counts as an empty text.
    """
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, places, content = column.buffers()
    offsets = np.frombuffer(places, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(content, np.uint8) if content is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def word_bounds(data: np.ndarray, offsets: np.ndarray,
                separators: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and each row's first word (one more than rows)."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~separators[data]
    begins = inside[1:-1] & ~inside[:-2]
    finishes = inside[1:-1] & ~inside[2:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    begins[edges] = inside[1:-1][edges]
    finishes[edges - 1] = inside[1:-1][edges - 1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(finishes) + 1, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, cased: bool = False) -> np.ndarray:
    """A 64-bit hash of each word, with A-Z read as a-z unless ``cased``."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = ends - starts
    powers = np.cumprod(np.full(int(lengths.max()), _BASE, np.uint64))
    ahead = np.concatenate([[0], np.cumsum(lengths)[:-1]])
    within = np.arange(int(lengths.sum())) - np.repeat(ahead, lengths)
    letters = data[within + np.repeat(starts, lengths)]
    return mix(np.add.reduceat((_exact if cased else _codes)[letters] * powers[within], ahead))


def run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` consecutive words, whatever row they are in."""
    if len(words) < size:
        return np.zeros(0, np.uint64)
    count = len(words) - size + 1
    total = words[:count] * _POSITION[0]
    for i in range(1, size):
        total = total + words[i:i + count] * _POSITION[i]
    return mix(total)


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Each row's distinct word runs of ``size`` words as sorted 64-bit hashes.

    A row with fewer words has its whole word sequence as one run; a row without
    words or text has none.
    """
    data, offsets = utf8(texts)
    starts, ends, first = word_bounds(data, offsets)
    words = word_hashes(data, starts, ends)
    runs = run_hashes(words, size)
    for a, b in zip(first[:-1], first[1:], strict=True):
        if b - a >= size:
            found = np.sort(runs[a:b - size + 1])
            yield found[np.concatenate([[True], found[1:] != found[:-1]])]
        elif b > a:
            short = (words[a:b] * _POSITION[:b - a]).sum(dtype=np.uint64)
            yield mix(np.array([short + np.uint64(b - a)], np.uint64))
        else:
            yield np.zeros(0, np.uint64)
