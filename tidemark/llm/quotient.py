"""Counting quotient filters: sorted, lossless tables of counted integer keys.

A key of one or two 64-bit columns is permuted invertibly, which spreads keys evenly.
The leading bytes of the permuted key are its quotient and all other bytes its
remainder.  A filter holds the remainders in key order, their counts, and a bit
sequence that gives each quotient a one per key and a closing zero.  Quotients are
never stored, and nothing is lost: keys come back by undoing the permutation.

Filters over one range of quotients are merged by sorting their keys together.
"""

from __future__ import annotations

import numpy as np

from tidemark.llm.textbytes import mix

_INVERSES = [np.uint64(pow(factor, -1, 2**64)) for factor in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)]

Columns = list[np.ndarray]


def _unmix(x: np.ndarray) -> np.ndarray:
    """Undo :func:`mix`."""
    x = (x ^ (x >> np.uint64(31)) ^ (x >> np.uint64(62))) * _INVERSES[1]
    x = (x ^ (x >> np.uint64(27)) ^ (x >> np.uint64(54))) * _INVERSES[0]
    return x ^ (x >> np.uint64(30)) ^ (x >> np.uint64(60))


def permute(key: Columns) -> Columns:
    """Spread keys of one or two columns; the first column then depends on all bits."""
    if len(key) == 1:
        return [mix(key[0])]
    second = key[1] ^ mix(key[0])
    return [key[0] ^ mix(second), second]


def restore(key: Columns) -> Columns:
    """Undo :func:`permute`."""
    if len(key) == 1:
        return [_unmix(key[0])]
    first = key[0] ^ mix(key[1])
    return [first, key[1] ^ mix(first)]


def merge(key: Columns, counts: np.ndarray) -> tuple[Columns, np.ndarray]:
    """Keys in order, each once, with the sum of its counts."""
    if not len(counts):
        return key, counts
    order = np.argsort(key[0], kind="stable") if len(key) == 1 else np.lexsort(key[::-1])
    key = [column[order] for column in key]
    fresh = np.zeros(len(counts), bool)
    fresh[0] = True
    for column in key:
        fresh[1:] |= column[1:] != column[:-1]
    starts = np.flatnonzero(fresh)
    return [column[starts] for column in key], np.add.reduceat(counts[order], starts)


def quotient_bytes(shard_bits: int) -> int:
    """Bytes of a quotient: two, or more where shards would get fewer than 16 quotients each."""
    return max(2, -(-(shard_bits + 4) // 8))


def pack(key: Columns, counts: np.ndarray, shard: int, shard_bits: int) -> dict[str, bytes]:
    """The filter of ordered, permuted keys whose leading ``shard_bits`` bits are ``shard``."""
    width = quotient_bytes(shard_bits)
    quotients = (key[0] >> np.uint64(64 - 8 * width)).astype(np.int64) - (shard << (8 * width - shard_bits))
    bits = np.zeros(len(counts) + (1 << (8 * width - shard_bits)), bool)
    bits[np.arange(len(counts)) + quotients] = True
    whole = np.empty((len(counts), len(key)), ">u8")
    for i, column in enumerate(key):
        whole[:, i] = column
    rest = whole.view(np.uint8)[:, width:]
    return {"runs": np.packbits(bits).tobytes(), "remainders": rest.tobytes(),
            "counts": counts.astype("<i8").tobytes()}


def unpack(row: dict[str, bytes], columns: int, shard: int, shard_bits: int) -> tuple[Columns, np.ndarray]:
    """Permuted keys and counts of a filter."""
    width = quotient_bytes(shard_bits)
    counts = np.frombuffer(row["counts"], "<i8")
    ones = np.flatnonzero(np.unpackbits(np.frombuffer(row["runs"], np.uint8)))
    quotients = ones - np.arange(len(ones)) + (shard << (8 * width - shard_bits))
    whole = np.empty((len(counts), 8 * columns), np.uint8)
    whole[:, :width] = quotients.astype(">u8").view(np.uint8).reshape(-1, 8)[:, 8 - width:]
    whole[:, width:] = np.frombuffer(row["remainders"], np.uint8).reshape(len(counts), -1)
    return [column.astype(np.uint64) for column in whole.view(">u8").T], counts
