"""Word-piece token counts by a linear longest-match automaton.

A word is a run of characters other than 0x20 and 0x09-0x0D.  It is read as the
vocabulary's word-start mark followed by its UTF-8 bytes, and cut greedily: the
longest piece of the vocabulary first, then the longest from there on.  Bytes
that no piece covers count as one token each.

The automaton is a trie of the pieces.  Where a word leaves the trie, a failure
link leads to the state that remains once finished pieces are popped, and the
number of popped pieces is stored beside the link.  Links are resolved into a
full transition table, so each byte costs one table read and no piece is built.
All words of a slice of documents advance together; the few that are much longer than
the rest finish one by one.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tidemark.llm.textbytes import text_slices, utf8, word_bounds
from tidemark.sources.tables import read_table

WORD_START = "▁"
_POPPED_SHIFT = 20
_STATE_MASK = (1 << _POPPED_SHIFT) - 1
_FEW_WORDS = 64


def read_pieces(model_file: str) -> tuple[str, ...]:
    """The pieces of a sentencepiece vocabulary that stand for text."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    return tuple(model.id_to_piece(i) for i in range(model.get_piece_size())
                 if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)))


class PieceCounter:
    """Counts the pieces of whole words with a byte automaton."""

    def __init__(self, pieces: Iterable[str]):
        children: list[dict[int, int]] = [{}]
        is_piece = [False]
        single_bytes = [bytes([b]) for b in range(256)]
        for piece in [*single_bytes, *(p.encode() for p in pieces)]:
            state = 0
            for byte in piece:
                if byte not in children[state]:
                    children[state][byte] = len(children)
                    children.append({})
                    is_piece.append(False)
                state = children[state][byte]
            is_piece[state] = state != 0
        count = len(children)
        if count > _STATE_MASK:
            raise ValueError(f"{count} trie states; at most {_STATE_MASK} fit the table")
        table = np.zeros((count, 256), np.int32)
        link, popped, rest = np.zeros(count, np.int64), np.zeros(count, np.int64), np.zeros(count, np.int64)
        table[0] = [children[0][b] for b in range(256)]
        level = list(children[0].items())
        parents = [0] * len(level)
        while level:
            below, below_parents = [], []
            for (byte, state), parent in zip(level, parents, strict=True):
                if is_piece[state]:
                    popped[state] = 1
                else:
                    step = int(table[link[parent], byte])
                    link[state] = step & _STATE_MASK
                    popped[state] = popped[parent] + (step >> _POPPED_SHIFT)
                rest[state] = popped[state] + rest[link[state]]
                row = table[link[state]] + np.int32(popped[state] << _POPPED_SHIFT)
                for b, child in children[state].items():
                    row[b] = child
                    below.append((b, child))
                    below_parents.append(state)
                table[state] = row
            level, parents = below, below_parents
        self._table, self._rest = table.ravel(), rest
        self._start, self._start_count = 0, 0
        for byte in WORD_START.encode():
            step = int(self._table[self._start * 256 + byte])
            self._start = step & _STATE_MASK
            self._start_count += step >> _POPPED_SHIFT

    def _finish(self, state: int, count: int, letters: bytes) -> tuple[int, int]:
        """State and count of one word after the rest of its bytes."""
        table = memoryview(self._table)
        for letter in letters:
            step = table[state << 8 | letter]
            state = step & _STATE_MASK
            count += step >> _POPPED_SHIFT
        return state, count

    def count(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The number of pieces of each word ``data[start:end]``."""
        lengths = ends - starts
        order = np.argsort(-lengths, kind="stable")
        begins, shorter = starts[order], -lengths[order]
        states = np.full(len(order), self._start, np.int64)
        counts = np.full(len(order), self._start_count, np.int64)
        for place in range(int(lengths.max(initial=0))):
            active = int(np.searchsorted(shorter, -place, "left"))
            if active < _FEW_WORDS:
                for i in range(active):
                    letters = data[begins[i] + place:begins[i] - shorter[i]].tobytes()
                    states[i], counts[i] = self._finish(int(states[i]), int(counts[i]), letters)
                break
            step = self._table[states[:active] * 256 + data[begins[:active] + place]]
            states[:active] = step & _STATE_MASK
            counts[:active] += step >> _POPPED_SHIFT
        result = np.empty(len(order), np.int64)
        result[order] = counts + self._rest[states]
        return result


@lru_cache(maxsize=2)
def _counter(pieces: tuple[str, ...]) -> PieceCounter:
    return PieceCounter(pieces)


def count_tokens(docs: DataFrame, pieces: tuple[str, ...]) -> DataFrame:
    """``doc_id, n_words, n_tokens`` of every row of ``docs (doc_id, text, ...)``.

    Rows are independent: repeated rows and null ids are counted like any other.
    A null or empty text has 0 words and 0 tokens.  Other columns are ignored.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(pieces)
        for part in text_slices(batches):
            data, offsets = utf8(part.column("text"))
            starts, ends, first = word_bounds(data, offsets)
            until = np.concatenate([[0], np.cumsum(counter.count(data, starts, ends))])
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(np.diff(first)), pa.array(np.diff(until[first]))],
                names=["doc_id", "n_words", "n_tokens"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(count, f"doc_id {kind}, n_words long, n_tokens long")


def document_token_counts(spark: SparkSession, data_dir: str,
                          model_file: str | None = None) -> DataFrame:
    """Token counts of all documents with the 32,000-piece vocabulary of ``$TOKENIZER_DIR``."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_tokens(read_table(spark, data_dir, "documents"), read_pieces(model_file))
