"""Collocations and their counting filters against plain counting, on rows made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm import phrases, quotient


def plain_phrases(rows, minimum, covered, top):
    counts, sizes = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            for n in range(1, 5):
                counts[lang].update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    out = {}
    for lang, found in counts.items():
        frequent = {p: a for p, a in found.items() if a >= minimum}
        longer = Counter()
        for p, a in frequent.items():
            for n in range(2, len(p)):
                for i in range(len(p) - n + 1):
                    longer[p[i:i + n]] = max(longer[p[i:i + n]], a)
        rows = []
        for p, a in frequent.items():
            if len(p) == 1 or 100 * longer[p] >= covered * a:
                continue
            score, _, l, r = min((2000000 * a // (found[p[:k]] + found[p[k:]]), k, found[p[:k]], found[p[k:]])
                                 for k in range(1, len(p)))
            rows.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(rows)[:top], 1):
            out[lang, rank] = (phrase.decode(), -a, l, r, sizes[lang], -score)
    return out


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    words = ["The", "the", "cat", "sat", "été", "É", "on", "日本", "mat", "a b", "x" * 300]
    weights = [9, 9, 7, 5, 3, 1, 5, 2, 3, 1, 1]
    texts = ["".join(w + rng.choice([" ", " ", "  ", "\t", " ", ". ", ",", "\r\n", "\x0b", "?!"])
                     for w in rng.choices(words, weights, k=rng.randrange(1, 90))) for _ in range(120)]
    odd = ["", None, " \t ", ".,;", "the", "the cat sat on the mat " * 400, "aa aa aa aa aa " * 9]
    return [(rng.choice(["en", "fr", None]), text) for text in [*texts, *texts[:9], *odd]]


@pytest.mark.parametrize("minimum, counted", [(3, 1 << 22), (20, 500)])
def test_phrases_match_plain_counting(spark, rows, monkeypatch, minimum, counted):
    monkeypatch.setattr(phrases, "COUNTED_RUNS", counted)
    monkeypatch.setattr(phrases, "SHARD_RUNS", 1000)
    docs = (spark.createDataFrame(rows, "lang string, text string").repartition(3)
            .withColumns({"word": F.lit(1), "a": F.lit("x"), "slice": F.lit(None).cast("int")}))
    found = phrases.mine_phrases(docs, minimum=minimum, top=40).collect()
    assert {(r.lang, r["rank"]): (r.phrase, r.a, r.l, r.r, r.n, r.score) for r in found} == \
        plain_phrases(rows, minimum, 80, 40)
    assert len(found) > 40


def test_no_phrases_in_an_empty_table_or_rare_words(spark):
    empty = spark.createDataFrame([], "doc_id long, lang string, text string")
    assert phrases.mine_phrases(empty).collect() == []
    rare = spark.createDataFrame([("en", "a b c"), (None, None)], "lang string, text string")
    assert phrases.mine_phrases(rare).collect() == []


def test_long_text_is_cut_only_at_line_ends():
    text = b"\n".join([b"a b c"] * 50 + [b"long " * 30] + [b"d e"] * 9)
    parts = list(phrases.stretches(text, 40))
    assert b"".join(parts) == text
    assert all(part.endswith(b"\n") for part in parts[:-1])
    assert max(map(len, parts)) < 200


@pytest.mark.parametrize("columns, shard_bits", [(1, 1), (2, 5), (2, 13)])
def test_filters_give_back_all_keys_and_counts(columns, shard_bits):
    rng = np.random.default_rng(3)
    plain = [rng.integers(0, 2**64, 4000, dtype=np.uint64) >> np.uint64(rng.integers(0, 50)) for _ in range(columns)]
    plain = [np.concatenate([x, x[:500]]) for x in plain]
    key, counts = quotient.merge(quotient.permute(plain), np.ones(4500, np.int64))
    back = []
    for shard in np.unique(key[0] >> np.uint64(64 - shard_bits)):
        chosen = key[0] >> np.uint64(64 - shard_bits) == shard
        row = quotient.pack([x[chosen] for x in key], counts[chosen], int(shard), shard_bits)
        found, amounts = quotient.unpack(row, columns, int(shard), shard_bits)
        back += zip(*(x.tolist() for x in quotient.restore(found)), amounts.tolist(), strict=True)
    assert dict((x[:-1], x[-1]) for x in back) == Counter(zip(*(x.tolist() for x in plain), strict=True))
    assert len(back) == len(counts)


@pytest.mark.parametrize("size, bits", [(2, 9), (3, 21), (3, 22), (4, 17), (4, 32)])
def test_packed_runs_give_back_word_numbers(size, bits):
    runs = np.random.default_rng(4).integers(0, 2**bits, 200, dtype=np.uint64)
    rows = phrases.unpack_runs(phrases.pack_runs(runs, size, bits), size, bits)
    assert (rows == np.stack([runs[i:i + 201 - size] for i in range(size)], axis=1)).all()
