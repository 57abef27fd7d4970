"""Exact deduplication against plain grouping, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm import repeats


def plain_groups(rows):
    groups = {}
    digests = [hashlib.sha256(re.sub("[A-Z]", lambda m: m[0].lower(), text or "").encode()).hexdigest() for _, text in rows]
    for (doc_id, _), digest in zip(rows, digests, strict=True):
        groups.setdefault(digest, []).append(doc_id)
    out = []
    for (doc_id, _), digest in zip(rows, digests, strict=True):
        ids = groups[digest]
        keep = max((x for x in ids if x is not None), default=None)
        out.append((doc_id, keep, len(ids), doc_id == keep, digest))
    return sorted(out, key=str)


@pytest.mark.parametrize("split", ["doc_id > 150", "doc_id % 2 = 0", "false", "true"])
def test_repeats_match_plain_grouping(spark, monkeypatch, split):
    monkeypatch.setattr(repeats, "BUCKET_DIGESTS", 30)
    monkeypatch.setattr(repeats, "LARGE_GROUPS", 8)
    rng = random.Random(6)
    texts = ["", None, "É", "é", "A", "a", "Ab\x00", "x" * 200_000, "İ", *(f"Text {i}" for i in range(70))]
    rows = [(i, rng.choice(texts) if i % 3 else "The Same") for i in range(300)]
    rows += [rows[4], (None, "only without id"), (None, "a"), (-5, "minus")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns(
        {"digest": F.lit("x"), "copies": F.lit(None).cast("int"), "keep_id": F.lit(1)})
    assert sorted(map(tuple, repeats.mark_repeats(docs, F.expr(split)).collect()), key=str) == plain_groups(rows)


def test_no_repeats_in_an_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert repeats.mark_repeats(empty, F.col("doc_id") > 1).collect() == []


def test_every_known_digest_has_a_slot_of_its_own():
    digests = np.random.default_rng(8).integers(0, 2**64, (20_000, 4), dtype=np.uint64)
    digests[:5000, :3] = digests[0, :3]  # digests may differ in a single part
    bitmaps, slots = repeats.build_slots(digests)
    assert sorted(slots) == list(range(20_000))
    assert (repeats.find_slots(bitmaps, digests) == slots).all()
    assert sum(map(len, bitmaps)) < 6 * len(digests)
