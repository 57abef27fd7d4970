"""Corpus operators against plain versions, on small rows made up for the tests."""

from __future__ import annotations

import os
import random
import re
import time
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tidemark.llm import (
    credentials,
    decontaminate,
    jaccard,
    language,
    mixing,
    nearest,
    sharding,
    token_store,
    toxicity,
    wordpiece,
)

WORDS = "der the la und and et house Haus maison cat Katze chat runs läuft court green grün vert".split()
ODD = ["", None, "  \n\t", "one", "a b c d", "Été à la plage ", "x" * 70_000, "tab\tline\nfeed\x0bvt", "a b c d"]


def sentence(rng, words=12):
    return " ".join(rng.choice(WORDS) + str(rng.randrange(50)) for _ in range(words))


def documents(spark, texts, **extra):
    rows = [(i, t, *(v[i] for v in extra.values())) for i, t in enumerate(texts)]
    columns = "".join(f", {name} string" for name in extra)
    # Columns that clash with names used inside the operators.
    return (spark.createDataFrame(rows, "doc_id long, text string" + columns)
            .withColumns({"score": F.lit("x"), "shard": F.lit(1), "size": F.lit("y"), "keys": F.lit(None).cast("int")}))


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_token_counts_match_greedy_matching(spark):
    pieces = ("▁a", "▁ab", "abc", "b", "bcd", "cde", "é", "▁x", "xx", "xxxx", "▁")
    rng = random.Random(1)
    texts = [*ODD, *(" ".join("".join(rng.choice("abcdeéx") for _ in range(rng.randrange(1, 9))) for _ in range(9))
                     for _ in range(40))]
    vocabulary = {p.encode() for p in pieces} | {bytes([b]) for b in range(256)}

    def greedy(word):
        data, count = ("▁" + word).encode(), 0
        while data:
            size = next(n for n in range(min(12, len(data)), 0, -1) if data[:n] in vocabulary)
            data, count = data[size:], count + 1
        return count

    found = {r.doc_id: (r.n_words, r.n_tokens) for r in wordpiece.count_tokens(documents(spark, texts), pieces).collect()}
    assert found == {i: (len(words_of(t)), sum(map(greedy, words_of(t)))) for i, t in enumerate(texts)}


def test_token_store_round_trip(spark, scratch):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(file)
    rng = random.Random(2)
    texts = [*ODD, "don't STOP! it's 42€ — naïve ﬁne", "é  nbsp em a<|endoftext|>b",
             *(sentence(rng) for _ in range(50))]
    rows = {r.doc_id: r for r in token_store.store_documents(documents(spark, texts), file).collect()}
    start = 0
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert (rows[i].start, rows[i].n_tokens, rows[i].ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_any_token_can_be_read_alone():
    ids = np.random.default_rng(3).choice([0, 7, 255, 256, 40_000, 70_000, 2**31], 3000).astype(np.uint32)
    packed = token_store.pack(ids)
    assert (token_store.unpack(packed) == ids).all()
    assert [token_store.token_at(packed, i) for i in range(len(ids))] == ids.tolist()


def test_near_duplicates_match_all_pairs(spark):
    rng = random.Random(4)
    texts = list(ODD)
    for _ in range(6):
        base = sentence(rng, 60).split()
        for _ in range(8):
            changed = [w if rng.random() > 0.02 else "new" + str(rng.randrange(99)) for w in base]
            texts.append(" ".join(changed[rng.randrange(8):]))
    sets = []
    for text in texts:
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in words_of(text)]
        sets.append({tuple(words[i:i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set()))
    component = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    component[i] = component[j] = min(component[i], component[j])
    docs = documents(spark, texts)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.near_duplicates(docs).collect()}
    assert found == {i: (len(s), component[i]) for i, s in enumerate(sets)}
    kept = [r.doc_id for r in jaccard.drop_near_duplicates(docs.union(docs)).collect()]
    assert sorted(kept) == sorted(set(component))


def test_members_of_a_large_key_meet_once_in_bounded_tiles(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "TILE_ROWS", 50)
    members = spark.range(600).select(F.col("id").alias("doc_id"), F.lit(9).alias("n_shingles"), F.lit(1).alias("key"))
    components = spark.createDataFrame([(i, i % 2) for i in range(120)], "node long, component long")
    tiles = {}
    for r in jaccard._dealt(members, components).collect():
        tiles.setdefault(r.tile, []).append(r)
    assert max(map(len, tiles.values())) < 3 * 50
    met = Counter()
    for rows in tiles.values():
        for i, a in enumerate(rows):
            met.update(tuple(sorted((a.doc_id, b.doc_id))) for b in rows[:i]
                       if a.component != b.component and (a.first != b.first or a.within and b.within))
    component = {i: i % 2 if i < 120 else i for i in range(600)}
    assert met == Counter((a, b) for b in range(600) for a in range(b) if component[a] != component[b])


def test_copies_that_only_link_with_their_original(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "TILE_ROWS", 8)
    rng = random.Random(10)
    original = [f"w{i}" for i in range(200)]
    texts = []
    for i in range(60):
        copy = list(original)
        for place in rng.sample(range(200), 4):
            copy[place] = f"new{i}"
        texts.append(" ".join(copy))
    texts.append(" ".join(original))
    docs = documents(spark, texts)
    assert {r.component_id for r in jaccard.near_duplicates(docs.where("doc_id < 60")).collect()} != {0}
    assert {r.component_id for r in jaccard.near_duplicates(docs).collect()} == {0}


def test_decontamination_finds_reordered_passages(spark):
    rng = random.Random(5)
    item = [f"item{i}" for i in range(20)]
    other = sentence(rng, 40)
    texts = [f"{other} {' '.join(item)}", f"{' '.join(item[10:])}, {other} {' '.join(item[:10]).upper()}!",
             f"{other} {' '.join(item[:6])}", other, *ODD]
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "one"), (None, "a b c d e f")],
                                      "item_id long, text string")
    leaks = {(r.doc_id, r.item_id): r.coverage for r in decontaminate.find_leaks(documents(spark, texts), benchmark).collect()}
    assert leaks == {(0, 7): 1.0, (1, 7): 1.0}
    kept = decontaminate.remove_leaks(documents(spark, texts), benchmark)
    assert {r.doc_id for r in kept.collect()} == set(range(2, len(texts)))


def test_decontamination_of_texts_without_word_spaces(spark):
    items = ["长江是亚洲最长的河流\uff0c全长约六千三百公里。", "富士山は日本で一番高いラーメンの山です", "กรุงเทพเป็นเมืองหลวงของประเทศไทย",
             "one “two” three—four… five’s"]
    texts = [f"前言{items[0].replace(chr(0xff0c), chr(10))}后记", f"さて、{items[1]}。", f"ก่อน{items[2]}หลัง", "One two, three four five's end",
             "这是一段完全不同的文字", "五"]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    leaks = {(r.doc_id, r.item_id): r.coverage for r in decontaminate.find_leaks(documents(spark, texts), benchmark).collect()}
    assert leaks == {(i, i): 1.0 for i in range(4)}


def test_nearest_vectors_match_brute_force(spark):
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=(300, 8)).astype(np.float32).tolist()
    vectors[20:120] = [vectors[0]] * 100
    vectors[7], vectors[8], vectors[9] = None, [float("nan")] * 8, [1.0, None] * 4
    frame = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>")
    usable = {i: np.floor(256 * np.array(v, np.float64)) for i, v in enumerate(vectors) if i not in (7, 8, 9)}
    expected = []
    for i in (i for i in usable if i % 10 == 0):
        best = sorted((-int(usable[i] @ x), j) for j, x in usable.items() if j != i)[:5]
        expected += [(i, rank, j, -score) for rank, (score, j) in enumerate(best, 1)]
    found = nearest.top_k(frame, F.col("vec_id") % 10 == 0).collect()
    assert sorted(map(tuple, found)) == sorted(expected)
    assert nearest.top_k(frame.limit(0), F.lit(True)).count() == 0


def test_nearest_vectors_in_a_deep_tree(spark):
    """Clusters of different size, outliers and a vector with very many copies."""
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(12, 6)) * 5
    vectors = centres[rng.integers(0, 12, 3000) ** 2 % 12] + rng.normal(size=(3000, 6)) * rng.choice([0.01, 0.3], (3000, 1))
    vectors[1000:2000], vectors[5] = vectors[0], 90.0
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    whole = np.floor(256 * vectors).astype(np.int64)
    expected = []
    for i in range(0, 3000, 20):
        scores = whole @ whole[i]
        best = [j for j in np.lexsort((np.arange(3000), -scores)) if j != i][:5]
        expected += [(i, rank, j, scores[j]) for rank, j in enumerate(best, 1)]
    found = nearest.top_k(frame, F.col("vec_id") % 20 == 0, block_rows=50, group_queries=10).collect()
    assert sorted(map(tuple, found)) == expected


def test_tree_splits_until_leaves_fit():
    rows = np.random.default_rng(9).normal(size=(4000, 6))
    radii = []
    for number in (4000, 40_000):
        tree = nearest.fit_tree(rows, number, 1000)
        leaves = tree.leaf_of(rows)
        assert np.bincount(leaves).max() * number / len(rows) <= 1000 and not tree.children[leaves].any()
        radii.append(np.linalg.norm(rows - tree.points[leaves], axis=1).mean())
    assert radii[1] < radii[0]
    parts = nearest.split_rows(np.concatenate([rows, np.zeros((500, 6))]), 90)
    assert max(map(len, parts)) <= 90 and sorted(np.concatenate(parts)) == list(range(4500))


def test_one_very_long_word_counts_as_fast_as_text():
    rng = random.Random(12)
    counter = wordpiece.PieceCounter(("▁a", "ab", "abc", "bcd", "cde", "é"))
    letters = "".join(rng.choices("abcdeé", k=2_000_000))
    times = []
    for text in (letters, " ".join(letters[i:i + 7] for i in range(0, len(letters), 7))):
        data, offsets = wordpiece.utf8(pa.array([text]))
        begin = time.perf_counter()
        counter.count(data, *wordpiece.word_bounds(data, offsets)[:2])
        times.append(time.perf_counter() - begin)
    assert times[0] < 10 * times[1] + 1
    words = [letters[i:i + 3000] for i in range(0, 300_000, 3000)]  # more and fewer words than finish one by one
    data, offsets = wordpiece.utf8(pa.array([" ".join(words)]))
    starts, ends, _ = wordpiece.word_bounds(data, offsets)
    assert counter.count(data, starts, ends).tolist() == [
        int(counter.count(data, starts[i:i + 1], ends[i:i + 1])[0]) for i in range(len(starts))]


def test_toxicity_ignores_swapped_identities(spark):
    rng = random.Random(7)
    texts, toxic = [], []
    for i in range(600):
        bad = i % 3 == 0
        group = "women" if rng.random() < (0.9 if bad else 0.2) else "men"  # invented bias
        texts.append(f"{sentence(rng, 6)} {group} {'awfulword' if bad and i % 2 else ''}")
        toxic.append(bad)
    gaps = []
    for penalty in (0.0, 10.0):
        labels = spark.createDataFrame([(i, int(x)) for i, x in enumerate(toxic)], "doc_id long, toxic int")
        model = toxicity.train(documents(spark, texts), labels, swap_penalty=penalty)
        women, men, bad = model.scores(pa.array(["green women", "green men", "green awfulword"]))
        gaps.append(abs(women - men))
        assert bad > 0.5
    assert gaps[1] < gaps[0] / 4


def test_toxicity_without_labels_or_text(spark):
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    docs = documents(spark, ODD)
    scored = toxicity.score_toxicity(docs, toxicity.train(docs, labels)).collect()
    assert len(scored) == len(ODD) and all(0 <= r.score <= 1 for r in scored)


def test_secrets_and_linked_parts(spark):
    # All credentials here are made up for the test.
    access, key = "AKIA" + "Z9" * 8, "k3" * 20
    texts = [f'é Password: "abcdef", token=ab {"0a" * 12} end', f"id {access}\nkey {key}\nhttps://host.example/x",
             f"key {key}", f"{access} " + "word " * 100 + key, *ODD]
    rows = {r.doc_id: [(x.kind, x.start, x.end) for x in r.found] for r in credentials.scan_secrets(documents(spark, texts)).collect()}
    assert rows[0] == [("assign", 2, 19), ("hex", 31, 55)]
    assert rows[1] == [("access", 3, 23), ("key", 28, 68), ("endpoint", 69, 91)]
    assert rows[2] == [] and rows[3] == [("access", 0, 20)]
    assert len(rows) == len(texts) and not any(rows[i] for i in range(4, len(texts)))


def test_long_keys_link_on_both_sides(spark):
    # All credentials here are made up for the test.
    key, login = "k3" * 1600, "client_id=someone"
    texts = [f"{key}{' ' * 20}{login}", f"{login}{' ' * 20}{key}", f"{key}{' ' * 200}{login}", f"{key}{' ' * 201}{login}",
             f"{login}{' ' * 200}{key}", f"{login}{' ' * 201}{key}"]
    found = {r.doc_id: [x.kind for x in r.found] for r in credentials.scan_secrets(documents(spark, texts)).collect()}
    assert found == {0: ["key", "login"], 1: ["login", "key"], 2: ["key", "login"], 3: [], 4: ["login", "key"], 5: []}


def test_addresses_link_with_their_own_secrets(spark):
    # All credentials here are made up for the test.
    texts = ["see https://host.example/x?token=abcdef123 now", f"https://host.example/{'long/' * 200}?token=abcdef123",
             "https://host.example/a/long/path/to/some/article/of/2024", "password=https://host.example/x"]
    found = {r.doc_id: [x.kind for x in r.found] for r in credentials.scan_secrets(documents(spark, texts)).collect()}
    assert found == {0: ["endpoint", "assign"], 1: ["endpoint", "assign"], 2: [], 3: []}


def test_languages_of_unseen_texts(spark):
    rng = random.Random(8)
    parts = {"en": ["the", "with", "house", "thing"], "de": ["der", "und", "schön", "straße"],
             "fr": ["les", "été", "eaux", "garçon"], "es": ["los", "año", "ción", "mujer"]}
    rows = [(" ".join(rng.choice(parts[lang]) for _ in range(rng.randrange(3, 30))), lang) for lang in parts for _ in range(60)]
    rows += [("123 !?", "en"), (None, "de"), ("the house", None)]
    docs = documents(spark, [t for t, _ in rows], lang=[x for _, x in rows])
    found = {r.doc_id: r for r in language.identify(docs, language.fit_held_out(docs)).collect()}
    right = [found[i].lang_pred == lang for i, (_, lang) in enumerate(rows[:240])]
    assert sum(right) >= 235
    assert [(found[i].lang_pred, found[i].score) for i in (240, 241)] == [("und", 0.0)] * 2
    assert found[242].lang_pred == "en"
    kept = language.keep_identified(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id: r.lang for r in kept.collect()} == {i: r.lang_pred for i, r in found.items() if r.lang_pred != "und"}


def test_mix_meets_targets(spark):
    rng = random.Random(9)
    texts, sources = list(ODD), ["a"] * len(ODD)
    for source, number in (("a", 300), ("b", 100), ("c", 10), (None, 200)):
        texts += [sentence(rng, rng.randrange(1, 40)) for _ in range(number)]
        sources += [source] * number
    docs = documents(spark, texts, source=sources)
    plan = {r.doc_id: r for r in mixing.plan_mix(docs).collect()}
    sizes, taken = Counter(), Counter()
    for i, source in enumerate(sources):
        assert plan[i].size == len(words_of(texts[i])) and plan[i].taken <= 3 * plan[i].size
        sizes[source] += plan[i].size
        taken[source] += plan[i].taken
    targets, weights, left = {}, {"a": 1, "b": 2, "c": 3, None: 1}, sum(sizes.values())
    while weights:
        level = left / sum(weights.values())
        full = [s for s, w in weights.items() if level * w > 3 * sizes[s]]
        for s in full or list(weights):
            targets[s] = 3 * sizes[s] if full else level * weights[s]
            left -= targets[s]
            del weights[s]
    for i, source in enumerate(sources):
        assert plan[i].target == pytest.approx(targets[source])
        assert abs(taken[source] - targets[source]) <= 40
    mixed = Counter(r.doc_id for r in mixing.mix_documents(docs).collect())
    assert mixed == {i: r.times for i, r in plan.items() if r.times}


def test_few_rows_of_low_quality_share_a_bin(spark):
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit("a").alias("source"), F.lit("12 34 !? 56").alias("text"))
    bins = mixing._with_key(docs).groupBy("__bin").count()
    assert bins.agg(F.max("count")).first()[0] <= 5


def test_shards_are_even_and_stable(spark, scratch):
    names = [f"s{i}" for i in range(7)]
    owners = Counter(sharding.fill_slots(names, 1009))
    assert max(owners.values()) - min(owners.values()) <= 1
    before, after = sharding.fill_slots(names, 1009), sharding.fill_slots(names[:-1], 1009)
    moved = sum(a != b for a, b in zip(before, after, strict=True) if a != 6)
    assert moved < 0.25 * 1009
    docs = documents(spark, [*ODD, *map(str, range(500))])
    sharding.write_shards(docs, f"{scratch}/shards", names)
    back = spark.read.parquet(f"{scratch}/shards")
    assert back.count() == docs.count() and {r.shard for r in back.select("shard").collect()} == set(names)


@pytest.mark.parametrize("operator", [
    lambda d: wordpiece.count_tokens(d, ("a",)), jaccard.near_duplicates, jaccard.drop_near_duplicates,
    credentials.scan_secrets, mixing.plan_mix, mixing.mix_documents, sharding.assign_shards, token_store.store_documents,
    lambda d: decontaminate.find_leaks(d, d.select(F.col("doc_id").alias("item_id"), "text")),
], ids=["count", "duplicates", "drop", "secrets", "plan", "mix", "shards", "tokens", "leaks"])
def test_empty_tables_give_empty_results(spark, operator):
    assert operator(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0
