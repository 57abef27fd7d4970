"""Whole queries on empty tables and on odd rows made up for the tests."""

from __future__ import annotations

import pytest

from tidemark.llm import (
    centroids, credentials, decontaminate, jaccard, language, mixing, nearest, phrases, repeats, sharding, token_store,
    toxicity, wordpiece,
)

QUERIES = [
    wordpiece.document_token_counts, token_store.document_token_store, jaccard.document_near_duplicates,
    decontaminate.document_benchmark_leaks, nearest.embedding_neighbours, toxicity.document_toxicity,
    credentials.document_secrets, language.document_languages, mixing.document_mix, sharding.document_shards,
    repeats.document_repeats, centroids.embedding_clusters, phrases.document_phrases]
TEXTS = [None, "", "  \n", "12 34", "one", "Ünïcode 日本", "a b c d e f g h", "a b c d e f g h", "x" * 50_000]
SCHEMAS = {"documents": "doc_id long, text string, lang string, source string, n_chars long",
           "labels": "doc_id long, quality int, toxic int", "benchmark": "item_id long, text string",
           "embeddings": "vec_id long, embedding array<float>"}


@pytest.fixture(scope="module", params=["empty", "without labels", "odd"])
def tables(request, spark, tmp_path_factory):
    rows = {name: [] for name in SCHEMAS}
    if request.param != "empty":
        labelled = request.param == "odd"
        rows["documents"] = [(i, t, ("en" if i % 2 else "fr") if labelled else None, None if i % 3 else "s", None)
                             for i, t in enumerate(TEXTS)]
        rows["labels"] = [(i, None, i % 2 if i % 4 else None) for i in range(9)] if labelled else []
        rows["benchmark"] = [(1, "a b c d e f g h"), (2, None), (None, "x"), (3, "")]
        rows["embeddings"] = [(0, [1.0] * 64), (50, [2.0] * 64), (7, None), (8, []), (9, [None]), (10, [float("nan")])]
    path = str(tmp_path_factory.mktemp("tables"))
    for name, schema in SCHEMAS.items():
        spark.createDataFrame(rows[name], schema).write.parquet(f"{path}/{name}.parquet")
    return path, len(rows["documents"])


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_every_query_gives_a_result(spark, tables, query):
    path, documents = tables
    found = query(spark, path).collect()
    if "doc_id" in (found[0] if found else {"doc_id": 0}) and query is not decontaminate.document_benchmark_leaks \
            and not query.__name__.startswith("embedding") and query is not phrases.document_phrases:
        assert len(found) == documents
    if not documents:
        assert found == []
