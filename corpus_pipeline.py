"""Prepare a text corpus for training: identify, deduplicate, decontaminate, mix, encode.

Each stage reads what the one before it wrote, so a lost executor costs at most the
stage that runs.  Stages but the last return documents with their own columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.llm.decontaminate import remove_leaks
from tidemark.llm.jaccard import drop_near_duplicates
from tidemark.llm.language import keep_identified
from tidemark.llm.mixing import mix_documents
from tidemark.llm.token_store import store_documents
from tidemark.session import materialize
from tidemark.sources.tables import read_table


def identify_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Set each document's language; leave out those without one, such as texts without letters."""
    return keep_identified(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that contain items of the benchmark table."""
    return remove_leaks(docs, read_table(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take each document as often as its source's target weight asks for."""
    return mix_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write the token store, and list each document's place, size and checksum in it."""
    return store_documents(docs)


STAGES = [
    ("identify languages", identify_languages),
    ("deduplicate", deduplicate),
    ("decontaminate", decontaminate),
    ("mix sources", mix_sources),
    ("encode", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages over the documents of ``data_dir``; each result is written and read again."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
