"""Readers for the raw input tables, by folder."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, functions as F


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """The archive store: ``file_id, path, modified_at, length, content``."""
    return read_table(spark, data_dir, "archives")


def read_exchange_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored contract-spec responses: ``fetch_id, fetched_at, http_status, body``."""
    return read_table(spark, data_dir, "exchange_info")


def read_universe_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of the instrument list: ``line_id, line``."""
    return read_table(spark, data_dir, "universe_lines")


def _plain_path(uri: str) -> str:
    """An absolute path or URI without scheme, host and doubled or trailing slashes."""
    path = re.sub(r"/+", "/", re.sub(r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "", uri)).rstrip("/")
    if not path.startswith("/"):
        raise ValueError(f"archive folder must be an absolute path or URI: {uri}")
    return path


def read_archive_folder(spark: SparkSession, root: str) -> DataFrame:
    """A mirrored folder of ZIP archives in the layout of :func:`read_archives`.

    Takes the non-empty files at ``<feed>/<symbol>/<name>.zip`` below ``root`` and no others.
    ``path`` is relative to ``root`` and ``file_id`` a hash of it, so neither the
    listing order nor file times matter.  Spark lists the tree, and reads a file's
    bytes only for plans that use ``content``.
    """
    prefix = _plain_path(root) + "/"
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True)
             .option("pathGlobFilter", "*.zip").load(root))
    plain = F.regexp_replace("path", r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "")
    relative = F.substring(plain, len(prefix) + 1, 1_000_000)
    return (files.select(relative.alias("path"), F.col("modificationTime").alias("modified_at"), "length", "content")
            .where(F.size(F.split("path", "/")) == 3)
            .select(F.xxhash64("path").alias("file_id"), "path", "modified_at", "length", "content"))
