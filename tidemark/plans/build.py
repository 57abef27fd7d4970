"""The panel build job: archives and instrument list to a stored snapshot.

Steps, all on Spark:

1. decompress every archive once and reduce the four feeds to hourly rows in
   one aggregate, with rejected archives as quarantine rows (materialized in
   the shared checkpoint folder, so the scan runs once and survives executor
   loss);
2. plan the dense panel for the requested symbols;
3. write the sorted snapshot, the per-symbol OHLC audit, the quarantine and the
   per-symbol input fingerprints beside it, then the manifest, which commits
   the snapshot;
4. build and publish the symbol dimension; a failure there is reported and does
   not fail the build.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidemark.functions.hashing import universe_hash
from tidemark.operators.quality import audit_ohlc
from tidemark.plans.panel import BUILD_VERSION, DEFAULT_START, PanelPlan, plan_panel
from tidemark.plans.symbols import build_symbol_dimension
from tidemark.schemas import PANEL_COLUMNS
from tidemark.session import UTC, materialize, utc_datetime
from tidemark.sources.archives import path_symbol, scan_archive_files
from tidemark.sources.feeds import candles as feed_candles
from tidemark.sources.feeds import feed_table, prepare_files, quarantine
from tidemark.sources.specs import flatten_contract_specs
from tidemark.sources import store

LOADER_VERSION = "1.0.0"
log = logging.getLogger(__name__)


def ingest_feeds(archives: DataFrame, feeds=None, keep: bool = True) -> DataFrame:
    """Archives to the feed table (hourly rows of every feed plus quarantine rows).

    With ``keep`` the table is checkpointed to the shared folder, so several
    actions can use it without decompressing the archives again.
    """
    table = feed_table(prepare_files(scan_archive_files(archives, feeds)))
    return materialize(table, "feeds") if keep else table


def input_fingerprints(archives: DataFrame, requested: DataFrame) -> DataFrame:
    """Per symbol, requested or only present in the store: count and
    order-independent hash of its archive rows (file id, path, landing time and
    length), the identity of its inputs, and whether it was requested.

    Reads archive metadata only; the file contents are never touched.  A symbol
    without archives gets zero files and a zero digest.
    """
    digest = F.xxhash64("file_id", "path", "modified_at", "length").cast("decimal(38,0)")
    per_symbol = (archives.select(path_symbol(F.col("path")).alias("symbol"), digest.alias("d"))
                  .groupBy("symbol").agg(F.count(F.lit(1)).alias("files"), F.sum("d").alias("digest")))
    wanted = requested.select("symbol", F.lit(True).alias("requested"))
    return per_symbol.join(wanted, "symbol", "full_outer").select(
        "symbol", F.coalesce("files", F.lit(0)).cast("bigint").alias("files"),
        F.coalesce("digest", F.lit(0).cast("decimal(38,0)")).alias("digest"),
        F.coalesce("requested", F.lit(False)).alias("requested"))


def latest_candles(feeds: DataFrame) -> DataFrame:
    """Each symbol's latest candle hour, on or off the grid, which later refreshes
    need to derive the default end date."""
    return feed_candles(feeds).groupBy("symbol").agg(F.max("timestamp").alias("latest_candle"))


def publish_dimension(snapshot: DataFrame, exchange_info: DataFrame | None, requested: DataFrame, root: str,
                      built: dt.datetime) -> tuple[str | None, str | None]:
    """Write the symbol dimension of a snapshot; return its path and the error, if any.

    A failure is reported and logged, not raised: the snapshot stays valid without it.
    """
    if exchange_info is None:
        return None, None
    try:
        dimension = build_symbol_dimension(snapshot, flatten_contract_specs(exchange_info), requested)
        return store.write_dimension(dimension, root, built), None
    except Exception as exc:  # the dimension must not fail the panel build
        error = f"{type(exc).__name__}: {exc}"
        log.warning("symbol dimension not written: %s", error)
        return None, error


def manifest_frame(requested: DataFrame, rows: int, size_bytes: int, start: dt.datetime,
                   end_date: dt.date, built: dt.datetime) -> DataFrame:
    """The one-row manifest of a build."""
    summary = requested.agg(F.count("symbol").alias("symbols"), universe_hash(F.col("symbol")).alias("universe_hash"))
    return summary.select(
        F.lit(BUILD_VERSION).alias("build_version"),
        F.lit(utc_datetime(built)).alias("snapshot_date_time"),
        F.lit(f"{start:%Y-%m-%d} → {end_date:%Y-%m-%d}").alias("data_range"),
        F.lit(f"{end_date:%Y-%m-%d}").alias("cutoff"),
        F.col("symbols").cast("bigint").alias("symbols"),
        "universe_hash",
        F.lit(int(rows)).cast("bigint").alias("rows"),
        F.lit(round(size_bytes / 1048576.0, 1)).cast("double").alias("size_mb"),
        F.array(*[F.lit(c) for c in PANEL_COLUMNS]).alias("fields"),
        F.lit(LOADER_VERSION).alias("loader_version"),
    )


@dataclass
class BuildResult:
    """What a build wrote and the plans it used; ``reused`` lists the symbols whose
    rows a refresh took from the previous snapshot."""

    root: str
    name: str
    plan: PanelPlan
    feeds: DataFrame
    manifest: DataFrame
    dimension_path: str | None
    dimension_error: str | None
    reused: DataFrame | None = None

    @property
    def snapshot_path(self) -> str:
        return f"{self.root.rstrip('/')}/panel/{self.name}"

    def snapshot(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.snapshot_path)


def build_panel(spark: SparkSession, archives: DataFrame, universe: DataFrame, root: str,
                exchange_info: DataFrame | None = None, start=DEFAULT_START, end_date=None,
                max_symbols: int | None = None, built: dt.datetime | None = None,
                feeds: DataFrame | None = None) -> BuildResult:
    """Run a full build into the store at ``root`` and return what it wrote."""
    built = utc_datetime(built or dt.datetime.now(UTC))
    table = feeds if feeds is not None else ingest_feeds(archives)
    plan = plan_panel(table, universe, start=start, end_date=end_date, max_symbols=max_symbols)
    name = store.snapshot_name(plan.start, plan.end_date, built)
    path = store.write_snapshot(plan.panel, root, name)
    snapshot = spark.read.parquet(path)
    store.write_side_table(audit_ohlc(snapshot), root, name, "audit")
    store.write_side_table(quarantine(table), root, name, "quarantine")
    store.write_side_table(input_fingerprints(archives, plan.requested).join(
        latest_candles(table), "symbol", "left"), root, name, "inputs")
    manifest = manifest_frame(plan.requested, snapshot.count(), store.snapshot_bytes(spark, path),
                              plan.start, plan.end_date, built)
    store.write_manifest(manifest, root, name)
    dimension_path, dimension_error = publish_dimension(snapshot, exchange_info, plan.requested, root, built)
    return BuildResult(root=root, name=name, plan=plan, feeds=table, manifest=manifest,
                       dimension_path=dimension_path, dimension_error=dimension_error)
