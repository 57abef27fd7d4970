"""Incremental refresh of a stored panel.

A symbol's panel rows depend only on its own archives, the grid range and the
build version, so a refresh may reuse a symbol's previous rows exactly when:

* its archive rows are unchanged (count and order-independent hash of file id,
  path, landing time and length; contents are not read),
* the build version and grid start match the previous snapshot's manifest,
* the grid end matches, and
* its previous ``open`` column is not entirely NULL.

Everything else (changed, new, missing or empty symbols) is rebuilt from all of
its archives; only those archives are decompressed.  The default end date comes
from the candle files of changed symbols and the stored latest candles of the
others.  If it moves, every symbol is rebuilt, because ``is_active`` and the
forward columns look ahead.  Rejected archives are carried over or found again
by the same rule, for symbols outside the universe too.

The result goes to a new snapshot and manifest; the previous one is left as it
was, so a refresh stopped at any point and started again produces the same
snapshot.  The symbol dimension is published with it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidemark.operators.quality import audit_ohlc, empty_symbols
from tidemark.plans.build import (
    BuildResult, ingest_feeds, input_fingerprints, latest_candles, manifest_frame, publish_dimension,
)
from tidemark.plans.panel import BUILD_VERSION, DEFAULT_START, PanelPlan, latest_candle_date, plan_panel
from tidemark.schemas import PANEL_SCHEMA
from tidemark.session import UTC, materialize, utc_date, utc_datetime
from tidemark.sources import store
from tidemark.sources.archives import path_symbol
from tidemark.sources.feeds import quarantine
from tidemark.sources.universe import limit_universe


def _previous_parameters(spark: SparkSession, root: str, name: str):
    manifest = store.read_manifest(spark, root, name).first()
    start_text, _, _ = manifest["data_range"].partition(" → ")
    return manifest["build_version"], utc_date(start_text), utc_date(manifest["cutoff"])


def _unchanged_symbols(current: DataFrame, previous: DataFrame, panel: DataFrame) -> DataFrame:
    """Symbols whose archives are those of the previous snapshot and whose rows, if
    requested now, it already holds with at least one price."""
    before = previous.select("symbol", "files", "digest", "latest_candle", F.col("requested").alias("was_requested"))
    return (current.join(before, ["symbol", "files", "digest"])
            .where(~F.col("requested") | F.col("was_requested"))
            .join(empty_symbols(panel), "symbol", "left_anti")
            .select("symbol", "requested", "latest_candle"))


def _archives_of(archives: DataFrame, symbols: DataFrame) -> DataFrame:
    """Archives in the folders of ``symbols`` (a NULL symbol stands for paths without one)."""
    wanted = symbols.select(F.col("symbol").alias("_s"))
    return archives.join(wanted, path_symbol(F.col("path")).eqNullSafe(F.col("_s")), "left_semi")


def refresh_panel(spark: SparkSession, archives: DataFrame, universe: DataFrame, root: str,
                  exchange_info: DataFrame | None = None, start=DEFAULT_START, end_date=None,
                  max_symbols: int | None = None, built: dt.datetime | None = None) -> BuildResult:
    """Refresh the newest snapshot under ``root`` against the current archives.

    With ``exchange_info`` the symbol dimension is published again; a failure
    there is reported in the result and leaves the refreshed panel in place.
    """
    built = utc_datetime(built or dt.datetime.now(UTC))
    start_ts = utc_datetime(start)
    previous = store.latest_snapshot_name(spark, root)
    version, prev_start, prev_end = _previous_parameters(spark, root, previous)
    prev_panel = spark.read.schema(PANEL_SCHEMA).parquet(f"{root.rstrip('/')}/panel/{previous}")
    requested = limit_universe(universe.select("symbol"), max_symbols)

    current = materialize(input_fingerprints(archives, requested), "inputs")
    unchanged = materialize(_unchanged_symbols(
        current, store.read_side_table(spark, root, previous, "inputs"), prev_panel), "unchanged")
    changed = current.join(unchanged, "symbol", "left_anti")

    feeds = ingest_feeds(_archives_of(archives, changed))
    if end_date is None:
        kept = unchanged.where("requested").agg(F.max("latest_candle").alias("t")).first()["t"]
        days = [latest_candle_date(feeds, changed.where("requested").select("symbol")), utc_date(kept) if kept is not None else None]
        end_day = max((day for day in days if day is not None), default=start_ts.date())
    else:
        end_day = utc_date(end_date)
    if version != BUILD_VERSION or prev_start != start_ts.date() or prev_end != end_day:
        feeds = feeds.unionByName(ingest_feeds(_archives_of(archives, unchanged)))
        unchanged, changed = unchanged.limit(0), current

    rebuilt = plan_panel(feeds, changed.where("requested"), start=start_ts, end_date=end_day)
    reused = unchanged.where("requested").select("symbol")
    panel = prev_panel.join(reused, "symbol", "left_semi").unionByName(rebuilt.panel)

    name = store.snapshot_name(start_ts, end_day, built)
    path = store.write_snapshot(panel, root, name)
    snapshot = spark.read.parquet(path)
    store.write_side_table(audit_ohlc(snapshot), root, name, "audit")
    carried = store.read_side_table(spark, root, previous, "quarantine").join(unchanged, "symbol", "left_semi")
    store.write_side_table(quarantine(feeds).unionByName(carried), root, name, "quarantine")
    latest = latest_candles(feeds).unionByName(unchanged.select("symbol", "latest_candle"))
    store.write_side_table(current.join(latest, "symbol", "left"), root, name, "inputs")
    manifest = manifest_frame(requested, snapshot.count(), store.snapshot_bytes(spark, path),
                              start_ts, end_day, built)
    store.write_manifest(manifest, root, name)
    dimension_path, dimension_error = publish_dimension(snapshot, exchange_info, requested, root, built)
    plan = PanelPlan(panel=snapshot, requested=requested, kept=snapshot.select("symbol").distinct(), start=start_ts, end_date=end_day,
                     max_symbols=max_symbols)
    return BuildResult(root=root, name=name, plan=plan, feeds=feeds, manifest=manifest,
                       dimension_path=dimension_path, dimension_error=dimension_error, reused=reused)
