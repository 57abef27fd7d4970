"""The hourly panel build.

Inputs are the feed table (all four feeds reduced to one row per symbol and
hour, see :mod:`tidemark.sources.feeds`) and the requested universe.  The
symbols kept are the requested ones (after an optional alphabetical cap) that
have at least one candle.  Each gets every hour of ``[start, end_date 23:00)``;
the grid end deliberately excludes the final 23:00 bar.

Columns: the candle (NULL in gaps, never filled) and its quality flag; funding
rate, mark price and open interest carried forward from the latest known value
without limit; ``is_active`` between the first and last bar with positive
volume; dollar volume; next hour's funding rate; trailing and forward simple
returns.  ``is_active``, ``fwd_ret_1h`` and ``next_funding_rate`` look ahead and
must not be used as same-hour signals without a lag.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, functions as F

from tidemark.operators.grid import HOUR, merge_on_grid
from tidemark.operators.quality import ohlc_quality
from tidemark.operators.timeseries import (
    forward_fill, forward_return, next_value, trailing_return, with_activity,
)
from tidemark.schemas import PANEL_SCHEMA
from tidemark.session import UTC, utc_date, utc_datetime
from tidemark.sources.feeds import candles as candle_rows
from tidemark.sources.feeds import hourly_feeds
from tidemark.sources.universe import limit_universe

DEFAULT_START = dt.datetime(2022, 1, 1, tzinfo=UTC)
BUILD_VERSION = "1.10"
#: Panel rows that a task sorts in memory, on average.
TASK_ROWS = 100_000

PANEL_VALUES = ["open", "high", "low", "close", "volume", "quote_volume", "has_candle",
                "funding_rate", "mark_price", "open_interest"]


def grid_end(end_date: dt.date) -> dt.datetime:
    """Exclusive end of the grid: 23:00 UTC of ``end_date``."""
    return dt.datetime(end_date.year, end_date.month, end_date.day, 23, tzinfo=UTC)


@dataclass
class PanelPlan:
    """A planned panel build: the lazy panel plus the parameters it used."""

    panel: DataFrame
    requested: DataFrame
    kept: DataFrame
    start: dt.datetime
    end_date: dt.date
    max_symbols: int | None

    @property
    def grid_end(self) -> dt.datetime:
        """Exclusive end of the grid."""
        return grid_end(self.end_date)

    @property
    def bounds(self) -> tuple[dt.datetime | None, dt.datetime | None]:
        """The panel's first and last hour, None for an empty panel.

        The panel is dense, so its symbols and parameters tell; it is not run.
        """
        last = self.grid_end - HOUR
        return (self.start, last) if self.start <= last and self.kept.take(1) else (None, None)


def latest_candle_date(feeds: DataFrame, requested: DataFrame | None = None) -> dt.date | None:
    """Date of the latest candle in the feed table, among ``requested`` symbols
    when given (one scalar aggregate)."""
    rows = candle_rows(feeds)
    if requested is not None:
        rows = rows.join(requested, "symbol", "left_semi")
    latest = rows.agg(F.max("timestamp").alias("t")).first()["t"]
    return None if latest is None else utc_date(latest)


def kept_symbols(requested: DataFrame, feeds: DataFrame) -> DataFrame:
    """Requested symbols with at least one candle row, at any time."""
    with_candles = hourly_feeds(feeds).where(F.col("has_candle")).select("symbol").distinct()
    return requested.join(with_candles, "symbol", "left_semi")


def panel_tasks(feeds: DataFrame, requested: DataFrame, start: dt.datetime, end: dt.datetime) -> int:
    """How many tasks build the panel: one per ``TASK_ROWS`` of its grid, and at least one per core.

    Most grid rows are made from one short marker per symbol, so the size of the
    shuffled feed rows, by which adaptive execution would merge tasks, says little.
    """
    symbols = kept_symbols(requested, feeds).count()
    by_size = -(-symbols * max(0, (end - start) // HOUR) // TASK_ROWS)
    return max(by_size, feeds.sparkSession.sparkContext.defaultParallelism)


def hourly_values(feeds: DataFrame) -> DataFrame:
    """``symbol, timestamp`` and the values that the panel takes from each hour."""
    return hourly_feeds(feeds).select("symbol", "timestamp", "candle.*", "has_candle",
                                      "funding_rate", "mark_price", "open_interest")


def plan_panel(feeds: DataFrame, universe: DataFrame, start=DEFAULT_START, end_date=None,
               max_symbols: int | None = None, fill_funding: bool = True,
               partitions: int | None = None, keep_paid_funding: bool = False,
               keep_quote_volume: bool = False) -> PanelPlan:
    """Plan the dense hourly panel.

    ``feeds`` is the feed table and ``universe`` the requested symbols.
    ``end_date`` defaults to the date of the latest candle of the requested
    symbols, and ``partitions`` to :func:`panel_tasks`; each costs one aggregate over
    ``feeds``, so materialize ``feeds`` first when it is expensive.
    With ``fill_funding=False`` the funding rate is left sparse: a value only
    in the hour of a payment.  ``keep_paid_funding`` adds that sparse rate as
    an extra ``paid_funding_rate`` column next to the filled one, and
    ``keep_quote_volume`` the candle's traded quote volume as ``quote_volume``
    (NULL in gaps), for a VWAP from real traded notional.
    """
    start_ts = utc_datetime(start)
    requested = limit_universe(universe.select("symbol"), max_symbols)
    if end_date is None:
        end_date = latest_candle_date(feeds, requested) or start_ts.date()
    end_day = utc_date(end_date)
    kept = kept_symbols(requested, feeds)
    plan = PanelPlan(panel=None, requested=requested, kept=kept, start=start_ts, end_date=end_day,
                     max_symbols=max_symbols)
    partitions = partitions or panel_tasks(feeds, requested, start_ts, plan.grid_end)
    merged = merge_on_grid(kept, hourly_values(feeds), start_ts, plan.grid_end, PANEL_VALUES, partitions)
    plan.panel = finish_panel(merged, fill_funding=fill_funding, keep_paid_funding=keep_paid_funding,
                              keep_quote_volume=keep_quote_volume)
    return plan


def finish_panel(merged: DataFrame, fill_funding: bool = True, keep_paid_funding: bool = False,
                 keep_quote_volume: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """Derive the published columns from grid-aligned feed values.

    Columns of ``merged`` named in ``keep`` follow them unchanged.
    """
    funding = forward_fill("funding_rate") if fill_funding else F.col("funding_rate")
    filled = merged.select(
        "symbol", "timestamp", "open", "high", "low", "close", "volume", "quote_volume", "has_candle",
        F.col("funding_rate").alias("paid_funding_rate"),
        funding.alias("funding_rate"),
        forward_fill("mark_price").alias("mark_price"),
        forward_fill("open_interest").alias("open_interest"),
        *keep,
    )
    derived = with_activity(filled).select(
        "*",
        F.when(F.col("has_candle"), ohlc_quality()).alias("data_quality"),
        (F.col("close") * F.col("volume")).alias("dollar_volume"),
        next_value("funding_rate").alias("next_funding_rate"),
        trailing_return("close").alias("ret_1h"),
        forward_return("close").alias("fwd_ret_1h"),
    )
    columns = [F.col(f.name).cast(f.dataType).alias(f.name) for f in PANEL_SCHEMA.fields]
    if keep_paid_funding:
        columns.append(F.col("paid_funding_rate"))
    if keep_quote_volume:
        columns.append(F.col("quote_volume"))
    return derived.select(*columns, *keep)
