"""Named jobs over a folder of input tables.

Each job takes ``(spark, data_dir)``, where ``data_dir`` holds
``archives.parquet``, ``universe_lines.parquet`` and ``exchange_info.parquet``,
and returns a DataFrame.  Jobs that write (snapshots, dimensions, exports)
write into a new folder under the session's shared checkpoint folder and read
their result back from it.  The session time zone is set to UTC.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidemark.operators import quality
from tidemark.operators.timeseries import log_return
from tidemark.plans import factors, lookahead, market, reports, research, strategy
from tidemark.plans.build import build_panel, ingest_feeds
from tidemark.plans.conflicts import archive_conflicts
from tidemark.plans.panel import plan_panel
from tidemark.plans.symbols import build_symbol_dimension
from tidemark.schemas import DIMENSION_SCHEMA, PANEL_SCHEMA
from tidemark.session import UTC, materialize, scratch_root, use_utc
from tidemark.sources import feeds as feed_parts
from tidemark.sources import specs, store
from tidemark.sources.archives import archive_lines, path_symbol, scan_archive_files
from tidemark.sources.coverage import plan_archives
from tidemark.sources.feeds import CANDLE, FUNDING, MARK, OPEN_INTEREST
from tidemark.sources.specs import flatten_contract_specs
from tidemark.sources.tables import read_archives, read_exchange_info, read_universe_lines
from tidemark.sources.universe import read_universe

LISTING_CUTOFF = dt.datetime(2022, 6, 1, tzinfo=UTC)
SLICE_START = dt.date(2022, 1, 1)
SLICE_END = dt.date(2022, 2, 1)


def _universe(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_universe(read_universe_lines(spark, data_dir))


def _feeds(spark: SparkSession, data_dir: str, feeds=None) -> DataFrame:
    use_utc(spark)
    return ingest_feeds(read_archives(spark, data_dir), feeds)


def _plan(spark: SparkSession, data_dir: str, *feeds: str, **options):
    """The panel of the requested symbols from candles and the named other feeds.

    Archives of other feeds and symbols are left out before decompression; panel
    columns of feeds that are not named are NULL.
    """
    use_utc(spark)
    universe = _universe(spark, data_dir)
    archives = read_archives(spark, data_dir).join(
        universe.select("symbol"), path_symbol(F.col("path")) == F.col("symbol"), "left_semi")
    return plan_panel(ingest_feeds(archives, [CANDLE, *feeds]), universe, **options)


def _panel(spark: SparkSession, data_dir: str, *feeds: str, fill_funding: bool = True) -> DataFrame:
    return _plan(spark, data_dir, *feeds, fill_funding=fill_funding).panel


def _build(spark: SparkSession, data_dir: str, with_dimension: bool = True):
    use_utc(spark)
    root = scratch_root(spark, "store")
    exchange_info = read_exchange_info(spark, data_dir) if with_dimension else None
    return build_panel(spark, read_archives(spark, data_dir), _universe(spark, data_dir), root,
                       exchange_info=exchange_info)


def _dimension(spark: SparkSession, data_dir: str, plan) -> DataFrame:
    listed = flatten_contract_specs(read_exchange_info(spark, data_dir))
    return build_symbol_dimension(plan.panel, listed, plan.requested)


# Sources -------------------------------------------------------------------

def archive_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every archive's text lines tagged with feed, symbol and line number, plus
    one error row per unreadable archive."""
    use_utc(spark)
    return archive_lines(scan_archive_files(read_archives(spark, data_dir)))


def candle_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One hour-aligned, deduplicated candle per symbol and hour, with its quality flag."""
    return feed_parts.candles(_feeds(spark, data_dir, [feed_parts.CANDLE]))


def funding_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One funding rate per symbol and hour from strictly parsed funding files."""
    return feed_parts.funding_rates(_feeds(spark, data_dir, [feed_parts.FUNDING]))


def mark_price_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last mark print of each symbol and hour."""
    return feed_parts.mark_prices(_feeds(spark, data_dir, [feed_parts.MARK]))


def open_interest_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last USD open-interest value of each symbol and hour."""
    return feed_parts.open_interest(_feeds(spark, data_dir, [feed_parts.OPEN_INTEREST]))


def ingest_error_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the quarantine table of archives rejected while reading, and return it."""
    return materialize(feed_parts.quarantine(_feeds(spark, data_dir)), "quarantine")


def universe_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct requested symbols of the instrument list."""
    return _universe(spark, data_dir)


def contract_spec_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per symbol of the latest stored contract specs."""
    use_utc(spark)
    return flatten_contract_specs(read_exchange_info(spark, data_dir))


def contract_spec_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods in which each symbol's contract specs stayed the same."""
    use_utc(spark)
    return specs.contract_spec_history(read_exchange_info(spark, data_dir))


def archive_conflict_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours and fields for which monthly and daily archives disagree."""
    use_utc(spark)
    return archive_conflicts(read_archives(spark, data_dir))


def archive_coverage_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Needed monthly or daily archives per symbol and feed, and which are present."""
    use_utc(spark)
    return plan_archives(_universe(spark, data_dir), read_archives(spark, data_dir), start=SLICE_START)


# Build and store ------------------------------------------------------------

def hourly_panel_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, store and return the dense hourly panel."""
    return _build(spark, data_dir).snapshot(spark)


def symbol_dimension_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the panel and the symbol dimension, publish it, return it."""
    result = _build(spark, data_dir)
    if result.dimension_error:
        raise RuntimeError(result.dimension_error)
    return store.load_dimension(spark, result.root)


def symbol_dimension_from_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the dimension from the newest snapshot alone (active symbols only)."""
    result = _build(spark, data_dir, with_dimension=False)
    snapshot = store.load_panel(spark, result.root)
    listed = flatten_contract_specs(read_exchange_info(spark, data_dir))
    store.write_dimension(build_symbol_dimension(snapshot, listed), result.root)
    return store.load_dimension(spark, result.root)


def build_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The one-row manifest written beside a fresh snapshot, read back."""
    result = _build(spark, data_dir, with_dimension=False)
    written = store.read_manifest(spark, result.root, result.name)
    return written.select(
        F.col("build_version").cast("string"), F.col("snapshot_date_time").cast("timestamp"),
        F.col("data_range").cast("string"), F.col("cutoff").cast("string"),
        F.col("symbols").cast("bigint"), F.col("universe_hash").cast("string"),
        F.col("rows").cast("bigint"), F.col("size_mb").cast("double"),
        F.col("fields").cast("array<string>"), F.col("loader_version").cast("string"))


def panel_slice_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the newest snapshot for all symbols from 2022-01-01 to 2022-02-01 inclusive."""
    result = _build(spark, data_dir, with_dimension=False)
    return store.load_panel(spark, result.root, start=SLICE_START, end=SLICE_END, symbols=None)


def dimension_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the published symbol dimension."""
    result = _build(spark, data_dir)
    return store.load_dimension(spark, result.root)


def panel_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the panel to CSV with a header and read it back with the panel's types."""
    result = _build(spark, data_dir, with_dimension=False)
    path = f"{result.root}/export/panel_csv"
    store.export_csv(result.snapshot(spark), path)
    return store.read_csv(spark, path, PANEL_SCHEMA)


def dimension_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the dimension to one CSV file with a header and read it back."""
    result = _build(spark, data_dir)
    path = f"{result.root}/export/dimension_csv"
    store.export_csv(store.load_dimension(spark, result.root), path, single_file=True)
    return store.read_csv(spark, path, DIMENSION_SCHEMA)


# Panel variants and quality -------------------------------------------------

def payment_time_funding_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funding columns in sparse form: a rate only in the hour of a payment."""
    panel = _panel(spark, data_dir, FUNDING, fill_funding=False)
    return panel.select("symbol", "timestamp", "funding_rate", "next_funding_rate")


def log_return_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly log returns per symbol."""
    return _panel(spark, data_dir).select("symbol", "timestamp", log_return("close").alias("log_ret_1h"))


def gap_filled_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last price carried through missing candles, volume 0, marked as filled."""
    return quality.fill_gaps(_panel(spark, data_dir))


def gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of missing candles inside the active life longer than 4 hours."""
    return quality.find_gaps(_panel(spark, data_dir), longer_than=4)


def integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-symbol key, step, sign and quality checks of the panel."""
    return quality.audit_integrity(_panel(spark, data_dir, OPEN_INTEREST))


def ohlc_audit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-symbol OHLC audit over active rows, as a table."""
    return quality.audit_ohlc(_panel(spark, data_dir))


def empty_symbol_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel symbols whose open is NULL on every row."""
    return quality.empty_symbols(_panel(spark, data_dir))


def panel_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order- and layout-independent content hash of the panel."""
    return reports.fingerprint(_panel(spark, data_dir, FUNDING, MARK, OPEN_INTEREST))


def symbol_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """One data-quality row per requested symbol.

    The panel is stored first: its three summaries would else each build it again, all in the same tasks.
    """
    plan = _plan(spark, data_dir, MARK)
    plan.panel = materialize(plan.panel, "panel")
    dimension = _dimension(spark, data_dir, plan)
    return reports.quality_scorecard(dimension, plan.panel, quality.find_gaps(plan.panel, longer_than=4))


def listing_screened_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel rows of symbols listed before 2022-06-01."""
    plan = _plan(spark, data_dir, FUNDING, MARK, OPEN_INTEREST)
    return reports.screen_universe(plan.panel, _dimension(spark, data_dir, plan), LISTING_CUTOFF)


def late_archive_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archives that landed more than a day after the period they cover."""
    use_utc(spark)
    return reports.late_archives(read_archives(spark, data_dir), late_after_hours=24.0)


def funding_schedule_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours where a symbol's observed funding payment interval changes."""
    return reports.funding_schedule_changes(feed_parts.funding_rates(_feeds(spark, data_dir, [feed_parts.FUNDING])))


# Factors --------------------------------------------------------------------

def momentum_funding_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """24-hour momentum and 3-row smoothed funding on active rows."""
    return factors.momentum_funding_factors(_panel(spark, data_dir, FUNDING))


def vwap_deviation_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deviation of close from the hour's volume-weighted price."""
    return factors.vwap_deviation_factor(_panel(spark, data_dir))


def mark_basis_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Premium of the hourly close over the mark price for every panel row."""
    return factors.mark_basis_factor(_panel(spark, data_dir, MARK))


def open_interest_change_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """24-hour change of USD open interest on active rows, ranked across symbols."""
    return factors.open_interest_change_factor(_panel(spark, data_dir, OPEN_INTEREST))


def factor_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, mean, deviation, extremes and quartiles of the VWAP deviation."""
    from tidemark.operators.aggregates import describe_column
    return describe_column(factors.vwap_deviation_factor(_panel(spark, data_dir)), "vwap_deviation")


def factor_rank_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-sectional ranks of momentum, smoothed funding and VWAP deviation."""
    return factors.factor_ranks(_panel(spark, data_dir, FUNDING))


def custom_factor_expressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Example factors built in order: log-return, its 24-hour volatility, and a
    volatility-scaled momentum that uses both."""
    from tidemark.operators.timeseries import by_symbol
    panel = _panel(spark, data_dir)
    day = by_symbol().rowsBetween(-23, 0)
    return factors.with_factors(
        panel,
        log_ret=log_return("close"),
        vol_24h=lambda df: F.when(F.count("log_ret").over(day) == 24, F.stddev_samp("log_ret").over(day)),
        mom_24h=factors.momentum(24),
        scaled_mom=lambda df: F.try_divide(F.col("mom_24h"), F.col("vol_24h")),
    )


def factor_information_coefficient(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well momentum and smoothed funding rank the returns of the next 1, 8 and 24 hours."""
    return research.information_coefficients(_panel(spark, data_dir, FUNDING))


def walk_forward_factor_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """A linear return model on factor ranks, trained on 30 days and scored on the next 10."""
    plan = _plan(spark, data_dir, FUNDING)
    return research.walk_forward_model(plan.panel, bounds=plan.bounds)


def lookahead_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earlier panel values and factor ranks that data after the median candle's day changes."""
    return lookahead.lookahead_audit(_feeds(spark, data_dir), _universe(spark, data_dir))


# Backtests ------------------------------------------------------------------

def long_short_funding_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly net returns and equity of the funding-quantile long-short strategy."""
    return strategy.long_short_returns(_panel(spark, data_dir, FUNDING))


def momentum_long_short_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The long-short backtest with 24-hour momentum as the signal."""
    panel = strategy.with_momentum_signal(_panel(spark, data_dir, FUNDING))
    return strategy.long_short_returns(panel, signal="mom_24h")


def active_payment_funding_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long-short on active rows only, charging funding only in payment hours."""
    panel = _plan(spark, data_dir, FUNDING, keep_paid_funding=True).panel.where(F.col("is_active"))
    return strategy.long_short_returns(panel, funding="paid_funding_rate", funding_null_as_zero=True)


def listing_screened_long_short(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long-short on symbols listed before 2022-06-01 only."""
    plan = _plan(spark, data_dir, FUNDING)
    screened = reports.screen_universe(plan.panel, _dimension(spark, data_dir, plan), LISTING_CUTOFF)
    return strategy.long_short_returns(screened)


def long_short_sharpe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annualised Sharpe of the funding long-short hourly net returns."""
    return strategy.returns_sharpe(long_short_funding_backtest(spark, data_dir), "net_ret")


def equity_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last 5 hours of the funding long-short equity curve."""
    return strategy.tail(long_short_funding_backtest(spark, data_dir), n=5)


def sma_crossover_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """24/168-hour moving-average crossover per symbol with compounded growth."""
    return strategy.sma_crossover(_panel(spark, data_dir))


def sma_crossover_total_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-symbol total return of the crossover and buy-and-hold, skipping the last row."""
    return strategy.total_returns(sma_crossover_backtest(spark, data_dir))


def gap_filled_sma_crossover(spark: SparkSession, data_dir: str) -> DataFrame:
    """The crossover backtest on gap-filled closes."""
    filled = quality.fill_gaps(_panel(spark, data_dir))
    return strategy.sma_crossover(strategy.gap_filled_inputs(filled))


def crossover_portfolio_equity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal-weight hourly portfolio of the crossover returns with equity."""
    return strategy.portfolio_equity(sma_crossover_backtest(spark, data_dir))


def walk_forward_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """90-day train / 30-day test rolling folds with panel row counts."""
    plan = _plan(spark, data_dir)
    return strategy.walk_forward_folds(plan.panel, train_days=90, test_days=30, bounds=plan.bounds)


def walk_forward_crossover_sharpe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annualised Sharpe of the crossover portfolio in each fold's test window."""
    plan = _plan(spark, data_dir)
    folds = strategy.fold_windows(spark, plan.bounds, train_days=90, test_days=30)
    portfolio = strategy.portfolio_equity(strategy.sma_crossover(plan.panel))
    return strategy.fold_sharpe(portfolio, folds, "port_ret")


def crossover_parameter_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moving-average windows chosen on 30 days and scored on the next 10, fold by fold."""
    plan = _plan(spark, data_dir)
    return research.crossover_search(strategy.gap_filled_inputs(quality.fill_gaps(plan.panel)), plan.bounds)


def strategy_scoreboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, Sharpe ratio and drawdowns of all strategies and the equal-weight market."""
    panel = materialize(_plan(spark, data_dir, FUNDING, keep_paid_funding=True).panel, "panel")
    return market.scoreboard(market.strategy_returns(panel))


# The market -------------------------------------------------------------------

def open_interest_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly market index weighted by the open interest at the end of the day before."""
    plan = _plan(spark, data_dir, OPEN_INTEREST)
    return market.open_interest_index(plan.panel, plan.bounds[0])


def listing_event_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average returns of new symbols in the week after their first trade."""
    plan = _plan(spark, data_dir, OPEN_INTEREST)
    return market.listing_event_study(plan.panel, plan.bounds[0])


# Condensed views -------------------------------------------------------------

def panel_coverage_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol and day, the hours with a candle, a mark price and an open-interest value of their own."""
    use_utc(spark)
    universe = _universe(spark, data_dir)
    feeds = ingest_feeds(read_archives(spark, data_dir), [CANDLE, MARK, OPEN_INTEREST])
    return reports.coverage_matrix(plan_panel(feeds, universe).panel, feeds)


def daily_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily bars of the hourly panel, with the funding paid on each day."""
    plan = _plan(spark, data_dir, FUNDING, MARK, OPEN_INTEREST, keep_paid_funding=True)
    return reports.daily_bars(plan.panel)


def liquid_universe_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's 100 most traded symbols of the month before."""
    return reports.liquid_universe(_panel(spark, data_dir), size=100)


def funding_carry_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long the lowest and short the highest mean of the last three funding payments."""
    panel = strategy.with_funding_carry(_plan(spark, data_dir, FUNDING, keep_paid_funding=True).panel)
    return strategy.long_short_returns(panel.where(F.col("is_active")), signal="carry", funding="paid_funding_rate",
                                       funding_null_as_zero=True)
