"""Backtests as windows and aggregates over the panel.

* Long-short quantile returns: rank a signal across symbols at every hour, go
  long the bottom and short the top quantile, earn the previous hour's position
  times this hour's return, pay turnover and funding, average across symbols
  per hour and accumulate an additive equity curve.
* Moving-average crossover: per symbol, long when the fast mean is above the
  slow one and short when below, with strategy and buy-and-hold compounded
  growth.

Per-symbol lags are always partitioned by symbol, so a symbol's first row never
sees another symbol's position.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window, functions as F

from tidemark.functions.ranking import average_rank_fraction, quantile_position
from tidemark.operators.aggregates import running_total, sharpe
from tidemark.operators.timeseries import (
    by_symbol, running,
    forward_return, previous_value, running_product, trailing_return, with_window_sums,
)
from tidemark.session import utc_datetime

TURNOVER_COST = 0.0004


def long_short_returns(panel: DataFrame, signal: str = "next_funding_rate", funding: str = "funding_rate",
                       cost_rate: float = TURNOVER_COST, low: float = 0.2, high: float = 0.8,
                       funding_null_as_zero: bool = False) -> DataFrame:
    """Hourly ``timestamp, net_ret, equity`` of the quantile long-short strategy.

    ``panel`` holds the rows that take part (filter it first for an active-only
    or screened universe); ranks divide by the number of those rows per hour.
    ``signal`` and ``funding`` name columns of ``panel``.
    """
    ranked = panel.select(
        "symbol", "timestamp", "ret_1h", F.col(funding).alias("_funding"),
        quantile_position(average_rank_fraction(signal), low, high).alias("position"))
    previous = previous_value("position")
    funding_rate = F.coalesce(F.col("_funding"), F.lit(0.0)) if funding_null_as_zero else F.col("_funding")
    legs = ranked.select(
        "timestamp",
        (previous * F.col("ret_1h")).alias("gross_ret"),
        (F.abs(F.col("position") - previous) * F.lit(cost_rate)).alias("txn_cost"),
        (F.col("position") * funding_rate).alias("funding_cost"))
    net = legs.select("timestamp", (F.col("gross_ret") - F.col("txn_cost") - F.col("funding_cost")).alias("net"))
    hourly = net.groupBy("timestamp").agg(F.avg("net").alias("net_ret"))
    return running_total(hourly, "net_ret").select("timestamp", "net_ret", "equity")


def with_momentum_signal(panel: DataFrame, periods: int = 24, name: str = "mom_24h") -> DataFrame:
    """Add ``close / close n rows earlier - 1`` per symbol over all rows."""
    return panel.withColumn(name, trailing_return("close", periods))


def with_funding_carry(panel: DataFrame, payments: int = 3) -> DataFrame:
    """Add ``carry``: the mean of the symbol's last ``payments`` funding payments before this hour.

    Payments are the non-NULL ``paid_funding_rate`` values, however far back; with
    fewer, the mean is NULL.  It is rounded to 12 decimals, so that equal means tie.
    """
    before = by_symbol().rowsBetween(Window.unboundedPreceding, -1)
    paid = F.when(F.col("paid_funding_rate").isNotNull(), F.col("timestamp"))
    counted = panel.withColumn("_payment", F.count(paid).over(running()))
    recent = by_symbol("symbol", "_payment").rangeBetween(-(payments - 1), Window.currentRow)
    rate = F.when(F.count("paid_funding_rate").over(recent) == payments, F.avg("paid_funding_rate").over(recent))
    latest = counted.withColumn("_mean", F.when(paid.isNotNull(), F.round(rate, 12)))
    known = F.last(F.when(paid.isNotNull(), F.struct("_mean")), ignorenulls=True).over(before)
    return latest.withColumn("carry", known["_mean"]).drop("_payment", "_mean")


def crossover_side(fast_sum: str, slow_sum: str, fast: int, slow: int) -> Column:
    """1 where the fast mean is above the slow one, -1 below, 0 where equal or unknown.

    The means are compared by their exact window sums.
    """
    side = F.sign(F.col(fast_sum) * F.lit(slow).cast("decimal(5,0)") - F.col(slow_sum) * F.lit(fast).cast("decimal(5,0)"))
    return F.coalesce(side.cast("double"), F.lit(0.0))


def sma_crossover(panel: DataFrame, fast: int = 24, slow: int = 168) -> DataFrame:
    """Per-symbol crossover positions, returns and compounded growth.

    Means need their whole window of non-NULL closes.  Their order is decided on exact
    sums, so a flat price holds no position.  Rows without a slow mean
    are dropped before the running products.
    """
    sums = with_window_sums(panel.select("symbol", "timestamp", "close", "fwd_ret_1h"), "close",
                            {"_fast": fast, "_slow": slow})
    means = sums.select(
        "symbol", "timestamp", "close", "fwd_ret_1h",
        (F.col("_fast").cast("double") / fast).alias("sma_fast"),
        (F.col("_slow").cast("double") / slow).alias("sma_slow"),
        crossover_side("_fast", "_slow", fast, slow).alias("target_position"))
    kept = means.where(F.col("sma_slow").isNotNull())
    returns = kept.withColumn("strategy_ret", F.col("target_position") * F.col("fwd_ret_1h"))
    return returns.select(
        "symbol", "timestamp", "close", "sma_fast", "sma_slow", "target_position", "strategy_ret",
        running_product("strategy_ret").alias("strategy_growth"),
        running_product("fwd_ret_1h").alias("buy_hold_growth"))


def gap_filled_inputs(filled: DataFrame) -> DataFrame:
    """Crossover inputs from a gap-filled panel: its close and a forward return
    recomputed from that close."""
    return filled.select("symbol", "timestamp", "close", forward_return("close").alias("fwd_ret_1h"))


def total_returns(crossover: DataFrame, skip_last: int = 1) -> DataFrame:
    """Per symbol: growth minus 1 at the row ``skip_last`` rows before the last.

    Symbols with too few rows are absent.
    """
    w = Window.partitionBy("symbol").orderBy(F.col("timestamp").desc())
    ranked = crossover.select("symbol", "strategy_growth", "buy_hold_growth",
                              F.row_number().over(w).alias("_from_end"))
    return ranked.where(F.col("_from_end") == skip_last + 1).select(
        "symbol", (F.col("strategy_growth") - 1).alias("strategy_total"),
        (F.col("buy_hold_growth") - 1).alias("buy_hold_total"))


def portfolio_equity(crossover: DataFrame) -> DataFrame:
    """Equal-weight hourly mean of the symbols' strategy returns with an additive
    equity curve: ``timestamp, port_ret, equity``."""
    hourly = crossover.groupBy("timestamp").agg(F.avg("strategy_ret").alias("port_ret"))
    return running_total(hourly, "port_ret").select("timestamp", "port_ret", "equity")


def returns_sharpe(returns: DataFrame, value: str = "net_ret") -> DataFrame:
    """One row: number of non-NULL returns and their annualised Sharpe ratio."""
    return returns.agg(F.count(value).alias("hours"), sharpe(value).alias("sharpe"))


def head(df: DataFrame, order: str = "timestamp", n: int = 5) -> DataFrame:
    """The ``n`` rows with the smallest ``order`` (a top-k, never a full sort)."""
    return df.orderBy(F.col(order).asc()).limit(n)


def tail(df: DataFrame, order: str = "timestamp", n: int = 5) -> DataFrame:
    """The ``n`` rows with the greatest ``order`` (a top-k, computed per partition
    and merged, never a full sort)."""
    return df.orderBy(F.col(order).desc()).limit(n)


def _block_days(train_days: int, test_days: int) -> int:
    import math
    return math.gcd(train_days, test_days)


def panel_bounds(panel: DataFrame) -> tuple:
    """The panel's first and last hour, None for an empty one; this runs the panel once."""
    return tuple(panel.agg(F.min("timestamp"), F.max("timestamp")).first())


def fold_windows(spark, bounds, train_days: int, test_days: int) -> DataFrame:
    """``fold_id, train_start, test_start, test_end`` of all folds between the first and last
    hour in ``bounds`` (two None: no hours), without reading any panel."""
    count = 0
    if bounds[0] is not None:
        first, last = map(utc_datetime, bounds)
        spare = last + dt.timedelta(hours=1) - first - dt.timedelta(days=train_days + test_days)
        count = max(spare // dt.timedelta(days=test_days) + 1, 0)
    return fold_table(spark, utc_datetime(bounds[0]) if count else None, count, train_days, test_days)


def walk_forward_folds(panel: DataFrame, train_days: int = 90, test_days: int = 30, bounds=None) -> DataFrame:
    """Rolling train/test windows over the panel's history with row counts.

    Fold ``k`` trains on ``[T0 + k*test, T0 + k*test + train)`` and tests on the
    next ``test`` days, for every fold whose test window ends by ``T1`` (the
    last hour plus one).  Rows are counted without a range join: the history is
    cut into blocks of ``gcd(train, test)`` days, rows are counted per block, and
    each block's count is credited to the folds whose windows contain it.

    ``bounds`` is the panel's first and last hour.  Without it, the panel is run once
    more to find them.
    """
    bounds = bounds or panel_bounds(panel)
    if bounds[0] is None:
        return _empty_folds(panel)
    t0, t1 = utc_datetime(bounds[0]), utc_datetime(bounds[1]) + dt.timedelta(hours=1)
    g = _block_days(train_days, test_days)
    step, n_train, n_test = test_days // g, train_days // g, test_days // g
    span_blocks = (t1 - t0) / dt.timedelta(days=g)
    n_folds = 0
    while (n_folds * step + n_train + n_test) <= span_blocks:
        n_folds += 1
    if n_folds == 0:
        return _empty_folds(panel)
    spark = panel.sparkSession
    block_us = g * 86_400 * 1_000_000
    t0_us = int(t0.timestamp() * 1_000_000)
    per_block = (panel.select(F.floor((F.unix_micros("timestamp") - F.lit(t0_us)) / F.lit(block_us))
                              .cast("bigint").alias("block"))
                 .groupBy("block").agg(F.count(F.lit(1)).alias("rows")))
    # Folds whose train window holds block b: k*step <= b < k*step + n_train.
    train_lo = F.greatest(F.ceil((F.col("block") - F.lit(n_train - 1)) / F.lit(step)), F.lit(0))
    train_hi = F.least(F.floor(F.col("block") / F.lit(step)), F.lit(n_folds - 1))
    train = per_block.select(
        F.explode(F.when(train_lo <= train_hi, F.sequence(train_lo.cast("bigint"), train_hi.cast("bigint")))
                  .otherwise(F.array().cast("array<bigint>"))).alias("fold_id"),
        F.col("rows").alias("train_rows"), F.lit(0).cast("bigint").alias("test_rows"))
    # The test window of fold k is blocks [k*step + n_train, k*step + n_train + n_test).
    test_lo = F.greatest(F.ceil((F.col("block") - F.lit(n_train + n_test - 1)) / F.lit(step)), F.lit(0))
    test_hi = F.least(F.floor((F.col("block") - F.lit(n_train)) / F.lit(step)), F.lit(n_folds - 1))
    test = per_block.select(
        F.explode(F.when(test_lo <= test_hi, F.sequence(test_lo.cast("bigint"), test_hi.cast("bigint")))
                  .otherwise(F.array().cast("array<bigint>"))).alias("fold_id"),
        F.lit(0).cast("bigint").alias("train_rows"), F.col("rows").alias("test_rows"))
    counts = train.unionByName(test).groupBy("fold_id").agg(
        F.sum("train_rows").alias("train_rows"), F.sum("test_rows").alias("test_rows"))
    folds = fold_table(spark, t0, n_folds, train_days, test_days)
    return (folds.join(counts, "fold_id", "left")
            .select(F.col("fold_id").cast("int").alias("fold_id"), "train_start", "test_start", "test_end",
                    F.coalesce("train_rows", F.lit(0)).cast("bigint").alias("train_rows"),
                    F.coalesce("test_rows", F.lit(0)).cast("bigint").alias("test_rows")))


def fold_table(spark, t0: dt.datetime, n_folds: int, train_days: int, test_days: int) -> DataFrame:
    """The fold windows: ``fold_id, train_start, test_start, test_end`` (one row per fold)."""
    rows = []
    for k in range(n_folds):
        train_start = t0 + dt.timedelta(days=k * test_days)
        test_start = train_start + dt.timedelta(days=train_days)
        rows.append((k, train_start, test_start, test_start + dt.timedelta(days=test_days)))
    return spark.createDataFrame(
        rows, "fold_id bigint, train_start timestamp, test_start timestamp, test_end timestamp")


def _empty_folds(panel: DataFrame) -> DataFrame:
    return panel.sparkSession.createDataFrame(
        [], "fold_id int, train_start timestamp, test_start timestamp, test_end timestamp, "
            "train_rows bigint, test_rows bigint")


def fold_sharpe(returns: DataFrame, folds: DataFrame, value: str = "port_ret") -> DataFrame:
    """Per fold: non-NULL returns in the test window and their annualised Sharpe.

    Test windows have one width and do not overlap, so each hour belongs to at
    most one fold.  Hours are floored to a window slot and equi-joined to the
    (small) fold table on that slot, not matched by a range join.
    """
    windows = folds.select("fold_id", "test_start", "test_end")
    spans = windows.select("fold_id", F.unix_micros("test_start").alias("lo"), F.unix_micros("test_end").alias("hi"))
    bounds = spans.agg(F.min("lo").alias("lo"), F.first(F.col("hi") - F.col("lo")).alias("width")).first()
    if bounds["lo"] is None:
        return folds.sparkSession.createDataFrame([], "fold_id int, test_hours bigint, test_sharpe double")
    lo, width = bounds["lo"], bounds["width"]
    keyed = returns.select(
        F.floor((F.unix_micros("timestamp") - F.lit(lo)) / F.lit(width)).cast("bigint").alias("slot"),
        F.unix_micros("timestamp").alias("t"), F.col(value).alias("r"))
    slots = spans.select("fold_id", "lo", "hi",
                         F.floor((F.col("lo") - F.lit(lo)) / F.lit(width)).cast("bigint").alias("slot"))
    joined = keyed.join(slots, "slot").where((F.col("t") >= F.col("lo")) & (F.col("t") < F.col("hi")))
    stats = joined.groupBy("fold_id").agg(F.count("r").alias("test_hours"), sharpe("r").alias("test_sharpe"))
    return (folds.select("fold_id").join(stats, "fold_id", "left")
            .select(F.col("fold_id").cast("int"), F.coalesce("test_hours", F.lit(0)).cast("bigint").alias("test_hours"),
                    "test_sharpe"))
