"""Factor research on the panel: momentum, smoothed funding, VWAP deviation,
cross-sectional ranks and user-defined factor expressions.

The panel slice comes first and the windows run on the sliced rows, so each
slice has its own warm-up rows.  The activity filter runs after the windows, so
windows see inactive hours too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from tidemark.functions.numeric import safe_ratio
from tidemark.functions.ranking import average_rank_fraction
from tidemark.operators.timeseries import trailing_return, zero_filled_mean
from tidemark.sources.store import slice_panel


def momentum(periods: int = 24) -> Column:
    """``close / close n rows earlier - 1`` per symbol."""
    return trailing_return("close", periods)


def smoothed_funding(rows: int = 3) -> Column:
    """Mean funding rate over this row and the ``rows - 1`` before it, NULL as 0."""
    return zero_filled_mean("funding_rate", rows)


def vwap_deviation(notional: str = "dollar_volume", volume: str = "volume") -> Column:
    """``close / (notional / volume) - 1``; NULL on a NULL operand or zero divisor.

    With the panel's ``dollar_volume = close * volume`` this is zero up to
    rounding; pass a traded quote volume as ``notional`` for a real VWAP.
    Deviations below 1e-12 are rounding noise and count as 0, so they rank as ties.
    """
    vwap = safe_ratio(F.col(notional), F.col(volume))
    deviation = safe_ratio(F.col("close"), vwap) - F.lit(1.0)
    return F.when(F.abs(deviation) < 1e-12, F.lit(0.0)).otherwise(deviation)


def mark_basis() -> Column:
    """``close / mark_price - 1``: the trade price's premium over the mark price;
    NULL on a NULL operand or a zero mark."""
    return safe_ratio(F.col("close"), F.col("mark_price")) - F.lit(1.0)


def mark_basis_factor(panel: DataFrame) -> DataFrame:
    """``symbol, timestamp, basis`` for every panel row (the mark price is the
    carried-forward one, so a stale mark shows up as basis)."""
    return panel.select("symbol", "timestamp", mark_basis().alias("basis"))


def open_interest_change(periods: int = 24) -> Column:
    """``open_interest / open_interest n rows earlier - 1`` per symbol (USD
    notional, carried forward); NULL on a missing value or a zero base."""
    return trailing_return("open_interest", periods)


def open_interest_change_factor(panel: DataFrame, periods: int = 24) -> DataFrame:
    """``symbol, timestamp, oi_chg_24h, oi_rank`` over active rows: the change of
    open interest and its cross-sectional rank at each hour (ties averaged,
    NULL unranked, divided by the active rows of the hour)."""
    changes = panel.select("symbol", "timestamp", "is_active",
                           open_interest_change(periods).alias("oi_chg_24h")).where(F.col("is_active"))
    return changes.select("symbol", "timestamp", "oi_chg_24h",
                          average_rank_fraction("oi_chg_24h").alias("oi_rank"))


def momentum_funding_factors(panel: DataFrame, start=None, end=None, periods: int = 24,
                             funding_rows: int = 3) -> DataFrame:
    """Active rows with ``mom_24h`` and ``avg_funding_8h`` (a 3-row mean)."""
    sliced = slice_panel(panel, start=start, end=end)
    factors = sliced.select(
        "symbol", "timestamp", "close", "funding_rate", "is_active",
        momentum(periods).alias("mom_24h"),
        smoothed_funding(funding_rows).alias("avg_funding_8h"))
    return factors.where(F.col("is_active")).drop("is_active")


def vwap_deviation_factor(panel: DataFrame) -> DataFrame:
    """``timestamp, symbol, vwap_deviation`` for every panel row."""
    return panel.select("timestamp", "symbol", vwap_deviation().alias("vwap_deviation"))


def factor_ranks(panel: DataFrame, periods: int = 24, funding_rows: int = 3, keep=()) -> DataFrame:
    """Cross-sectional ranks of momentum, smoothed funding and VWAP deviation over
    active rows at every hour.  One pass: per-symbol windows, then per-hour ranks.
    ``keep`` names panel columns to carry along."""
    factors = panel.select(
        "symbol", "timestamp", "is_active", *keep,
        momentum(periods).alias("mom_24h"),
        smoothed_funding(funding_rows).alias("avg_funding_8h"),
        vwap_deviation().alias("vwap_deviation"),
    ).where(F.col("is_active"))
    return factors.select(
        "symbol", "timestamp",
        average_rank_fraction("mom_24h").alias("mom_rank"),
        average_rank_fraction("avg_funding_8h").alias("funding_rank"),
        average_rank_fraction("vwap_deviation").alias("vwap_rank"),
        *keep,
    )


def with_factors(panel: DataFrame, keys=("symbol", "timestamp"), **factors) -> DataFrame:
    """Add named factor expressions in order, later ones seeing earlier ones, and
    project the keys with the factors.

    Each value is a Spark ``Column`` or a function of the DataFrame built so far
    that returns one, so a factor can refer to any earlier factor by name.
    """
    out = panel
    for name, expr in factors.items():
        column = expr(out) if callable(expr) else expr
        out = out.withColumn(name, column)
    return out.select(*keys, *factors.keys())
