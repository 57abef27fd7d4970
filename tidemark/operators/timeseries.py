"""Per-symbol time-series windows over a dense hourly panel.

Every window is partitioned by symbol and ordered by hour, and frames count
rows, so they assume one row per hour.  A symbol's partition holds at most one
row per grid hour (about 8,760 a year), whatever the raw data volume, so these
windows stay small even for the busiest instrument.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from tidemark.functions.numeric import safe_ratio, simple_return


def by_symbol(key: str = "symbol", order: str = "timestamp"):
    """Window ordered in time within each symbol."""
    return Window.partitionBy(key).orderBy(order)


def running(key: str = "symbol", order: str = "timestamp"):
    """Frame from the symbol's first row to the current row."""
    return by_symbol(key, order).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def forward_fill(column: str, key: str = "symbol", order: str = "timestamp") -> Column:
    """Latest non-NULL value at or before the row, without limit; NULL before any."""
    return F.last(column, ignorenulls=True).over(running(key, order))


def trailing_return(price: str = "close", periods: int = 1, key: str = "symbol",
                    order: str = "timestamp") -> Column:
    """``price / price n rows earlier - 1``; NULL on a missing operand, row or zero divisor."""
    return simple_return(F.col(price), F.lag(price, periods).over(by_symbol(key, order)))


def forward_return(price: str = "close", periods: int = 1, key: str = "symbol",
                   order: str = "timestamp") -> Column:
    """``price n rows later / price - 1``; NULL at the end, beside gaps or on a zero divisor."""
    return simple_return(F.lead(price, periods).over(by_symbol(key, order)), F.col(price))


def log_return(price: str = "close", key: str = "symbol", order: str = "timestamp") -> Column:
    """Natural log of ``price / previous price``; NULL unless the ratio is positive."""
    ratio = safe_ratio(F.col(price), F.lag(price).over(by_symbol(key, order)))
    return F.when(ratio > 0, F.ln(ratio))


def next_value(column: str, key: str = "symbol", order: str = "timestamp") -> Column:
    """The next row's value of ``column``; NULL on the symbol's last row."""
    return F.lead(column).over(by_symbol(key, order))


def previous_value(column: str, key: str = "symbol", order: str = "timestamp") -> Column:
    """The previous row's value of ``column``; NULL on the symbol's first row."""
    return F.lag(column).over(by_symbol(key, order))


def full_window_mean(column: str, rows: int, key: str = "symbol", order: str = "timestamp") -> Column:
    """Mean of the ``rows`` rows ending here; NULL unless all exist and are non-NULL."""
    frame = by_symbol(key, order).rowsBetween(-(rows - 1), Window.currentRow)
    return F.when(F.count(column).over(frame) == rows, F.avg(column).over(frame))


def with_window_sums(rows: DataFrame, column: str, sizes: dict[str, int], key: str = "symbol",
                     order: str = "timestamp") -> DataFrame:
    """Add, for each ``name: n``, the exact sum of the ``n`` rows ending here.

    The sum is NULL unless all ``n`` rows exist and are non-NULL.  Values count to 12
    decimals and are added as decimals, so equal values give equal sums in any order.
    A window's sum is the difference of two running sums, whatever its length.
    """
    value = F.col(column).try_cast("decimal(26,12)")
    so_far = rows.withColumns({"_sum": F.coalesce(F.sum(value).over(running(key, order)), F.lit(0).cast("decimal(36,12)")),
                               "_count": F.count(value).over(running(key, order))})

    def window_sum(n: int) -> Column:
        def before(name: str) -> Column:
            return F.coalesce(F.lag(name, n).over(by_symbol(key, order)), F.lit(0))
        return F.when(F.col("_count") - before("_count") == n,
                      (F.col("_sum") - before("_sum")).cast("decimal(32,12)"))

    return so_far.withColumns({name: window_sum(n) for name, n in sizes.items()}).drop("_sum", "_count")


def zero_filled_mean(column: str, rows: int, key: str = "symbol", order: str = "timestamp") -> Column:
    """Mean of the ``rows`` rows ending here with NULL counted as 0; NULL until
    the window is full."""
    frame = by_symbol(key, order).rowsBetween(-(rows - 1), Window.currentRow)
    filled = F.coalesce(F.col(column), F.lit(0.0))
    return F.when(F.count(F.lit(1)).over(frame) == rows, F.avg(filled).over(frame))


def running_product(column: str, key: str = "symbol", order: str = "timestamp") -> Column:
    """Running product of ``1 + column``; NULL where the input is NULL, and the
    product continues past it."""
    growth = F.product(F.lit(1.0) + F.col(column)).over(running(key, order))
    return F.when(F.col(column).isNotNull(), growth)


def with_activity(panel: DataFrame, volume: str = "volume", key: str = "symbol",
                  order: str = "timestamp") -> DataFrame:
    """Add ``is_active``: true from the first to the last row with positive volume,
    gaps included; false everywhere for a symbol that never traded."""
    whole = Window.partitionBy(key)
    traded = F.when(F.col(volume) > 0, F.col(order))
    first = F.min(traded).over(whole)
    last = F.max(traded).over(whole)
    return panel.withColumn("is_active", F.coalesce(F.col(order).between(first, last), F.lit(False)))
