"""Cross-sectional ranking expressions."""

from __future__ import annotations

from pyspark.sql import Column, Window, functions as F


def average_rank_fraction(signal: str, by: str = "timestamp") -> Column:
    """Ascending rank of ``signal`` within each ``by`` group, divided by group size.

    Ties take the mean of their 1-based ranks, NULL signals are not ranked (and
    get NULL), and the divisor counts every row of the group, NULL or not.  The
    mean tied rank is ``(first rank + last rank) / 2``: ``rank()`` gives the
    first, and a running count over the default RANGE frame (which includes all
    peers) gives the last.
    """
    ordered = Window.partitionBy(by).orderBy(F.col(signal).asc_nulls_last())
    whole = Window.partitionBy(by)
    low = F.rank().over(ordered)
    high = F.count(signal).over(ordered)
    size = F.count(F.lit(1)).over(whole)
    return F.when(F.col(signal).isNotNull(), ((low + high) / F.lit(2.0)) / size)


def quantile_position(rank: Column, low: float = 0.2, high: float = 0.8) -> Column:
    """Short (-1) above ``high``, long (+1) below ``low``, else flat; NULL is flat."""
    return (F.when(rank > F.lit(high), F.lit(-1))
            .when(rank < F.lit(low), F.lit(1))
            .otherwise(F.lit(0)))
