"""Aggregates over whole tables: distributed running totals, summaries, Sharpe."""

from __future__ import annotations

import math
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window, functions as F

from tidemark.session import materialize

HOURS_PER_YEAR = 8760
# Values that an exact order statistic may bring to the driver.
MAX_COLLECTED = 10_000


def running_total(df: DataFrame, value: str, order: str = "timestamp", out: str = "equity",
                  block: str = "day") -> DataFrame:
    """Add ``out``: running sum of ``value`` in ``order``; NULL where ``value`` is
    NULL, and the sum continues past it.

    A distributed prefix sum in two levels, so no single task holds the whole
    series: rows are grouped into time blocks (``block`` is a ``date_trunc``
    unit), block totals are prefixed over the small table of blocks, and each
    block adds its offset to a running sum computed inside the block.
    """
    block_col = F.date_trunc(block, F.col(order))
    tagged = df.withColumn("_block", block_col)
    totals = tagged.groupBy("_block").agg(F.sum(value).alias("_total"))
    before = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_block", F.coalesce(F.sum("_total").over(before), F.lit(0.0)).alias("_offset"))
    inside = Window.partitionBy("_block").orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = tagged.join(offsets, "_block", "left").withColumn(
        out, F.when(F.col(value).isNotNull(), F.col("_offset") + F.sum(value).over(inside)))
    return summed.drop("_block", "_offset")


def sharpe(value: str, periods_per_year: int = HOURS_PER_YEAR) -> Column:
    """Aggregate: annualised Sharpe ratio ``mean / sample stddev * sqrt(periods)``;
    NULL with fewer than two values or zero deviation."""
    n = F.count(value)
    deviation = F.stddev_samp(value)
    ratio = F.try_divide(F.avg(value), F.when(deviation != 0, deviation))
    return F.when(n >= 2, ratio * F.lit(math.sqrt(periods_per_year)))


def _order_statistics(values: DataFrame, ranks: list[int], n: int, accuracy: int) -> dict[int, float]:
    """Exact values at 0-based ``ranks`` of the sorted non-NULL column ``v`` of ``n`` rows.

    ``percentile_approx`` returns values whose rank is within ``n / accuracy``
    of the requested one, so values at ranks ``k -/+ margin`` bracket the k-th
    value; a bracket that misses it is widened.  Exact counts below, at and
    between the bracket ends locate the rank.  The values between are brought
    back when they are at most ``MAX_COLLECTED``; more are narrowed again on the
    cluster, so the driver's share is bounded whatever the column's size.
    """
    v = F.col("v")
    margin = 2 * n // accuracy + 2
    found: dict[int, float] = {}
    todo = list(ranks)
    while todo:
        fractions = [min(max(0, k + side), n - 1) / max(n - 1, 1) for k in todo for side in (-margin, margin)]
        bounds = values.agg(F.percentile_approx("v", fractions, accuracy).alias("b")).first()["b"]
        brackets = {k: (bounds[2 * i], bounds[2 * i + 1]) for i, k in enumerate(todo)}
        counts = values.agg(*[
            F.count_if(test).alias(f"{name}{i}") for i, (lo, hi) in enumerate(brackets.values())
            for name, test in (("below", v < lo), ("at_lo", v == lo), ("inside", (v > lo) & (v < hi)),
                               ("at_hi", (v == hi) & F.lit(lo != hi)))]).first()
        near = {}
        for i, (k, (lo, hi)) in enumerate(brackets.items()):
            first_inside = counts[f"below{i}"] + counts[f"at_lo{i}"]
            first_hi = first_inside + counts[f"inside{i}"]
            if counts[f"below{i}"] <= k < first_inside:
                found[k] = lo
            elif first_hi <= k < first_hi + counts[f"at_hi{i}"]:
                found[k] = hi
            elif first_inside <= k < first_hi and counts[f"inside{i}"] <= MAX_COLLECTED:
                near[k] = (lo, hi, k - first_inside)
            elif first_inside <= k < first_hi:
                narrowed = values.where((v > lo) & (v < hi))
                position = k - first_inside
                found[k] = _order_statistics(narrowed, [position], counts[f"inside{i}"], accuracy)[position]
        if near:
            inside = reduce(or_, [(v > lo) & (v < hi) for lo, hi, _ in near.values()])
            middle = sorted(r["v"] for r in values.where(inside).collect())
            for k, (lo, hi, position) in near.items():
                found[k] = [x for x in middle if lo < x < hi][position]
        todo = [k for k in todo if k not in found]
        margin *= 4
    return found


def exact_quantiles(df: DataFrame, column: str, probabilities, accuracy: int = 10_000) -> list[float | None]:
    """Exact quantiles by linear interpolation at ``p * (n - 1)`` between sorted
    non-NULL values, computed without gathering the column in one place."""
    return _quantiles(materialize(df.select(F.col(column).cast("double").alias("v")), "values"), probabilities, accuracy)


def _quantiles(stored: DataFrame, probabilities, accuracy: int = 10_000) -> list[float | None]:
    """Exact quantiles of the stored column ``v``."""
    values = stored.where(F.col("v").isNotNull())
    n = values.count()
    if n == 0:
        return [None for _ in probabilities]
    positions = [p * (n - 1) for p in probabilities]
    ranks = sorted({int(math.floor(x)) for x in positions} | {int(math.ceil(x)) for x in positions})
    stats = _order_statistics(values, ranks, n, accuracy)
    out = []
    for x in positions:
        lo, hi = int(math.floor(x)), int(math.ceil(x))
        out.append(stats[lo] + (stats[hi] - stats[lo]) * (x - lo))
    return out


def describe_column(df: DataFrame, column: str) -> DataFrame:
    """One row: count, null_count, mean, std (sample), min, quartiles, max.

    Quartiles interpolate linearly at ``p * (n - 1)`` between sorted non-NULL
    values and are exact (see :func:`exact_quantiles`).  The column is computed once
    and stored; all figures come from there.
    """
    stored = materialize(df.select(F.col(column).cast("double").alias("v")), "values")
    c = F.col("v")
    q25, q50, q75 = _quantiles(stored, [0.25, 0.5, 0.75])
    stats = stored.agg(
        F.count(c).alias("count"),
        F.count_if(c.isNull()).alias("null_count"),
        F.avg(c).alias("mean"),
        F.stddev_samp(c).alias("std"),
        F.min(c).alias("min"),
        F.max(c).alias("max"),
    )
    return stats.select(
        "count", "null_count", "mean",
        F.when(F.col("count") >= 2, F.col("std")).alias("std"),
        "min",
        F.lit(q25).cast("double").alias("q25"), F.lit(q50).cast("double").alias("q50"),
        F.lit(q75).cast("double").alias("q75"),
        "max",
    )
