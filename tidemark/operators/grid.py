"""Dense hourly grid: every kept symbol at every hour of ``[start, end)``.

The grid is not joined to the feeds.  Instead one marker row per symbol is
unioned with the hourly feed rows, the union is hash-partitioned by symbol once,
and each marker is expanded into its hours inside its own partition.  A
``(symbol, hour)`` aggregate then merges grid and feed rows without another
exchange, and the per-symbol windows that follow reuse the same partitioning:
one shuffle from hourly feeds to finished panel, and the grid is generated in
parallel across symbols rather than in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, functions as F

HOUR = dt.timedelta(hours=1)


def grid_hours(start: F.Column, end: dt.datetime) -> F.Column:
    """Array of hourly timestamps in ``[start, end)``."""
    last = F.lit(end - HOUR)
    return (F.when(start <= last, F.sequence(start, last, F.expr("INTERVAL 1 HOUR")))
            .otherwise(F.array().cast("array<timestamp>")))


def merge_on_grid(symbols: DataFrame, hourly: DataFrame, start: dt.datetime, end: dt.datetime,
                  value_columns: list[str], partitions: int | None = None) -> DataFrame:
    """Left-align ``hourly`` rows onto the dense grid of ``symbols``.

    ``symbols`` has a ``symbol`` column, and may have a later ``start`` for each
    symbol's own grid; ``hourly`` has ``symbol``,
    ``timestamp`` and ``value_columns`` with at most one row per key.  Rows of
    ``hourly`` off the grid (other symbols or hours) are dropped.  The result
    is hash-partitioned by symbol.
    """
    typed = {f.name: f.dataType for f in hourly.schema.fields}
    markers = symbols.select(
        "symbol", F.lit(None).cast("timestamp").alias("timestamp"),
        *[F.lit(None).cast(typed[c]).alias(c) for c in value_columns],
        (F.col("start") if "start" in symbols.columns else F.lit(start)).alias("grid"))
    rows = hourly.where((F.col("timestamp") >= F.lit(start)) & (F.col("timestamp") < F.lit(end))).select(
        "symbol", "timestamp", *value_columns, F.lit(None).cast("timestamp").alias("grid"))
    both = markers.unionByName(rows)
    both = both.repartition(partitions, "symbol") if partitions else both.repartition("symbol")
    expanded = both.select(
        "symbol", *value_columns, F.col("grid").isNotNull().alias("grid"),
        F.explode(F.when(F.col("grid").isNotNull(), grid_hours(F.col("grid"), end))
                  .otherwise(F.array(F.col("timestamp")))).alias("timestamp"))
    merged = expanded.groupBy("symbol", "timestamp").agg(
        F.max("grid").alias("on_grid"),
        *[F.max(c).alias(c) for c in value_columns])
    return merged.where("on_grid").drop("on_grid")
