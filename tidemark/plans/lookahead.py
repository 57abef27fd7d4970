"""Look-ahead audit: earlier values that data of later hours changes.

The panel is planned a second time from only the feed rows known at a past time.  Any
earlier value that differs from the full build can't have been known then, so a backtest
must not trade on it in that hour.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window, functions as F

from tidemark.plans.factors import factor_ranks
from tidemark.plans.panel import plan_panel
from tidemark.schemas import PANEL_SCHEMA
from tidemark.sources.feeds import candles

KEYS = ("symbol", "timestamp")
RANKS = ("mom_rank", "funding_rank")
TOLERANCE = 1e-12


def median_day(feeds: DataFrame) -> dt.datetime | None:
    """00:00 of the day that holds the median candle, the earlier of two middle ones.

    Candles are counted per day, so only one row per day is put in order.
    """
    days = candles(feeds).groupBy(F.date_trunc("day", "timestamp").alias("day")).agg(F.count("*").alias("rows"))
    so_far = F.sum("rows").over(Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0))
    total = F.sum("rows").over(Window.partitionBy())
    return days.select("day", (so_far * 2 >= total).alias("reached")).where("reached").agg(F.min("day")).first()[0]


def _with_ranks(panel: DataFrame, before: Column) -> DataFrame:
    ranks = factor_ranks(panel).select(*KEYS, *RANKS).where(F.col("timestamp") < before)
    return panel.where(F.col("timestamp") < before).join(ranks, list(KEYS), "left")


def _differs(name: str, kind: str) -> Column:
    now, then = F.col(f"now.{name}"), F.col(f"then.{name}")
    if kind != "double":
        return ~now.eqNullSafe(then)
    apart = F.abs(now - then) > TOLERANCE * F.greatest(F.abs(now), F.abs(then))
    return (now.isNull() != then.isNull()) | F.coalesce(apart, F.lit(False))


def changed_values(full: DataFrame, past: DataFrame, before: dt.datetime | None) -> DataFrame:
    """Per panel column and factor rank: rows of ``past`` earlier than ``before``, how many of
    them have another value in ``full``, and the first such hour."""
    limit = F.lit(before).cast("timestamp")
    kinds = {f.name: f.dataType.simpleString() for f in PANEL_SCHEMA.fields if f.name not in KEYS}
    kinds |= dict.fromkeys(RANKS, "double")
    both = _with_ranks(full, limit).alias("now").join(_with_ranks(past, limit).alias("then"), list(KEYS))
    flags = both.select("timestamp", *[_differs(name, kind).alias(name) for name, kind in kinds.items()])
    counts = flags.agg(
        F.count("*").alias("compared"), *[F.count_if(name).alias(f"{name}_changed") for name in kinds],
        *[F.min(F.when(F.col(name), F.col("timestamp"))).alias(f"{name}_first") for name in kinds])
    return counts.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("column_name"), F.col("compared").alias("compared_rows"),
                 F.col(f"{name}_changed").alias("changed_rows"), F.col(f"{name}_first").alias("earliest_change"))
        for name in kinds])))


def lookahead_audit(feeds: DataFrame, universe: DataFrame, before: dt.datetime | None = None) -> DataFrame:
    """Compare the panel from all ``feeds`` with the one known at ``before``, by default the median candle's day."""
    before = before or median_day(feeds)
    full = plan_panel(feeds, universe)
    known = feeds.where(F.col("timestamp") < F.lit(before).cast("timestamp"))
    past = plan_panel(known, universe, end_date=full.end_date)
    return changed_values(full.panel, past.panel, before)
