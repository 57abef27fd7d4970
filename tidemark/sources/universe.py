"""Instrument list: text lines to the distinct set of requested symbols."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def read_universe(lines: DataFrame, line: str = "line") -> DataFrame:
    """Distinct symbols of an instrument list.

    Lines split at runs of commas and white space: ASCII space, tab, line
    feed, vertical tab, form feed, carriage return, the information separators
    U+001C-U+001F, next line U+0085 and every Unicode space separator.  Empty tokens and tokens starting with ``#``
    are dropped; other tokens on the same line stay.  Case is kept.
    """
    tokens = lines.select(F.explode(F.split(F.col(line), r"[,\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+", -1)).alias("symbol"))
    return (tokens.where((F.col("symbol") != F.lit("")) & ~F.col("symbol").startswith("#"))
            .distinct())


def limit_universe(universe: DataFrame, max_symbols: int | None = None) -> DataFrame:
    """The first ``max_symbols`` symbols in sort order; all when ``None``."""
    if max_symbols is None:
        return universe
    return universe.orderBy("symbol").limit(int(max_symbols))
