"""Data-quality flags and reports over candles and the panel."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

OK = "ok"
OHLC_VIOLATION = "ohlc_violation"


def _high_violation(open_: Column, high: Column, low: Column, close: Column) -> Column:
    """High below the largest non-NULL of open, low, close; NULL tests are false."""
    return F.coalesce(high < F.greatest(open_, low, close), F.lit(False))


def _low_violation(open_: Column, high: Column, low: Column, close: Column) -> Column:
    """Low above the smallest non-NULL of open, high, close; NULL tests are false."""
    return F.coalesce(low > F.least(open_, high, close), F.lit(False))


def ohlc_quality(open_="open", high="high", low="low", close="close", volume="volume") -> Column:
    """``ohlc_violation`` when the bar is inconsistent or volume is negative, else ``ok``.

    ``greatest``/``least`` skip NULLs, and a comparison with NULL is not a
    violation, so a bar with missing cells is ``ok`` unless a present cell
    contradicts another.
    """
    o, h, l, c, v = (F.col(x) for x in (open_, high, low, close, volume))
    broken = (_high_violation(o, h, l, c) | _low_violation(o, h, l, c)
              | F.coalesce(h < l, F.lit(False)) | F.coalesce(v < 0, F.lit(False)))
    return F.when(broken, F.lit(OHLC_VIOLATION)).otherwise(F.lit(OK))


def audit_ohlc(panel: DataFrame) -> DataFrame:
    """Per symbol with an active row: counts of active bars whose high is below
    (or low above) the rest of the bar, and whether each count is zero."""
    o, h, l, c = (F.col(x) for x in ("open", "high", "low", "close"))
    stats = panel.where(F.col("is_active")).groupBy("symbol").agg(
        F.count(F.lit(1)).alias("active_rows"),
        F.count_if(_high_violation(o, h, l, c)).alias("high_violations"),
        F.count_if(_low_violation(o, h, l, c)).alias("low_violations"),
    )
    return stats.select(
        "symbol", "active_rows", "high_violations", "low_violations",
        (F.col("high_violations") == 0).alias("high_ok"),
        (F.col("low_violations") == 0).alias("low_ok"),
    )


def empty_symbols(panel: DataFrame) -> DataFrame:
    """Symbols whose ``open`` is NULL on every panel row (they must be rebuilt)."""
    return (panel.groupBy("symbol").agg(F.count("open").alias("opens"))
            .where(F.col("opens") == 0).select("symbol"))


def find_gaps(panel: DataFrame, longer_than: int = 4) -> DataFrame:
    """Runs of missing candles inside the active life longer than ``longer_than`` hours.

    A gap is a maximal run of consecutive hours of one symbol with NULL close
    and ``is_active`` true.  Runs are numbered by the count of rows that break
    them (non-NULL close or inactive) seen so far, then grouped by that number.
    """
    w = Window.partitionBy("symbol").orderBy("timestamp")
    missing = F.col("close").isNull() & F.col("is_active")
    runs = panel.select(
        "symbol", "timestamp", missing.alias("missing"),
        F.sum(F.when(missing, 0).otherwise(1)).over(
            w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("run_id"),
    ).where("missing")
    return (runs.groupBy("symbol", "run_id").agg(
        F.min("timestamp").alias("gap_start"), F.max("timestamp").alias("gap_end"),
        F.count(F.lit(1)).alias("hours"))
        .where(F.col("hours") > longer_than)
        .select("symbol", "gap_start", "gap_end", "hours"))


def audit_integrity(panel: DataFrame) -> DataFrame:
    """Per symbol: rows, duplicate keys, irregular steps between consecutive
    distinct hours, negative volume or open interest, and flagged candles.

    One ordered pass per symbol: a row whose hour equals the previous row's is a
    duplicate key; any other step that is not exactly one hour is irregular.
    """
    w = Window.partitionBy("symbol").orderBy("timestamp")
    previous = F.lag("timestamp").over(w)
    step = F.unix_micros("timestamp") - F.unix_micros(previous)
    flagged = panel.select(
        "symbol", "volume", "open_interest", "data_quality",
        F.coalesce(step == 0, F.lit(False)).alias("repeat"),
        F.coalesce(step != F.lit(3_600_000_000), F.lit(False)).alias("irregular"),
    )
    return flagged.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if("repeat").alias("duplicate_keys"),
        F.count_if(F.col("irregular") & ~F.col("repeat")).alias("irregular_steps"),
        F.count_if(F.col("volume") < 0).alias("negative_volume"),
        F.count_if(F.col("open_interest") < 0).alias("negative_open_interest"),
        F.count_if(F.col("data_quality") == F.lit(OHLC_VIOLATION)).alias("ohlc_violations"),
    )


def fill_gaps(panel: DataFrame) -> DataFrame:
    """Carry the last close through missing candles, with volume 0, marked ``filled``.

    Rows before a symbol's first close stay NULL and unfilled.
    """
    w = Window.partitionBy("symbol").orderBy("timestamp").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    carried = F.last("close", ignorenulls=True).over(w)
    staged = panel.select("symbol", "timestamp", "open", "high", "low", "close", "volume",
                          "dollar_volume", carried.alias("carried"))
    filled = F.col("close").isNull() & F.col("carried").isNotNull()

    def pick(name: str, value: Column) -> Column:
        return F.when(filled, value).otherwise(F.col(name)).alias(name)

    return staged.select(
        "symbol", "timestamp",
        pick("open", F.col("carried")), pick("high", F.col("carried")),
        pick("low", F.col("carried")), pick("close", F.col("carried")),
        pick("volume", F.lit(0.0)), pick("dollar_volume", F.lit(0.0)),
        filled.alias("filled"),
    )
