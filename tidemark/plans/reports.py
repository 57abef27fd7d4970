"""Reports over a built panel: content fingerprint, listing screen, quality scorecard."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from tidemark.functions.hashing import row_digest
from tidemark.functions.numeric import safe_ratio
from tidemark.operators.quality import OHLC_VIOLATION
from tidemark.schemas import PANEL_COLUMNS
from tidemark.session import utc_datetime
from tidemark.sources.feeds import hourly_feeds


def fingerprint(panel: DataFrame, columns=PANEL_COLUMNS) -> DataFrame:
    """One row: ``rows`` and a hex ``fingerprint`` of all rows and columns.

    Each row gets two 64-bit digests (NULLs distinguished from values); their
    exact decimal sums do not depend on row order, partitioning or cluster
    size.  The hex text is SHA-256 over the row count and both sums.
    """
    first = row_digest(*columns).cast("decimal(38,0)")
    second = F.xxhash64(F.lit("tidemark"), *[F.col(c).isNull() for c in columns],
                        *[F.col(c) for c in reversed(columns)]).cast("decimal(38,0)")
    sums = panel.select(first.alias("a"), second.alias("b")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum("a").alias("a"), F.sum("b").alias("b"))
    text = F.concat_ws(":", F.col("rows").cast("string"), F.coalesce(F.col("a").cast("string"), F.lit("0")),
                       F.coalesce(F.col("b").cast("string"), F.lit("0")))
    return sums.select(F.col("rows").cast("bigint"), F.sha2(text, 256).alias("fingerprint"))


def screen_universe(panel: DataFrame, dimension: DataFrame, listed_before) -> DataFrame:
    """Panel rows of symbols whose listing time is before ``listed_before``.

    A NULL listing time fails; if no symbol passes the result is empty.
    """
    passing = dimension.where(F.col("listing_time") < F.lit(utc_datetime(listed_before))).select("symbol")
    return panel.join(passing, "symbol", "left_semi").select(*panel.columns)


def quality_scorecard(dimension: DataFrame, panel: DataFrame, gaps: DataFrame) -> DataFrame:
    """One data-quality row per dimension symbol; symbols without panel rows get zeros."""
    active = F.col("is_active")
    stats = panel.groupBy("symbol").agg(
        F.count_if(active).alias("active_hours"),
        F.count_if(active & F.col("close").isNull()).alias("missing_candles"),
        F.count_if(F.col("data_quality") == F.lit(OHLC_VIOLATION)).alias("ohlc_violations"),
        F.count_if(active & F.col("mark_price").isNull()).alias("missing_mark"))
    gap_counts = gaps.groupBy("symbol").agg(F.count(F.lit(1)).alias("long_gaps"))
    rows = dimension.select("symbol", "status", "first_trade_time", "last_trade_time") \
        .join(stats, "symbol", "left").join(gap_counts, "symbol", "left")

    def zero(name: str) -> F.Column:
        return F.coalesce(F.col(name), F.lit(0)).cast("bigint").alias(name)

    return rows.select("symbol", "status", "first_trade_time", "last_trade_time",
                       zero("active_hours"), zero("missing_candles"), zero("long_gaps"),
                       zero("ohlc_violations"), zero("missing_mark"))


def restated_rows(before: DataFrame, after: DataFrame, columns=PANEL_COLUMNS) -> DataFrame:
    """Rows that differ between two panels: ``symbol, timestamp, change``.

    ``added`` is only in ``after``, ``removed`` only in ``before``, ``changed``
    differs in any column (NULL equals NULL, floats compared exactly).  One
    full outer join on the key; unchanged rows are dropped.
    """
    values = [c for c in columns if c not in ("symbol", "timestamp")]
    a = before.select("symbol", "timestamp", F.struct(*values).alias("a"), F.lit(True).alias("in_a"))
    b = after.select("symbol", "timestamp", F.struct(*values).alias("b"), F.lit(True).alias("in_b"))
    both = a.join(b, ["symbol", "timestamp"], "full_outer")
    change = (F.when(F.col("in_a").isNull(), F.lit("added"))
              .when(F.col("in_b").isNull(), F.lit("removed"))
              .when(~F.col("a").eqNullSafe(F.col("b")), F.lit("changed")))
    return both.select("symbol", "timestamp", change.alias("change")).where(F.col("change").isNotNull())


def late_archives(archives: DataFrame, late_after_hours: float = 24.0) -> DataFrame:
    """Archives that landed more than ``late_after_hours`` after the end of the
    period they cover.

    The period comes from the file name (``YYYY-MM`` for a monthly file, which
    ends at the next month's start; ``YYYY-MM-DD`` for a daily file, which ends
    at the next midnight UTC).  Reads archive metadata only, never contents.
    Columns: ``file_id, path, feed, symbol, period, period_end, modified_at,
    delay_hours``.
    """
    period = F.regexp_extract("path", r"-([0-9]{4}-[0-9]{2}(?:-[0-9]{2})?)\.zip$", 1)
    start_day = F.try_to_date(F.when(F.length(period) == 7, F.concat(period, F.lit("-01"))).otherwise(period),
                              "yyyy-MM-dd")
    end_day = F.when(F.length(period) == 7, F.add_months(start_day, 1)).otherwise(F.date_add(start_day, 1))
    staged = archives.select(
        "file_id", "path",
        F.get(F.split("path", "/"), 0).alias("feed"), F.get(F.split("path", "/"), 1).alias("symbol"),
        F.nullif(period, F.lit("")).alias("period"), "modified_at", end_day.alias("_end_day"))
    with_end = staged.select(
        "*", F.timestamp_seconds(F.unix_date("_end_day").cast("bigint") * F.lit(86400)).alias("period_end"))
    delay = (F.unix_micros("modified_at") - F.unix_micros("period_end")) / F.lit(3_600_000_000.0)
    return (with_end.where(F.col("period").isNotNull() & F.col("period_end").isNotNull())
            .select("file_id", "path", "feed", "symbol", "period", "period_end", "modified_at",
                    delay.alias("delay_hours"))
            .where(F.col("delay_hours") > F.lit(float(late_after_hours))))


def funding_schedule_changes(funding: DataFrame) -> DataFrame:
    """Hours where a symbol's observed funding interval changes.

    ``funding`` holds one row per symbol and payment hour.  The interval is the
    time since the symbol's previous payment; a row is reported when it differs
    from the previous interval (for example 8 h to 4 h; a missing payment shows
    up as a longer interval).  Columns: ``symbol, timestamp,
    previous_interval_hours, interval_hours``.
    """
    from pyspark.sql import Window

    w = Window.partitionBy("symbol").orderBy("timestamp")
    hours = (F.unix_micros("timestamp") - F.unix_micros(F.lag("timestamp").over(w))) / F.lit(3_600_000_000.0)
    intervals = funding.select("symbol", "timestamp", hours.alias("interval_hours"))
    changes = intervals.select("symbol", "timestamp", "interval_hours",
                               F.lag("interval_hours").over(w).alias("previous_interval_hours"))
    return (changes.where(F.col("previous_interval_hours").isNotNull()
                          & (F.col("interval_hours") != F.col("previous_interval_hours")))
            .select("symbol", "timestamp", "previous_interval_hours", "interval_hours"))


# Reference SQL (DuckDB) for the late-archive report over the view archives,
# with archives counted late after 24 hours.
LATE_ARCHIVES_SQL = r"""
WITH named AS (
    SELECT file_id, path, split_part(path, '/', 1) AS feed, split_part(path, '/', 2) AS symbol,
           nullif(regexp_extract(path, '-([0-9]{4}-[0-9]{2}(-[0-9]{2})?)\.zip$', 1), '') AS period,
           modified_at
    FROM archives
),
ends AS (
    SELECT *, CASE WHEN length(period) = 7
                   THEN try_strptime(period || '-01', '%Y-%m-%d') + INTERVAL 1 MONTH
                   ELSE try_strptime(period, '%Y-%m-%d') + INTERVAL 1 DAY END AS period_end
    FROM named WHERE period IS NOT NULL
)
SELECT file_id, path, feed, symbol, period, period_end, modified_at,
       (epoch_us(modified_at) - epoch_us(period_end)) / 3600000000.0 AS delay_hours
FROM ends
WHERE period_end IS NOT NULL AND (epoch_us(modified_at) - epoch_us(period_end)) / 3600000000.0 > 24
"""


def coverage_matrix(panel: DataFrame, feeds: DataFrame) -> DataFrame:
    """``symbol, day, candle_hours, mark_price_hours, open_interest_hours`` of every panel day.

    ``feeds`` is the hourly feed table; values carried forward in the panel don't count.
    """
    own = hourly_feeds(feeds).select("symbol", "timestamp", "has_candle", F.col("mark_price").alias("mark"),
                                     F.col("open_interest").alias("interest"))
    hours = panel.select("symbol", "timestamp").join(own, ["symbol", "timestamp"], "left")
    return hours.groupBy("symbol", F.to_date("timestamp").alias("day")).agg(
        F.count_if(F.col("has_candle")).alias("candle_hours"),
        F.count("mark").alias("mark_price_hours"), F.count("interest").alias("open_interest_hours"))


def daily_bars(panel: DataFrame) -> DataFrame:
    """Daily open, high, low, close, sums, funding paid and last mark price and open interest.

    ``panel`` needs ``paid_funding_rate``, the rate in payment hours only.  Null values
    are skipped; a day without any value is null.  ``ret_1d`` compares with the
    previous day's close.
    """
    time = F.col("timestamp")
    days = panel.groupBy("symbol", F.to_date("timestamp").alias("day")).agg(
        F.min_by("open", F.when(F.col("open").isNotNull(), time)).alias("open"),
        F.max("high").alias("high"), F.min("low").alias("low"),
        F.max_by("close", F.when(F.col("close").isNotNull(), time)).alias("close"),
        F.sum("volume").alias("volume"), F.sum("dollar_volume").alias("dollar_volume"),
        F.sum("paid_funding_rate").alias("funding_paid"),
        F.max_by("mark_price", time).alias("mark_price"), F.max_by("open_interest", time).alias("open_interest"),
        F.max("is_active").alias("is_active"))
    before = F.lag("close").over(Window.partitionBy("symbol").orderBy("day"))
    return days.withColumn("ret_1d", safe_ratio(F.col("close"), before) - 1)


def liquid_universe(panel: DataFrame, size: int) -> DataFrame:
    """For each month after one with panel rows, the ``size`` symbols most traded in the month before."""
    traded = (panel.groupBy(F.add_months(F.trunc("timestamp", "month"), 1).alias("month"), "symbol")
              .agg(F.sum("dollar_volume").alias("prior_dollar_volume")).where("prior_dollar_volume > 0"))
    rank = F.row_number().over(Window.partitionBy("month").orderBy(F.desc("prior_dollar_volume"), "symbol"))
    return traded.withColumn("liquidity_rank", rank).where(F.col("liquidity_rank") <= size).select(
        "month", "symbol", "liquidity_rank", "prior_dollar_volume")
