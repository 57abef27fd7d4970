"""Archive coverage plan: which monthly or daily archive each symbol and feed
needs up to an end date, and whether the store has it.

A month uses its monthly file when present (non-empty), otherwise one daily
file per day of the month up to the end date.  Open interest is daily only.
The calendar is generated with ``sequence`` per symbol and feed, so the plan
is distributed and grows with symbols times days, never through the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, functions as F

from tidemark.session import utc_date

MONTHLY_FEEDS = ("klines", "markPrice", "fundingRate")


def latest_daily_file_date(archives: DataFrame) -> dt.date | None:
    """The greatest ``YYYY-MM-DD`` in any daily file name (reads paths only)."""
    text = F.nullif(F.regexp_extract("path", r"-([0-9]{4}-[0-9]{2}-[0-9]{2})\.zip$", 1), F.lit(""))
    day = F.try_to_date(text, "yyyy-MM-dd")
    return archives.select(day.alias("d")).agg(F.max("d").alias("d")).first()["d"]


def _path(feed, symbol, period) -> F.Column:
    kind = F.when(feed == "fundingRate", F.lit("fundingRate")).when(feed == "openInterest", F.lit("metrics")) \
        .otherwise(F.lit("1h"))
    return F.concat_ws("", feed, F.lit("/"), symbol, F.lit("/"), symbol, F.lit("-"), kind, F.lit("-"),
                       period, F.lit(".zip"))


def plan_archives(universe: DataFrame, archives: DataFrame, start=dt.date(2022, 1, 1),
                  end_date=None) -> DataFrame:
    """``symbol, feed, period, granularity, path, present`` for every needed file."""
    start_day = utc_date(start)
    end_day = utc_date(end_date) if end_date is not None else latest_daily_file_date(archives)
    schema = "symbol string, feed string, period string, granularity string, path string, present boolean"
    if end_day is None or end_day < start_day:
        return universe.sparkSession.createDataFrame([], schema)
    present = archives.where(F.col("length") > 0).select("path").distinct().withColumn("present", F.lit(True))
    first_month = dt.date(start_day.year, start_day.month, 1)
    months = F.sequence(F.lit(first_month), F.lit(end_day), F.expr("INTERVAL 1 MONTH"))
    symbols = universe.select("symbol")
    monthly = symbols.select(
        "symbol", F.explode(F.array(*[F.lit(f) for f in MONTHLY_FEEDS])).alias("feed")
    ).select("symbol", "feed", F.explode(months).alias("month"))
    monthly = monthly.select(
        "symbol", "feed", "month", F.date_format("month", "yyyy-MM").alias("period"),
    ).withColumn("path", _path(F.col("feed"), F.col("symbol"), F.col("period")))
    monthly = monthly.join(present, "path", "left")
    have_month = F.coalesce(F.col("present"), F.lit(False))
    monthly_rows = monthly.where(have_month).select(
        "symbol", "feed", "period", F.lit("monthly").alias("granularity"), "path", F.lit(True).alias("present"))
    month_end = F.least(F.last_day("month"), F.lit(end_day))
    month_begin = F.greatest(F.col("month"), F.lit(start_day))
    daily = monthly.where(~have_month).select(
        "symbol", "feed", F.explode(F.sequence(month_begin, month_end, F.expr("INTERVAL 1 DAY"))).alias("day"))
    interest = symbols.select(
        "symbol", F.lit("openInterest").alias("feed"),
        F.explode(F.sequence(F.lit(start_day), F.lit(end_day), F.expr("INTERVAL 1 DAY"))).alias("day"))
    days = daily.unionByName(interest).select(
        "symbol", "feed", F.date_format("day", "yyyy-MM-dd").alias("period"))
    days = days.withColumn("path", _path(F.col("feed"), F.col("symbol"), F.col("period")))
    daily_rows = days.join(present, "path", "left").select(
        "symbol", "feed", "period", F.lit("daily").alias("granularity"), "path",
        F.coalesce(F.col("present"), F.lit(False)).alias("present"))
    return monthly_rows.unionByName(daily_rows)


# Reference SQL (DuckDB) for the coverage plan over the views universe_lines and
# archives, with the default start 2022-01-01 and the end date taken from the
# greatest day in a daily file name.
COVERAGE_PLAN_SQL = r"""
WITH universe AS (
    SELECT DISTINCT token AS symbol
    FROM (SELECT unnest(regexp_split_to_array(line,
            '[,\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+'))
          AS token FROM universe_lines)
    WHERE token <> '' AND NOT starts_with(token, '#')
),
bounds AS (
    SELECT DATE '2022-01-01' AS start_day,
           max(try_strptime(regexp_extract(path, '-([0-9]{4}-[0-9]{2}-[0-9]{2})\.zip$', 1), '%Y-%m-%d'))::DATE
               AS end_day
    FROM archives
),
present AS (SELECT DISTINCT path FROM archives WHERE length > 0),
feeds AS (SELECT unnest(['klines', 'markPrice', 'fundingRate']) AS feed),
months AS (
    SELECT u.symbol, f.feed, m::DATE AS month, strftime(m, '%Y-%m') AS period,
           f.feed || '/' || u.symbol || '/' || u.symbol || '-' ||
           CASE WHEN f.feed = 'fundingRate' THEN 'fundingRate' ELSE '1h' END || '-' || strftime(m, '%Y-%m') || '.zip'
               AS path
    FROM universe u, feeds f, bounds b,
         generate_series(date_trunc('month', b.start_day), b.end_day, INTERVAL 1 MONTH) AS t(m)
),
monthly AS (
    SELECT m.*, p.path IS NOT NULL AS have FROM months m LEFT JOIN present p USING (path)
),
days AS (
    SELECT m.symbol, m.feed, strftime(d, '%Y-%m-%d') AS period
    FROM monthly m, bounds b,
         generate_series(greatest(m.month, b.start_day), least(last_day(m.month), b.end_day), INTERVAL 1 DAY) AS t(d)
    WHERE NOT m.have
    UNION ALL
    SELECT u.symbol, 'openInterest', strftime(d, '%Y-%m-%d')
    FROM universe u, bounds b, generate_series(b.start_day, b.end_day, INTERVAL 1 DAY) AS t(d)
),
daily AS (
    SELECT d.symbol, d.feed, d.period, 'daily' AS granularity,
           d.feed || '/' || d.symbol || '/' || d.symbol || '-' ||
           CASE WHEN d.feed = 'fundingRate' THEN 'fundingRate' WHEN d.feed = 'openInterest' THEN 'metrics'
                ELSE '1h' END || '-' || d.period || '.zip' AS path
    FROM days d
)
SELECT symbol, feed, period, 'monthly' AS granularity, path, true AS present FROM monthly WHERE have
UNION ALL
SELECT daily.symbol, daily.feed, daily.period, daily.granularity, daily.path, p.path IS NOT NULL AS present
FROM daily LEFT JOIN present p USING (path)
"""
