"""Feed parsing: archive lines to one value per symbol and hour.

All four feeds are parsed in one pass over the decompressed files and reduced in
one aggregate keyed by ``(symbol, hour)``:

* candles (``klines``) and mark prices (``markPrice``): positional CSV, lenient;
  a cell that is not a finite decimal is NULL and a line whose ``open_time`` is
  not an integer (such as a stray header) is dropped;
* funding rates (``fundingRate``) and open interest (``openInterest``): a header
  names the columns; strict, so one bad cell rejects the whole file.

Per ``(symbol, hour)`` and feed the line with the greatest ``(path, line_no)``
wins: the last print of the hour in file order, and a monthly file over a daily
copy of the same day.  The aggregate is partial on the map side, so 5-minute
open-interest rows are reduced to hourly rows before the shuffle.

Rejected and unreadable files travel through the same aggregate as keyed
quarantine rows, so the expensive scan runs once for both outputs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from tidemark.functions.numeric import decimal_cell, integer_cell
from tidemark.functions.timecols import epoch_ms_to_hour, floor_to_hour, parse_utc_seconds
from tidemark.operators.quality import ohlc_quality

CANDLE = "klines"
MARK = "markPrice"
FUNDING = "fundingRate"
OPEN_INTEREST = "openInterest"


def _cells(line: Column) -> Column:
    return F.split(line, ",", -1)


def _field(cells: Column, position: Column) -> Column:
    """1-based header position to the cell text; NULL when absent."""
    return F.get(cells, position - F.lit(1))


# Cell patterns of the strict feeds: an integer, a decimal number, and a time
# written exactly as YYYY-MM-DD HH:MM:SS, on a day that exists.
_INT = r"[+-]?[0-9]+"
_DEC = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
_LEAP_YEAR = r"(?:[0-9]{2}(?:0[48]|[2468][048]|[13579][26])|(?:[02468][048]|[13579][26])00)"
_DAY = (r"(?:[0-9]{4}-(?:(?:0[1-9]|1[0-2])-(?:0[1-9]|1[0-9]|2[0-8])|(?:0[13-9]|1[0-2])-(?:29|30)"
        rf"|(?:0[13578]|1[02])-31)|{_LEAP_YEAR}-02-29)")
_TIME = _DAY + r" (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"


def _repeat(text: Column, times: Column) -> Column:
    """``text`` repeated ``times`` times (a column count)."""
    return F.call_function("repeat", text, times)


def _line_pattern(time_cell: str) -> Column:
    """Per-file regex (without anchors) that a valid data line of a strict feed matches.

    The time column (at 1-based header position ``pos_time``) must hold
    ``time_cell``; the value column (``pos_value``) must be empty or a decimal
    number.  Cells after the time column may be missing, the value included.
    Other cells are free.
    """
    t = F.col("pos_time") - F.lit(1)
    v = F.col("pos_value") - F.lit(1)
    time_first = F.concat(
        _repeat(F.lit("[^,\n]*,"), t), F.lit(time_cell),
        F.lit("(?:"), _repeat(F.lit(",[^,\n]*"), v - t - F.lit(1)), F.lit(f",(?:{_DEC})?(?:,[^\n]*)?|"),
        _repeat(F.lit("(?:,[^,\n]*)?"), v - t - F.lit(1)), F.lit(")"))
    value_first = F.concat(
        _repeat(F.lit("[^,\n]*,"), v), F.lit(f"(?:{_DEC})?"),
        _repeat(F.lit(",[^,\n]*"), t - v - F.lit(1)), F.lit(f",{time_cell}(?:,[^\n]*)?"))
    return F.when(t < v, time_first).otherwise(value_first)


def _time_only_pattern() -> Column:
    """Valid line of an open-interest file without a value column."""
    t = F.col("pos_time") - F.lit(1)
    return F.concat(_repeat(F.lit("[^,\n]*,"), t), F.lit(f"{_TIME}(?:,[^\n]*)?"))


def _all_lines_match(lines: Column, line_pattern: Column) -> Column:
    """True when every line matches: one possessive regex over the file's lines
    joined by newlines, instead of a lambda evaluated per line."""
    pattern = F.concat(F.lit("\\A(?:"), line_pattern, F.lit("\n)*+"), line_pattern, F.lit("\\z"))
    return F.regexp_like(F.array_join(lines, "\n"), pattern)


def prepare_files(files: DataFrame) -> DataFrame:
    """Per-file header positions, data lines and the strict-parse verdict.

    Adds ``pos_time``/``pos_value`` (1-based header positions of the time and
    value columns, 0 when absent), ``data_lines`` with their ``first_line_no``,
    and ``rejection``: NULL for an accepted file, else the reason.  Unreadable
    archives keep their scan error as the rejection.
    """
    feed = F.col("feed")
    header = _cells(F.get(F.col("lines"), 0))
    time_name = F.when(feed == FUNDING, F.lit("calc_time")).when(feed == OPEN_INTEREST, F.lit("create_time"))
    value_name = (F.when(feed == FUNDING, F.lit("last_funding_rate"))
                  .when(feed == OPEN_INTEREST, F.lit("sum_open_interest_value")))
    has_header = feed.isin(FUNDING, OPEN_INTEREST)
    staged = files.select(
        "file_id", "path", "feed", "symbol", "lines", "error",
        F.coalesce(F.array_position(header, time_name), F.lit(0)).cast("int").alias("pos_time"),
        F.coalesce(F.array_position(header, value_name), F.lit(0)).cast("int").alias("pos_value"),
    )
    size = F.size(F.col("lines"))
    data_lines = F.when(has_header,
                        F.when(size >= 2, F.slice(F.col("lines"), 2, size - 1))
                        .otherwise(F.array().cast("array<string>"))).otherwise(F.col("lines"))
    has_data = F.size(data_lines) > 0
    missing_columns = (F.col("pos_time") == 0) | (F.col("pos_value") == 0)
    funding_reject = (F.when(has_data & missing_columns,
                             F.lit("funding file header lacks calc_time or last_funding_rate"))
                      .when(has_data & ~_all_lines_match(data_lines, _line_pattern(_INT)),
                            F.lit("funding file has a bad calc_time or rate cell")))
    interest_columns = (F.col("pos_time") > 0) & (F.col("pos_value") > 0)
    interest_reject = (
        F.when(has_data & interest_columns & ~_all_lines_match(data_lines, _line_pattern(_TIME)),
               F.lit("open-interest file has a bad create_time or value cell"))
        .when(has_data & (F.col("pos_time") > 0) & (F.col("pos_value") == 0)
              & ~_all_lines_match(data_lines, _time_only_pattern()),
              F.lit("open-interest file has a bad create_time cell")))
    rejection = (F.when(F.col("error").isNotNull(), F.col("error"))
                 .when(feed == FUNDING, funding_reject)
                 .when(feed == OPEN_INTEREST, interest_reject))
    return staged.select(
        "file_id", "path", "feed", "symbol", "pos_time", "pos_value",
        F.when(F.col("error").isNull(), data_lines).alias("data_lines"),
        F.when(has_header, F.lit(2)).otherwise(F.lit(1)).alias("first_line_no"),
        rejection.alias("rejection"),
    )


def _feed_rows(prepared: DataFrame) -> DataFrame:
    """One generated row per data line of an accepted file, plus one marker row
    per rejected file.

    A single ``posexplode`` serves both, so the decompressed files are read by
    one branch of the plan, and no filter on a per-file verdict sits below the
    explode (a pushed-down filter would re-split whole files once per line).
    Parsing is staged (split once, pick cells, cast each once, then range
    checks) so no per-line work is repeated.
    """
    accepted = F.col("rejection").isNull()
    no_time_column = (F.col("feed") == OPEN_INTEREST) & (F.col("pos_time") == 0)
    items = (F.when(accepted, F.when(no_time_column, F.array().cast("array<string>"))
                    .otherwise(F.col("data_lines")))
             .otherwise(F.array(F.lit(None).cast("string"))))
    exploded = prepared.select(
        "file_id", "path", "feed", "symbol", "pos_time", "pos_value", "first_line_no", "rejection",
        F.posexplode(items).alias("pos", "line"))
    # Tied to the exploded position, so a filter on the quarantine key is never
    # pushed below the explode into the per-file expressions.
    rejected = F.col("rejection").isNotNull() & F.col("pos").isNotNull()
    split = exploded.select(
        "symbol", "path", "feed", "pos_time", "pos_value",
        F.when(~rejected, F.col("pos") + F.col("first_line_no")).cast("int").alias("line_no"),
        F.when(rejected, F.col("file_id")).alias("quarantine_file"),
        F.when(rejected, F.struct(F.col("path").alias("rejected_path"), F.col("feed").alias("rejected_feed"),
                                  F.col("rejection"))).alias("rejected"),
        _cells(F.col("line")).alias("cells"))
    feed = F.col("feed")
    cells = F.col("cells")
    positional = feed.isin(CANDLE, MARK)
    candle = feed == CANDLE
    picked = split.select(
        "symbol", "path", "feed", "line_no", "quarantine_file", "rejected",
        F.when(positional, F.get(cells, 0)).otherwise(_field(cells, F.col("pos_time"))).alias("time_text"),
        *[F.when(candle, F.get(cells, i)).alias(f"c{i}") for i in (1, 2, 3, 4, 5, 7)],
        F.when(feed == MARK, F.get(cells, 4)).otherwise(_field(cells, F.col("pos_value"))).alias("value_text"))
    typed = picked.select(
        "symbol", "path", "feed", "line_no", "quarantine_file", "rejected",
        F.when(feed == OPEN_INTEREST, parse_utc_seconds(F.col("time_text"), checked=True)).alias("time_value"),
        F.when(feed != OPEN_INTEREST, integer_cell(F.col("time_text"))).alias("epoch_ms"),
        *[decimal_cell(F.col(f"c{i}")).alias(f"c{i}") for i in (1, 2, 3, 4, 5, 7)],
        decimal_cell(F.col("value_text")).alias("value"))
    timestamp = F.when(feed == OPEN_INTEREST, floor_to_hour(F.col("time_value"))) \
        .when(feed.isin(CANDLE, MARK, FUNDING), epoch_ms_to_hour(F.col("epoch_ms")))
    rows = typed.select(
        "symbol",
        F.when(F.col("quarantine_file").isNull(), feed).alias("feed"),
        F.when(F.col("quarantine_file").isNull(), F.col("path")).alias("path"),
        "line_no",
        F.when(F.col("quarantine_file").isNull(), timestamp).alias("timestamp"),
        F.col("c1").alias("open"), F.col("c2").alias("high"), F.col("c3").alias("low"),
        F.col("c4").alias("close"), F.col("c5").alias("volume"), F.col("c7").alias("quote_volume"),
        F.when(feed == FUNDING, F.col("value")).alias("funding_rate"),
        F.when(feed == MARK, F.col("value")).alias("mark_price"),
        F.when(feed == OPEN_INTEREST, F.col("value")).alias("open_interest"),
        "quarantine_file", "rejected")
    # Lines without a readable time are not filtered here: a filter would be
    # pushed down through the staged projections and inline every per-line
    # expression into its condition.  They form NULL-hour groups in the
    # aggregate instead, which :func:`hourly_feeds` drops.
    return rows


def feed_rows(prepared: DataFrame) -> DataFrame:
    """Typed line rows (with their ``(path, line_no)`` order) and quarantine markers."""
    return _feed_rows(prepared)


def winning_lines(rows: DataFrame) -> DataFrame:
    """Keep, per ``(symbol, hour, feed)``, only the line with the greatest
    ``(path, line_no)``, with its order key, so partial results (stream batches,
    refresh inputs) can be merged again later.  Merging is associative and
    idempotent: a file seen twice changes nothing."""
    keys = ["symbol", "timestamp", "feed", "quarantine_file"]
    values = [c for c in rows.columns if c not in keys]
    best = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), F.struct("path", "line_no")).alias("w"))
    return best.select(*keys, "w.*")


def reduce_feed_rows(rows: DataFrame) -> DataFrame:
    """The feed-table aggregate over line rows (or over :func:`winning_lines`)."""
    order = F.struct("path", "line_no")

    def latest(value: Column, feed_name: str) -> Column:
        return F.max_by(value, F.when(F.col("feed") == feed_name, order))

    return rows.groupBy("symbol", "timestamp", "quarantine_file").agg(
        latest(F.struct("open", "high", "low", "close", "volume", "quote_volume"), CANDLE).alias("candle"),
        latest(F.col("funding_rate"), FUNDING).alias("funding_rate"),
        latest(F.col("mark_price"), MARK).alias("mark_price"),
        latest(F.col("open_interest"), OPEN_INTEREST).alias("open_interest"),
        F.max(F.col("feed") == CANDLE).alias("has_candle"),
        F.max(F.col("feed") == FUNDING).alias("has_funding"),
        F.max(F.col("feed") == MARK).alias("has_mark"),
        F.max(F.col("feed") == OPEN_INTEREST).alias("has_open_interest"),
        F.max("rejected").alias("rejected"),
    )


def feed_table(prepared: DataFrame) -> DataFrame:
    """One aggregate for all feeds and the quarantine.

    Rows with NULL ``quarantine_file`` are hourly feed rows keyed by
    ``(symbol, timestamp)``; the others are rejected files keyed by file id.
    """
    return reduce_feed_rows(_feed_rows(prepared))


def hourly_feeds(table: DataFrame) -> DataFrame:
    """Hourly rows of the feed table: one per ``(symbol, timestamp)`` with any feed."""
    return (table.where(F.col("quarantine_file").isNull() & F.col("timestamp").isNotNull())
            .drop("quarantine_file", "rejected"))


def candles(table: DataFrame) -> DataFrame:
    """``symbol, timestamp, open, high, low, close, volume, data_quality``."""
    rows = hourly_feeds(table).where(F.col("has_candle")).select("symbol", "timestamp", "candle.*")
    return rows.select("symbol", "timestamp", "open", "high", "low", "close", "volume",
                       ohlc_quality("open", "high", "low", "close", "volume").alias("data_quality"))


def funding_rates(table: DataFrame) -> DataFrame:
    """``symbol, timestamp, funding_rate``."""
    return hourly_feeds(table).where(F.col("has_funding")).select("symbol", "timestamp", "funding_rate")


def mark_prices(table: DataFrame) -> DataFrame:
    """``symbol, timestamp, mark_price``."""
    return hourly_feeds(table).where(F.col("has_mark")).select("symbol", "timestamp", "mark_price")


def open_interest(table: DataFrame) -> DataFrame:
    """``symbol, timestamp, open_interest`` (USD notional)."""
    return (hourly_feeds(table).where(F.col("has_open_interest"))
            .select("symbol", "timestamp", "open_interest"))


def quarantine(table: DataFrame) -> DataFrame:
    """Rejected archives: ``file_id, path, feed, symbol, error``."""
    return table.where(F.col("quarantine_file").isNotNull()).select(
        F.col("quarantine_file").alias("file_id"), F.col("rejected.rejected_path").alias("path"),
        F.col("rejected.rejected_feed").alias("feed"), "symbol",
        F.col("rejected.rejection").alias("error"))
