"""Keep the hourly panel current while archives arrive as a stream.

Each micro-batch of archive rows (``file_id, path, modified_at, length,
content``) is handled in ``foreachBatch``:

1. decompress and parse the batch's files; store, per symbol, hour and feed, the
   winning line with its ``(path, line_no)`` order key, plus quarantine rows for
   rejected files;
2. find the first hour that the batch changes for each symbol, and restate the
   panel from there to the end of the grid.  All that earlier hours contribute is
   in one stored panel row, the one before the restated span: its price, its
   carried-forward values and the last trade so far.  So a new day reads only the
   newest lines, and a late file reads the lines from its first hour on;
3. append a commit record ``(batch_id, attempt, end_date)``.

A span starts one hour early, because the forward columns of a row look one hour
ahead, and right after the last trade before it, because later trades turn the
quiet hours in between active.

Readers only see committed attempts, and a batch that was committed is not handled
again, so a restart neither loses nor doubles files.  The winning-line merge is
associative and idempotent: a file seen twice changes nothing.  Of a symbol's hour
the newest restatement counts.  After the whole store has been read the panel
equals a batch build with the same parameters and end date.

:meth:`PanelStream.compact` merges lines, panel and quarantine into one copy and
starts a new generation of batches, so reads depend on the data and not on the
number of batches before it.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window, functions as F

from tidemark.operators.grid import HOUR, merge_on_grid
from tidemark.operators.timeseries import running
from tidemark.plans.panel import (
    DEFAULT_START, PANEL_VALUES, finish_panel, grid_end, hourly_values, kept_symbols, latest_candle_date,
)
from tidemark.schemas import PANEL_SCHEMA
from tidemark.session import materialize, utc_date, utc_datetime
from tidemark.sources.archives import scan_archive_files
from tidemark.sources.feeds import feed_rows, prepare_files, quarantine, reduce_feed_rows, winning_lines
from tidemark.sources.store import _write_parquet

BUCKETS = 16
BASE = -1
_QUARANTINE = "file_id bigint, path string, feed string, symbol string, error string"
_PANEL = PANEL_SCHEMA.fieldNames()


def symbol_bucket(symbol: Column) -> Column:
    """Hash bucket of a symbol; stored lines are partitioned by it and by month."""
    return F.pmod(F.xxhash64(symbol), F.lit(BUCKETS)).cast("int")


def month_number(timestamp: Column) -> Column:
    """Months since year 0, and -1 for a line without a readable hour."""
    return F.coalesce(F.year(timestamp) * 12 + F.month(timestamp), F.lit(-1)).cast("int")


@dataclass
class History:
    """The newest compaction (``generation, path, batch_id, end_date``, or None), the folder
    of the batches after it, and their commit records (``batch_id, attempt, end_date``)."""

    base: Row | None
    folder: str
    batches: list[Row]

    @property
    def last(self) -> Row | None:
        """The last committed batch, compacted ones included."""
        return self.batches[-1] if self.batches else self.base


class PanelStream:
    """Stateful panel maintenance over a stream of archive rows.

    ``state_root`` is a folder on shared storage that holds the stored lines,
    quarantine, restated panel rows and commit records.  ``universe`` is the
    static set of requested symbols.  Pass ``end_date`` to fix the grid; without
    it the grid ends on the latest candle date seen so far, and every kept
    symbol gets the new hours when that date moves.
    """

    def __init__(self, spark: SparkSession, universe: DataFrame, state_root: str,
                 start=DEFAULT_START, end_date=None):
        self.spark = spark
        self.universe = universe.select("symbol")
        self.root = state_root.rstrip("/")
        self.grid_start = utc_datetime(start)
        self.end_date = None if end_date is None else utc_date(end_date)

    # Stored state ------------------------------------------------------------

    def _read(self, path: str, **options) -> DataFrame | None:
        """Stored rows; None before anything was written.

        Only a missing folder, or one without any data file, means that.  Every
        other failure is raised, so a batch never goes on without its history.
        """
        try:
            return self.spark.read.options(**options).parquet(f"{self.root}/{path}")
        except AnalysisException as error:
            if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                return None
            raise

    def _history(self) -> History:
        """What is committed now: the newest compaction and the batches since."""
        bases = self._read("bases", recursiveFileLookup=True)
        base = None if bases is None else bases.orderBy(F.desc("generation")).first()
        folder = f"batches/generation_{base.generation if base else 0:06d}"
        commits = self._read(f"{folder}/commits", recursiveFileLookup=True)
        batches = sorted(commits.collect()) if commits is not None else []  # a small row per batch since then
        if base is None and not batches and self._read("lines") is not None:
            raise ValueError(f"{self.root} holds lines of an older layout; start from an empty folder")
        return History(base, folder, batches)

    def _stored(self, kind: str, history: History | None = None) -> DataFrame | None:
        """Committed rows of one kind with their ``batch_id``: the compacted ones and those since."""
        history = history or self._history()
        rows = self._read(f"{history.folder}/{kind}") if history.batches else None
        if rows is not None:
            rows = rows.where(F.col("attempt").isin([x.attempt for x in history.batches])).drop("attempt")
        merged = self._read(f"{history.base.path}/{kind}") if history.base else None
        if merged is None:
            return rows
        merged = merged.withColumn("batch_id", F.lit(BASE).cast("int"))
        return merged if rows is None else merged.unionByName(rows)

    def lines(self) -> DataFrame | None:
        """All committed winning lines (the merged state of every batch)."""
        rows = self._stored("lines")
        return None if rows is None else rows.drop("batch_id")

    def quarantine(self) -> DataFrame:
        """Every archive rejected so far: ``file_id, path, feed, symbol, error``."""
        rows = self._stored("quarantine")
        return self.spark.createDataFrame([], _QUARANTINE) if rows is None else \
            rows.drop("batch_id").dropDuplicates(["file_id"])

    def _current(self, history: History | None = None) -> DataFrame:
        """The panel with ``last_trade``, the latest hour with volume so far, and ``month``.

        A stored row counts unless a later batch restated its hour.  The spans say
        from which hour each batch restated a symbol, a row per batch and symbol.
        """
        history = history or self._history()
        rows = self._stored("panel", history)
        if rows is None:
            return self.spark.createDataFrame([], PANEL_SCHEMA).withColumns(
                {"last_trade": F.lit(None).cast("timestamp"), "month": F.lit(None).cast("int")})
        spans = self._stored("spans", history)
        if spans is None:
            return rows.drop("batch_id")
        later = Window.partitionBy("symbol").orderBy(F.desc("batch_id")).rowsBetween(Window.unboundedPreceding, -1)
        everything = spans.select("symbol", "from_hour", F.col("batch_id").cast("int")).unionByName(
            spans.select("symbol", F.lit(None).cast("timestamp").alias("from_hour"),
                         F.lit(BASE).cast("int").alias("batch_id")).distinct())
        cuts = everything.select("symbol", "batch_id", F.min("from_hour").over(later).alias("cut"))
        return (rows.join(cuts, ["symbol", "batch_id"], "left")
                .where(F.col("cut").isNull() | (F.col("timestamp") < F.col("cut"))).drop("batch_id", "cut"))

    def panel(self) -> DataFrame:
        """The current panel."""
        return self._current().select(*_PANEL)

    def compact(self) -> str:
        """Merge all stored lines, panel rows and quarantine into one copy; return its path.

        Later batches and reads use that copy and the batches after it.  Call it between
        micro-batches.  Older folders stay and are no longer read.
        """
        history = self._history()
        if history.last is None:
            raise ValueError("nothing committed yet")
        path = f"compacted/{uuid.uuid4().hex}"
        self._write_lines(winning_lines(self.lines().drop("bucket", "month")), f"{path}/lines")
        _write_parquet(self._current().repartitionByRange("month", "symbol").sortWithinPartitions("symbol", "timestamp"),
                       f"{self.root}/{path}/panel", partition_by=["month"])
        _write_parquet(self.quarantine(), f"{self.root}/{path}/quarantine")
        generation = history.base.generation + 1 if history.base else 1
        record = self.spark.createDataFrame([(generation, path, history.last.batch_id, history.last.end_date)],
                                            "generation int, path string, batch_id bigint, end_date date")
        _write_parquet(record, f"{self.root}/bases/{uuid.uuid4().hex}")
        return f"{self.root}/{path}"

    def _write_lines(self, lines: DataFrame, path: str) -> None:
        keyed = lines.withColumns({"bucket": symbol_bucket(F.col("symbol")), "month": month_number(F.col("timestamp"))})
        _write_parquet(keyed.repartition("month", "bucket").sortWithinPartitions("month", "bucket", "symbol", "timestamp"),
                       f"{self.root}/{path}", partition_by=["month", "bucket"])

    # Batch handling ------------------------------------------------------------

    def _grid_end(self, batch_lines: DataFrame, previous_end: dt.date | None) -> dt.date:
        """The fixed end date, or the latest candle date seen so far.

        Candles only accumulate, so the latest date is the later of the previous
        batch's end date and this batch's latest candle: no stored state is read.
        """
        if self.end_date is not None:
            return self.end_date
        latest = latest_candle_date(reduce_feed_rows(batch_lines), self.universe)
        candidates = [d for d in (latest, previous_end) if d is not None]
        return max(candidates) if candidates else self.grid_start.date()

    @staticmethod
    def _rows_at(panel: DataFrame, hours: DataFrame) -> DataFrame:
        """Rows of the stored panel at ``hours (symbol, timestamp, ...)``, read from those months only."""
        months = [row[0] for row in hours.select(month_number(F.col("timestamp"))).distinct().collect()]
        return panel.where(F.col("month").isin(months)).join(hours, ["symbol", "timestamp"])

    def _lines_since(self, lines: DataFrame, hours: DataFrame) -> DataFrame:
        """Lines of the symbols of ``hours (symbol, since)``, each from its hour on (null: from the start).

        Whole partitions are left out: per bucket, all months before the first one needed.
        """
        needed = hours.groupBy(symbol_bucket(F.col("symbol")).alias("b")).agg(
            F.min(F.coalesce(month_number(F.col("since")), F.lit(-1))).alias("m")).collect()
        wanted = F.lit(False)
        for row in needed:
            wanted = wanted | ((F.col("bucket") == row["b"]) & (F.col("month") >= row["m"]))
        return (lines.where(wanted).join(hours.select("symbol", "since"), "symbol")
                .where(F.col("since").isNull() | (F.col("timestamp") >= F.col("since"))).drop("since", "bucket", "month"))

    def _spans(self, batch_lines: DataFrame, lines: DataFrame, panel: DataFrame, end: dt.datetime,
               previous_end: dt.datetime | None) -> DataFrame:
        """``symbol, from_hour, before``: what to restate, and the panel row before it (null: none)."""
        on_grid = F.col("timestamp").between(F.lit(self.grid_start), F.lit(end - HOUR))
        changed = (batch_lines.where("quarantine_file is null").join(self.universe, "symbol", "left_semi")
                   .groupBy("symbol").agg(F.min(F.when(on_grid, F.col("timestamp"))).alias("hour")))
        known = self._rows_at(panel, self.universe.withColumn("timestamp", F.lit((previous_end or self.grid_start) - HOUR)))
        known = materialize(known.select("symbol"), "known")
        if previous_end is not None and previous_end < end:
            moved = known.select("symbol", F.lit(previous_end).alias("hour"))
            changed = changed.unionByName(moved).groupBy("symbol").agg(F.min("hour").alias("hour"))
        changed = materialize(changed.join(known.withColumn("known", F.lit(True)), "symbol", "left")
                              .where(F.col("known").isNull() | F.col("hour").isNotNull()), "changed")

        # Symbols without a stored panel are built from their first line.
        fresh = changed.where("known is null").select(
            "symbol", F.lit(self.grid_start).alias("from_hour"), F.lit(None).cast("timestamp").alias("timestamp"))
        old = changed.where("known")
        traded = (self._lines_since(lines, old.select("symbol", F.col("hour").alias("since")))
                  .where("feed = 'klines' and volume > 0").select("symbol").distinct().withColumn("traded", F.lit(True)))
        late = F.col("hour") < F.lit(previous_end or self.grid_start)
        prior = self._rows_at(panel, old.select("symbol", "hour", (F.col("hour") - F.expr("interval 1 hour")).alias("timestamp")))
        quiet_from = F.when(F.col("traded") | late, F.col("last_trade") + F.expr("interval 1 hour"))
        from_hour = F.greatest(F.least(F.col("hour") - F.expr("interval 1 hour"), quiet_from), F.lit(self.grid_start))
        resumed = (old.join(traded, "symbol", "left").join(prior.select("symbol", "last_trade"), "symbol", "left")
                   .select("symbol", from_hour.alias("from_hour")))
        spans = materialize(resumed.withColumn("timestamp", F.col("from_hour") - F.expr("interval 1 hour"))
                            .unionByName(fresh), "spans")
        before = self._rows_at(panel, spans.where("timestamp is not null").select("symbol", "timestamp")).select(
            "symbol", F.struct("timestamp", "close", "funding_rate", "mark_price", "open_interest", "last_trade").alias("before"))
        return materialize(spans.join(before, "symbol", "left").select("symbol", "from_hour", "before"), "spans")

    def _restate(self, lines: DataFrame, spans: DataFrame, end: dt.datetime) -> DataFrame:
        """Panel rows of each span, with ``last_trade`` and ``month``.

        The row before a span goes first with its stored values, so windows see what
        they would see in the whole series; it is then left out.
        """
        feeds = reduce_feed_rows(self._lines_since(
            lines, spans.select("symbol", F.when(F.col("before").isNotNull(), F.col("from_hour")).alias("since"))))
        trade = F.when(F.col("volume") > 0, F.col("timestamp"))
        hourly = hourly_values(feeds).withColumn("last_trade", trade)
        types = {field.name: field.dataType for field in hourly.schema.fields}
        values = {name: F.col(f"before.{name}") for name in ("timestamp", "close", "funding_rate", "mark_price",
                                                             "open_interest", "last_trade")}
        values["volume"] = F.when(F.col("before.last_trade").isNotNull(), F.lit(1.0))
        first = spans.where("before is not null").select("symbol", *[
            values.get(name, F.lit(None)).cast(types[name]).alias(name) for name in hourly.columns if name != "symbol"])
        kept = spans.where("before is not null").select("symbol").unionByName(
            kept_symbols(spans.where("before is null").select("symbol"), feeds))
        starts = kept.join(spans, "symbol").select("symbol", F.coalesce("before.timestamp", "from_hour").alias("start"))
        merged = merge_on_grid(starts, hourly.unionByName(first), self.grid_start, end, [*PANEL_VALUES, "last_trade"])
        merged = merged.withColumn("last_trade", F.max("last_trade").over(running()))
        restated = finish_panel(merged, keep=("last_trade",)).join(spans.select("symbol", "from_hour"), "symbol")
        return (restated.where(F.col("timestamp") >= F.col("from_hour")).drop("from_hour")
                .withColumn("month", month_number(F.col("timestamp"))))

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Handle one micro-batch (the ``foreachBatch`` callback)."""
        history = self._history()
        if history.last is not None and batch_id <= history.last.batch_id:
            return
        attempt = "a" + uuid.uuid4().hex
        where = f"batch_id={int(batch_id)}/attempt={attempt}"
        self._write_lines(winning_lines(feed_rows(prepare_files(scan_archive_files(batch)))), f"{history.folder}/lines/{where}")
        batch_lines = self.spark.read.parquet(f"{self.root}/{history.folder}/lines/{where}")
        _write_parquet(quarantine(reduce_feed_rows(batch_lines.drop("bucket", "month"))),
                       f"{self.root}/{history.folder}/quarantine/{where}")

        stored = self._stored("lines", history)
        lines = batch_lines if stored is None else batch_lines.unionByName(stored.drop("batch_id"))
        previous_end = history.last.end_date if history.last else None
        end_day = self._grid_end(batch_lines.drop("bucket", "month"), previous_end)
        end = grid_end(end_day)
        spans = self._spans(batch_lines, lines, self._current(history), end,
                            None if previous_end is None else grid_end(previous_end))
        _write_parquet(self._restate(lines, spans, end).repartition("month").sortWithinPartitions("symbol", "timestamp"),
                       f"{self.root}/{history.folder}/panel/{where}", partition_by=["month"])
        _write_parquet(spans.select("symbol", "from_hour"), f"{self.root}/{history.folder}/spans/{where}")
        commit = self.spark.createDataFrame([(int(batch_id), attempt, end_day)],
                                            "batch_id bigint, attempt string, end_date date")
        _write_parquet(commit, f"{self.root}/{history.folder}/commits/commit_{int(batch_id):012d}_{attempt}")

    def start(self, archives_stream: DataFrame, checkpoint_location: str, trigger: dict | None = None):
        """Start the streaming query over ``archives_stream``; returns the query."""
        writer = (archives_stream.writeStream.foreachBatch(self.process_batch)
                  .option("checkpointLocation", checkpoint_location))
        if trigger:
            writer = writer.trigger(**trigger)
        return writer.start()
