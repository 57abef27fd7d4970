"""The streaming panel ingest ends equal to a batch build, across a restart."""

from __future__ import annotations

import re

from tests.archive_kit import Store, kline
from tests.test_panel import generate
from tidemark.plans.build import ingest_feeds
from tidemark.plans.panel import plan_panel
from tidemark.plans.reports import restated_rows
from tidemark.schemas import ARCHIVE_SCHEMA
from tidemark.streaming import PanelStream


def test_stream_equals_batch_build(spark, scratch):
    archives_store, *_, symbols = generate(7)
    archives = archives_store.frame(spark)
    uni = spark.createDataFrame([(s,) for s in symbols], "symbol string")
    full = plan_panel(ingest_feeds(archives), uni)
    landing = f"{scratch}/landing"
    rows = sorted(archives_store.rows, key=lambda r: r[0])
    chunks = [rows[i::4] for i in range(4)]
    state = PanelStream(spark, uni, f"{scratch}/state", end_date=full.end_date)

    def land(chunk):
        spark.createDataFrame(chunk, ARCHIVE_SCHEMA).coalesce(1).write.mode("append").parquet(landing)

    def run():
        source = spark.readStream.schema(ARCHIVE_SCHEMA).option("maxFilesPerTrigger", 1).parquet(landing)
        query = state.start(source, f"{scratch}/checkpoint")
        query.processAllAvailable()
        query.stop()

    land(chunks[0])
    land(chunks[1])
    run()
    state.compact()
    land(chunks[2])
    land(chunks[3])
    land(chunks[0])  # the same files again
    run()
    assert restated_rows(full.panel, state.panel()).count() == 0
    assert state.quarantine().count() == 0


def test_stream_without_fixed_end_date(spark, scratch):
    archives_store, *_, symbols = generate(8)
    archives = archives_store.frame(spark)
    uni = spark.createDataFrame([(s,) for s in symbols], "symbol string")
    full = plan_panel(ingest_feeds(archives), uni)
    landing = f"{scratch}/landing"
    rows = sorted(archives_store.rows, key=lambda r: r[0])
    state = PanelStream(spark, uni, f"{scratch}/state")
    for i in range(3):
        spark.createDataFrame(rows[i::3], ARCHIVE_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
    source = spark.readStream.schema(ARCHIVE_SCHEMA).option("maxFilesPerTrigger", 1).parquet(landing)
    query = state.start(source, f"{scratch}/checkpoint")
    query.processAllAvailable()
    query.stop()
    assert restated_rows(full.panel, state.panel()).count() == 0


def test_new_days_read_new_lines_and_compaction_bounds_the_files(spark, scratch, monkeypatch):
    """Days land one by one: a symbol pauses, one resumes, one loses its last trade, one lists late."""
    store = Store()
    volumes = {  # per day, from 2022-01-29; None: no file
        "AAAUSDT": [5, 5, 5, 5, 5, 5], "PAUSEDUSDT": [5, 0, 0, None, 0, 7],
        "FIXEDUSDT": [5, 3, None, None, None, None], "LATEUSDT": [None, None, None, 4, 4, 4]}
    first = 28 * 24

    def day_rows(day):
        before = len(store.rows)
        for symbol, by_day in volumes.items():
            if by_day[day] is not None:
                hours = range(first + 24 * day, first + 24 * day + 24, 3)
                store.add_text(f"klines/{symbol}/{symbol}-1h-d{day}.zip", "".join(
                    kline(h, 1, 2, 1, 1 + h % 7, by_day[day]) + "\n" for h in hours))
        mark = first + 24 * day + 5
        store.add_text(f"markPrice/FIXEDUSDT/m{day}.zip", kline(mark, 1, 1, 1, day + 1, 0) + "\n")
        if day == 3:  # a correction: FIXEDUSDT did not trade on its last day
            store.add_text("klines/FIXEDUSDT/FIXEDUSDT-1h-e.zip", "".join(
                kline(h, 1, 2, 1, 1, 0) + "\n" for h in range(first + 24, first + 48, 3)))
        return store.rows[before:]

    uni = spark.createDataFrame([(s,) for s in volumes], "symbol string")
    state = PanelStream(spark, uni, f"{scratch}/state")
    read = []
    lines_since = PanelStream._lines_since

    def recorded(self, lines, hours):
        found = lines_since(self, lines, hours)
        filters = re.findall(r"PartitionFilters: .*?PushedFilters", found._jdf.queryExecution().executedPlan().toString())
        read.append(min((int(month) for part in filters for month in re.findall(r"month#\d+ >= (-?\d+)", part)), default=None))
        return found

    monkeypatch.setattr(PanelStream, "_lines_since", recorded)
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")  # else a plan cuts its filters off

    def handle(days):
        for day in days:
            read.clear()
            state.process_batch(spark.createDataFrame(day_rows(day), ARCHIVE_SCHEMA), day)

    def matches():
        full = plan_panel(ingest_feeds(store.frame(spark)), uni)
        return restated_rows(full.panel, state.panel()).count() == 0 and full.panel.count() == state.panel().count()

    handle(range(4))
    state.compact()
    compacted = len(state.lines().inputFiles()), len(state.panel().inputFiles())
    assert compacted[0] <= 2 * 4 and matches()
    handle([4])
    january, february = 2022 * 12 + 1, 2022 * 12 + 2
    assert read[-1] == february
    state.process_batch(spark.createDataFrame(day_rows(0), ARCHIVE_SCHEMA), 4)  # a batch that was committed
    handle([5])
    assert read[-1] == january  # PAUSEDUSDT's quiet hours turn active
    assert matches()
    state.compact()
    assert len(state.lines().inputFiles()) <= 2 * 4  # months and symbols, whatever the number of batches
    assert len(state.panel().inputFiles()) <= compacted[1] + 2
