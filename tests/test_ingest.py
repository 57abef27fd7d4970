"""Archive scan, feed parsing and quarantine on small hand-built archives."""

from __future__ import annotations

import datetime as dt

import pyarrow as pa

from tests.archive_kit import Store, kline, ms, zipped
from tidemark.sources import archives as scan
from tidemark.sources.archives import archive_lines, scan_archive_files
from tidemark.sources import feeds as fp
from tidemark.plans.build import ingest_feeds

UTC = dt.timezone.utc


def hour(h: int) -> dt.datetime:
    return dt.datetime(2022, 1, 1, tzinfo=UTC) + dt.timedelta(hours=h)


def naive(ts: dt.datetime) -> dt.datetime:
    return ts.astimezone(UTC).replace(tzinfo=None)


def table(spark, store):
    return ingest_feeds(store.frame(spark), keep=False)


def test_scan_lines_terminators_members_and_errors(spark):
    s = Store()
    a = s.add("klines/AAA/AAA-1h-2022-01-01.zip", zipped("l1\r\nl2\n\nl4\n"))
    b = s.add("klines/AAA/AAA-1h-2022-01-02.zip", zipped("only", extra_member=True))
    c = s.add("klines/AAA/AAA-1h-2022-01-03.zip", zipped("x")[:20])  # truncated on purpose
    s.add("klines/AAA/AAA-1h-2022-01-04.zip", b"")
    s.add("klines/AAA/notes.txt", b"plain text")
    d = s.add("klines/AAA/AAA-1h-2022-01-05.zip", zipped(""))
    rows = archive_lines(scan_archive_files(s.frame(spark))).collect()
    got = sorted((r.file_id, r.line_no, r.line, r.error is None) for r in rows)
    assert (a, 1, "l1", True) in got and (a, 2, "l2", True) in got
    assert (a, 3, "", True) in got and (a, 4, "l4", True) in got
    assert len([g for g in got if g[0] == a]) == 4
    assert [g for g in got if g[0] == b] == [(b, 1, "only", True)]
    bad = [r for r in rows if r.file_id == c]
    assert len(bad) == 1 and bad[0].line_no is None and bad[0].line is None and bad[0].error
    assert not [g for g in got if g[0] == d]
    assert {r.feed for r in rows} == {"klines"} and {r.symbol for r in rows} == {"AAA"}
    assert len({r.file_id for r in rows}) == 3


def test_archive_without_members_has_no_lines(spark):
    import io
    import zipfile

    buffer = io.BytesIO()
    zipfile.ZipFile(buffer, "w").close()
    s = Store()
    s.add("klines/AAA/AAA-1h-2022-01-01.zip", buffer.getvalue())
    assert archive_lines(scan_archive_files(s.frame(spark))).count() == 0


def test_candles_header_bad_cells_flags_and_dedupe(spark):
    s = Store()
    header = "open_time,open,high,low,close,volume,close_time,quote_volume,count,a,b,ignore"
    daily = "\n".join([header, kline(0, 10, 12, 9, 11, 5, offset_ms=1500),
                       kline(1, 11, 10.5, 9, 11, 5),            # high below the body
                       kline(2, "NaN", 12, "1.2.3", 11, -1),     # bad cells and negative volume
                       kline(3, None, None, None, None, None),
                       "garbage,1,2,3,4,5"]) + "\n"
    s.add_text("klines/AAA/AAA-1h-2022-01-01.zip", daily)
    # A monthly file repeats hour 0 with a corrected close: the monthly file wins.
    s.add_text("klines/AAA/AAA-1h-2022-01.zip", kline(0, 10, 12, 9, 11.5, 5) + "\r\n")
    got = {r.timestamp: r for r in fp.candles(table(spark, s)).collect()}
    assert sorted(got) == [naive(hour(h)) for h in range(4)]
    first = got[naive(hour(0))]
    assert first.close == 11.5 and first.data_quality == "ok"
    assert got[naive(hour(1))].data_quality == "ohlc_violation"
    third = got[naive(hour(2))]
    assert third.open is None and third.low is None and third.volume == -1
    assert third.data_quality == "ohlc_violation"
    empty = got[naive(hour(3))]
    assert empty.close is None and empty.data_quality == "ok"


def test_funding_strict_rejection_and_header_order(spark):
    s = Store()
    good = s.add_text("fundingRate/AAA/AAA-fundingRate-2022-01-01.zip",
                      "funding_interval_hours,last_funding_rate,calc_time\n"
                      f"8,0.0001,{ms(0, 7)}\n8,,{ms(8)}\n")
    bad = s.add_text("fundingRate/AAA/AAA-fundingRate-2022-01-02.zip",
                     f"calc_time,last_funding_rate\n{ms(16)},0.0002\n{ms(24)},abc\n")
    lacks = s.add_text("fundingRate/BBB/BBB-fundingRate-2022-01-01.zip", f"calc_time,rate\n{ms(0)},0.1\n")
    s.add_text("fundingRate/CCC/CCC-fundingRate-2022-01-01.zip", "calc_time,last_funding_rate\n")
    t = table(spark, s)
    rates = {(r.symbol, r.timestamp): r.funding_rate for r in fp.funding_rates(t).collect()}
    assert rates == {("AAA", naive(hour(0))): 0.0001, ("AAA", naive(hour(8))): None}
    rejected = {r.file_id for r in fp.quarantine(t).collect()}
    assert rejected == {bad, lacks} and good not in rejected


def test_open_interest_layouts_and_rejection(spark):
    s = Store()
    head = "create_time,symbol,sum_open_interest,sum_open_interest_value"
    s.add_text("openInterest/AAA/AAA-metrics-2022-01-01.zip",
               f"{head}\n2022-01-01 00:00:00,AAA,1,100.5\n2022-01-01 00:55:00,AAA,1,\n2022-01-01 01:05:00,AAA,2,7\n")
    s.add_text("openInterest/BBB/BBB-metrics-2022-01-01.zip", "symbol,sum_open_interest\nBBB,1\n")
    bad = s.add_text("openInterest/CCC/CCC-metrics-2022-01-01.zip",
                     f"{head}\n2022-01-01 00:00:00,CCC,1,5\n2022/01/01 01:00,CCC,1,5\n")
    t = table(spark, s)
    values = {(r.symbol, r.timestamp): r.open_interest for r in fp.open_interest(t).collect()}
    # The last line of hour 0 has an empty value: it wins and is NULL.
    assert values == {("AAA", naive(hour(0))): None, ("AAA", naive(hour(1))): 7.0}
    assert {r.file_id for r in fp.quarantine(t).collect()} == {bad}


def test_mark_price_last_print_wins_even_when_null(spark):
    s = Store()
    s.add_text("markPrice/AAA/AAA-1h-2022-01-01.zip",
               "\n".join([kline(0, 1, 1, 1, 5.0, 0), kline(0, 1, 1, 1, 6.0, 0, offset_ms=60_000),
                          kline(1, 1, 1, 1, 7.0, 0), kline(1, 1, 1, 1, "-", 0, offset_ms=10)]) + "\n")
    got = {r.timestamp: r.mark_price for r in fp.mark_prices(table(spark, s)).collect()}
    assert got == {naive(hour(0)): 6.0, naive(hour(1)): None}


def test_repeated_copies_are_harmless(spark):
    s = Store()
    text = kline(0, 1, 2, 0.5, 1.5, 3) + "\n"
    s.add_text("klines/AAA/AAA-1h-2022-01-01.zip", text)
    s.add_text("klines/AAA/AAA-1h-2022-01-01.zip", text)
    rows = fp.candles(table(spark, s)).collect()
    assert len(rows) == 1 and rows[0].close == 1.5
    lines = archive_lines(scan_archive_files(s.frame(spark)))
    assert lines.select("file_id").distinct().count() == 2


def test_scan_pushes_length_filter_and_keeps_parsing_in_jvm(spark, scratch):
    s = Store()
    s.add_text("klines/AAA/AAA-1h-2022-01-01.zip", kline(0, 1, 2, 0.5, 1.5, 3) + "\n")
    path = f"{scratch}/archives"
    s.frame(spark).write.parquet(path)
    plan = fp.candles(ingest_feeds(spark.read.parquet(path), keep=False))._jdf.queryExecution() \
        .executedPlan().toString()
    assert "GreaterThan(length,0)" in plan
    assert plan.count("MapInArrow") == 1
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_texts_leave_a_worker_in_bounded_batches(monkeypatch):
    monkeypatch.setattr(scan, "BATCH_CHARS", 100)
    texts = ["a" * 60, "b" * 60, "", "c" * 250, "d" * 10]
    blobs = [zipped(text) for text in texts] + [b"made up, not a ZIP file"]
    ids = list(range(len(blobs)))
    files = pa.RecordBatch.from_pydict({"file_id": ids, "path": [f"p{i}" for i in ids], "modified_at": ids, "content": blobs})
    found = [batch.to_pylist() for batch in scan._inflater()(iter([files]))]
    assert [len(batch) for batch in found] == [2, 2, 2]
    rows = sum(found, [])
    assert [row["text"] for row in rows] == [*texts, None]
    assert [(row["file_id"], row["path"]) for row in rows] == [(i, f"p{i}") for i in ids]
    assert [row["error"] is None for row in rows] == [True] * 5 + [False]
