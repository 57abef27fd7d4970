"""Values of whole jobs against plain Python, on an archive store made up for the tests.

The panel of the store comes from the plain build in ``panel_brute_force``.
"""

from __future__ import annotations

import calendar
import datetime as dt
import math
import statistics

import pytest
from pyspark.sql import functions as F

from tests.panel_brute_force import brute_force_panel
from tests.test_panel import generate
from tests.test_strategy import brute_long_short
from tidemark.operators import quality
from tidemark.operators.aggregates import describe_column
from tidemark.plans import jobs, strategy
from tidemark.sources.archives import scan_archive_files
from tidemark.sources.coverage import plan_archives

UTC = dt.timezone.utc
START = dt.datetime(2022, 1, 1, tzinfo=UTC)
HOUR = dt.timedelta(hours=1)


@pytest.fixture(scope="module")
def store():
    return generate(11)


@pytest.fixture(scope="module")
def folder(spark, store, tmp_path_factory):
    archives, *_, universe = store
    path = str(tmp_path_factory.mktemp("tables"))
    archives.frame(spark).write.parquet(f"{path}/archives.parquet")
    spark.createDataFrame([(i, s) for i, s in enumerate(universe)], "line_id long, line string").write.parquet(
        f"{path}/universe_lines.parquet")
    body = '{"symbols":[{"symbol":"AAAUSDT","contractType":"PERPETUAL","status":"TRADING","filters":[]}]}'
    spark.createDataFrame([(1, START, 200, body)], "fetch_id long, fetched_at timestamp, http_status int, body string") \
        .write.parquet(f"{path}/exchange_info.parquet")
    return path


@pytest.fixture(scope="module")
def panel(store):
    """Each symbol's rows in time order, with the rate of payment hours only as ``paid``."""
    _, candles, funding, marks, interest, universe = store
    rows = brute_force_panel(candles, funding, marks, interest, universe, START)
    by_symbol = {}
    for (symbol, time), row in sorted(rows.items()):
        by_symbol.setdefault(symbol, []).append(row | {"paid": funding.get((symbol, time))})
    return by_symbol


def change(rows, i, back, name="close"):
    before = rows[i - back][name] if i >= back else None
    return None if not before or rows[i][name] is None else rows[i][name] / before - 1


def check(found, expected):
    """Both hold the same keys, with equal or nearly equal values."""
    assert found.keys() == expected.keys() and found
    for key, values in expected.items():
        for a, b in zip(found[key], values, strict=True):
            if isinstance(b, float) and a is not None:
                assert math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12), (key, found[key], values)
            else:
                assert a == b, (key, found[key], values)


def collected(df, keys=2):
    return {tuple(row)[:keys]: tuple(row)[keys:] for row in df.collect()}


def test_custom_factor_expressions(spark, folder, panel):
    expected = {}
    for symbol, rows in panel.items():
        logs = [None if (c := change(rows, i, 1)) is None or c <= -1 else math.log(1 + c) for i in range(len(rows))]
        for i, row in enumerate(rows):
            day = logs[max(i - 23, 0):i + 1]
            vol = statistics.stdev(day) if len(day) == 24 and None not in day else None
            mom = change(rows, i, 24)
            expected[symbol, row["timestamp"].replace(tzinfo=None)] = (
                logs[i], vol, mom, None if mom is None or not vol else mom / vol)
    check(collected(jobs.custom_factor_expressions(spark, folder)), expected)


def test_payment_time_funding_panel(spark, folder, panel):
    check(collected(jobs.payment_time_funding_panel(spark, folder)), {
        (symbol, row["timestamp"].replace(tzinfo=None)): (row["paid"], rows[i + 1]["paid"] if i + 1 < len(rows) else None)
        for symbol, rows in panel.items() for i, row in enumerate(rows)})


def test_momentum_funding_factors(spark, folder, panel):
    found = jobs.momentum_funding_factors(spark, folder).select("symbol", "timestamp", "close", "funding_rate", "mom_24h",
                                                                "avg_funding_8h")
    check(collected(found), {
        (symbol, row["timestamp"].replace(tzinfo=None)): (
            row["close"], row["funding_rate"], change(rows, i, 24),
            sum(x["funding_rate"] or 0 for x in rows[i - 2:i + 1]) / 3 if i >= 2 else None)
        for symbol, rows in panel.items() for i, row in enumerate(rows) if row["is_active"]})


def returns(rows):
    return {(time.replace(tzinfo=None),): value for time, value in brute_long_short(rows).items()}


def test_momentum_long_short_backtest(spark, folder, panel):
    check(collected(jobs.momentum_long_short_backtest(spark, folder), 1), returns([
        (symbol, row["timestamp"], row["ret_1h"], row["funding_rate"], change(rows, i, 24))
        for symbol, rows in panel.items() for i, row in enumerate(rows)]))


def test_active_payment_funding_backtest(spark, folder, panel):
    check(collected(jobs.active_payment_funding_backtest(spark, folder), 1), returns([
        (symbol, row["timestamp"], row["ret_1h"], row["paid"] or 0.0, row["next_funding_rate"])
        for symbol, rows in panel.items() for row in rows if row["is_active"]]))


def test_gap_filled_crossover(spark, folder, panel):
    """The steps of the job with windows of 5 and 20 hours, as the store holds four days."""
    filled = quality.fill_gaps(jobs._panel(spark, folder))
    found = strategy.sma_crossover(strategy.gap_filled_inputs(filled), fast=5, slow=20).drop("close")
    expected = {}
    for symbol, rows in panel.items():
        closes, last = [], None
        for row in rows:
            last = row["close"] if row["close"] is not None else last
            closes.append(last)
        growth, hold = 1.0, 1.0
        for i, row in enumerate(rows):
            window = closes[max(i - 19, 0):i + 1]
            if len(window) < 20 or None in window:
                continue
            fast, slow = sum(window[-5:]) / 5, sum(window) / 20
            side = 0.0 if math.isclose(fast, slow, rel_tol=1e-13) else math.copysign(1.0, fast - slow)
            later = closes[i + 1] if i + 1 < len(rows) else None
            ahead = None if later is None or not closes[i] else later / closes[i] - 1
            growth *= 1 + side * (ahead or 0)
            hold *= 1 + (ahead or 0)
            expected[symbol, row["timestamp"].replace(tzinfo=None)] = (
                fast, slow, side, *((None,) * 3 if ahead is None else (side * ahead, growth, hold)))
    check(collected(found), expected)


def test_symbol_quality_scorecard(spark, folder, panel, store):
    expected = {}
    for symbol in store[-1]:
        rows = panel.get(symbol, [])
        active = [row for row in rows if row["is_active"]]
        missing = "".join("x" if row["close"] is None and row["open"] is None else "." for row in active)
        traded = [row["timestamp"].replace(tzinfo=None) for row in active if (row["volume"] or 0) > 0]
        expected[symbol, "TRADING" if symbol == "AAAUSDT" else "DELISTED"] = (
            min(traded, default=None), max(traded, default=None), len(active), sum(row["close"] is None for row in active),
            sum(len(gap) > 4 for gap in missing.split(".")), sum(row["data_quality"] == "ohlc_violation" for row in rows),
            sum(row["mark_price"] is None for row in active))
    check(collected(jobs.symbol_quality_scorecard(spark, folder)), expected)


def test_panel_coverage_matrix(spark, folder, panel, store):
    _, candles, _, marks, interest, _ = store
    expected = {}
    for symbol, rows in panel.items():
        for row in rows:
            counts = expected.setdefault((symbol, row["timestamp"].date()), [0, 0, 0])
            for i, feed in enumerate((candles, marks, interest)):
                counts[i] += (symbol, row["timestamp"]) in feed
    check(collected(jobs.panel_coverage_matrix(spark, folder)), expected)


def test_lookahead_audit(spark, folder, store):
    _, candles, funding, marks, interest, universe = store
    hours = sorted(time for _, time in candles)
    before = hours[(len(hours) - 1) // 2].replace(hour=0)
    end = max(time for symbol, time in candles if symbol in universe).date()
    full, past = (brute_force_panel(*({k: v for k, v in feed.items() if k[1] < until} for feed in (
        candles, funding, marks, interest)), universe, START, end) for until in (hours[-1] + 99 * HOUR, before))
    keys = [key for key in past if key[1] < before]
    found = {r.column_name: tuple(r)[1:] for r in jobs.lookahead_audit(spark, folder).collect()}
    assert len(found) == 16 and {row[0] for row in found.values()} == {len(keys)} and keys
    for name in set(found) - {"mom_rank", "funding_rank"}:
        changed = [time for symbol, time in keys if full[symbol, time][name] != past[symbol, time][name]]
        assert found[name][1:] == (len(changed), min(changed).replace(tzinfo=None) if changed else None), name
    assert found["fwd_ret_1h"][1] > 0 and found["close"][1] == 0


def test_archive_coverage_plan(spark):
    """Monthly files where the store has them, else a daily file for each day."""
    start, end = dt.date(2023, 12, 30), dt.date(2024, 2, 2)
    names = {"klines": "1h", "markPrice": "1h", "fundingRate": "fundingRate", "openInterest": "metrics"}
    stored = {"klines/A/A-1h-2024-01.zip": 9, "klines/A/A-1h-2024-02.zip": 0, "klines/A/A-1h-2024-02-02.zip": 5,
              "fundingRate/B/B-fundingRate-2023-12.zip": 7, "openInterest/B/B-metrics-2024-01.zip": 7,
              "openInterest/B/B-metrics-2024-01-31.zip": 7, "other/A/A-1h-2023-12.zip": 3}
    expected = {}
    for symbol in "AB":
        for feed, kind in names.items():
            for year, month in ((2023, 12), (2024, 1), (2024, 2)):
                path = f"{feed}/{symbol}/{symbol}-{kind}-{year}-{month:02}"
                if feed != "openInterest" and stored.get(f"{path}.zip"):
                    expected[symbol, feed, f"{year}-{month:02}"] = ("monthly", f"{path}.zip", True)
                    continue
                for day in range(1, calendar.monthrange(year, month)[1] + 1):
                    if start <= dt.date(year, month, day) <= end:
                        file = f"{path}-{day:02}.zip"
                        expected[symbol, feed, f"{year}-{month:02}-{day:02}"] = ("daily", file, bool(stored.get(file)))
    archives = spark.createDataFrame(list(stored.items()), "path string, length long")
    universe = spark.createDataFrame([("A",), ("B",)], "symbol string")
    found = plan_archives(universe, archives, start=start, end_date=end)
    check(collected(found.select("symbol", "feed", "period", "granularity", "path", "present"), 3), expected)


def test_summary_computes_its_column_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    row = describe_column(spark.range(101).mapInArrow(count, "id long"), "id").first()
    assert (row["count"], row["q25"], row["mean"], seen.value) == (101, 25.0, 50.0, 101)


def test_fold_windows_need_no_panel(spark, folder):
    plan = jobs._plan(spark, folder)
    assert plan.bounds == tuple(x.replace(tzinfo=UTC) for x in strategy.panel_bounds(plan.panel))
    unread = plan.panel.withColumn("timestamp", F.raise_error(F.lit("the panel was run")).cast("timestamp"))
    first, last = plan.bounds
    windows = strategy.fold_windows(unread.sparkSession, plan.bounds, 2, 1).collect()
    assert len(windows) == (last + HOUR - first) // dt.timedelta(days=1) - 2
    folds = strategy.walk_forward_folds(plan.panel, 2, 1, bounds=plan.bounds).select(
        "fold_id", "train_start", "test_start", "test_end").collect()
    assert sorted(map(tuple, folds)) == sorted(map(tuple, windows))


def test_small_archives_still_use_all_cores(spark, store):
    """Adaptive execution doesn't merge the tasks, whatever size it aims at."""
    scanned = scan_archive_files(store[0].frame(spark))
    tasks = scanned.select(F.spark_partition_id().alias("task")).distinct().count()
    assert tasks >= spark.sparkContext.defaultParallelism - 1
