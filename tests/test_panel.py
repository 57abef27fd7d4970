"""The Spark panel build against a brute-force build on generated archives.

All market data here is made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest

from tests.archive_kit import Store, kline, ms
from tests.panel_brute_force import brute_force_panel
from tidemark.plans.build import ingest_feeds
from tidemark.plans.panel import plan_panel
from tidemark.schemas import PANEL_COLUMNS

UTC = dt.timezone.utc
START = dt.datetime(2022, 1, 1, tzinfo=UTC)


def _hour(h):
    return START + dt.timedelta(hours=h)


def generate(seed: int):
    """Archives with gaps, jitter, zero-volume edges, repeated and off-grid rows."""
    rng = random.Random(seed)
    store = Store()
    candles, funding, marks, interest = {}, {}, {}, {}
    symbols = ["AAAUSDT", "BBBUSDT", "CCCUSDT", "DDDUSDT", "EEEUSDT"]
    for si, sym in enumerate(symbols):
        first, last = rng.randint(0, 20), rng.randint(60, 95)
        lines = []
        for h in range(-3, 100):
            if rng.random() < 0.2:
                continue
            price = round(100 + si * 10 + rng.uniform(-5, 5), 4)
            vol = 0.0 if (h < first or h > last) else round(rng.uniform(0, 50), 3)
            if rng.random() < 0.05:
                vol = -1.0
            o, c = price, round(price * (1 + rng.uniform(-0.01, 0.01)), 4)
            hi, lo = max(o, c) + 0.5, min(o, c) - 0.5
            if rng.random() < 0.05:
                hi = lo - 1
            if rng.random() < 0.03:
                c = 0.0
            lines.append(kline(h, o, hi, lo, c, vol, offset_ms=rng.randint(0, 5000)))
            candles[(sym, _hour(h))] = (o, hi, lo, c, vol)
        rng.shuffle(lines)
        lines.insert(rng.randint(0, len(lines)), lines[0])
        store.add_text(f"klines/{sym}/{sym}-1h-2022-01.zip", "\n".join(lines) + "\n")
        flines = ["calc_time,funding_interval_hours,last_funding_rate"]
        for h in range(-8, 100, 8):
            rate = None if rng.random() < 0.15 else round(rng.uniform(-1e-3, 1e-3), 6)
            flines.append(f"{ms(h, rng.randint(0, 50))},8,{'' if rate is None else rate}")
            funding[(sym, _hour(h))] = rate
        store.add_text(f"fundingRate/{sym}/{sym}-fundingRate-2022-01.zip", "\n".join(flines) + "\n")
        mlines = []
        for h in range(0, 100):
            if rng.random() < 0.3:
                continue
            for k in range(rng.randint(1, 2)):
                value = round(100 + rng.uniform(-5, 5), 3)
                mlines.append(kline(h, 0, 0, 0, value, 0, offset_ms=k * 60_000))
                marks[(sym, _hour(h))] = value
        store.add_text(f"markPrice/{sym}/{sym}-1h-2022-01.zip", "\n".join(mlines) + "\n")
        for day in range(5):
            olines = ["create_time,symbol,sum_open_interest,sum_open_interest_value"]
            for m in range(0, 24 * 60, 30):
                if rng.random() < 0.1:
                    continue
                t = dt.datetime(2022, 1, 1 + day, tzinfo=UTC) + dt.timedelta(minutes=m)
                value = round(rng.uniform(1e5, 2e5), 2)
                olines.append(f"{t:%Y-%m-%d %H:%M:%S},{sym},1,{value}")
                interest[(sym, t.replace(minute=0))] = value
            store.add_text(f"openInterest/{sym}/{sym}-metrics-2022-01-{1 + day:02d}.zip",
                           "\n".join(olines) + "\n")
    # A symbol whose only candle lies before the grid: kept, with no values.
    store.add_text("klines/OLDUSDT/OLDUSDT-1h-2021-12.zip", kline(-5, 1, 2, 0.5, 1, 1) + "\n")
    candles[("OLDUSDT", _hour(-5))] = (1, 2, 0.5, 1, 1)
    # A symbol outside the universe.
    store.add_text("klines/ZZZUSDT/ZZZUSDT-1h-2022-01.zip", kline(3, 1, 2, 0.5, 1, 1) + "\n")
    candles[("ZZZUSDT", _hour(3))] = (1, 2, 0.5, 1, 1)
    universe = symbols + ["OLDUSDT", "NOFILEUSDT"]
    return store, candles, funding, marks, interest, universe


def _same(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-15)
    return a == b


@pytest.mark.parametrize("seed", [1, 2])
def test_panel_matches_brute_force(spark, seed):
    store, candles, funding, marks, interest, universe = generate(seed)
    feeds = ingest_feeds(store.frame(spark))
    uni = spark.createDataFrame([(s,) for s in universe], "symbol string")
    plan = plan_panel(feeds, uni)
    got = {(r.symbol, r.timestamp.replace(tzinfo=UTC)): r.asDict() for r in plan.panel.collect()}
    expected = brute_force_panel(candles, funding, marks, interest, universe, START)
    assert plan.panel.columns == PANEL_COLUMNS
    assert set(got) == set(expected)
    for key, row in expected.items():
        actual = got[key]
        for col in PANEL_COLUMNS:
            a = actual[col]
            if col == "timestamp":
                a = a.replace(tzinfo=UTC)
            assert _same(a, row[col]), (key, col, a, row[col])


def test_grid_size_two_symbols_five_days(spark):
    store = Store()
    for sym in ("1INCHUSDT", "AAVEUSDT"):
        store.add_text(f"klines/{sym}/{sym}-1h-2022-01.zip",
                       "\n".join(kline(h, 1, 2, 0.5, 1, 1) for h in range(0, 120)) + "\n")
    uni = spark.createDataFrame([("1INCHUSDT",), ("AAVEUSDT",)], "symbol string")
    plan = plan_panel(ingest_feeds(store.frame(spark)), uni, end_date=dt.date(2022, 1, 5))
    assert plan.panel.count() == 238


def test_max_symbols_caps_alphabetically(spark):
    store = Store()
    for sym in ("CUSDT", "AUSDT", "BUSDT"):
        store.add_text(f"klines/{sym}/{sym}-1h-2022-01.zip", kline(0, 1, 2, 0.5, 1, 1) + "\n")
    uni = spark.createDataFrame([("CUSDT",), ("AUSDT",), ("BUSDT",)], "symbol string")
    plan = plan_panel(ingest_feeds(store.frame(spark)), uni, max_symbols=2)
    assert sorted(r.symbol for r in plan.panel.select("symbol").distinct().collect()) == ["AUSDT", "BUSDT"]


def test_quote_volume_gives_a_real_vwap(spark):
    from tidemark.plans.factors import vwap_deviation

    store = Store()
    line = kline(0, 10, 12, 9, 11, 5)
    cells = line.split(",")
    cells[7] = "50"  # traded notional 50 over volume 5: VWAP 10, close 11
    store.add_text("klines/AUSDT/AUSDT-1h-2022-01.zip", ",".join(cells) + "\n" + kline(1, 11, 12, 10, 11, 1) + "\n")
    uni = spark.createDataFrame([("AUSDT",)], "symbol string")
    plan = plan_panel(ingest_feeds(store.frame(spark)), uni, end_date=dt.date(2022, 1, 1), keep_quote_volume=True)
    row = plan.panel.where("timestamp = '2022-01-01 00:00:00'").select(
        "quote_volume", vwap_deviation("quote_volume").alias("dev")).first()
    assert row.quote_volume == 50.0 and row.dev == pytest.approx(0.1)
