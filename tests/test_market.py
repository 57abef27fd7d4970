"""Market index, listing study, scoreboard and window search against plain Python."""

from __future__ import annotations

import datetime as dt
import math
import random
import statistics

import pytest

from tidemark.plans.market import listing_event_study, open_interest_index, scoreboard
from tidemark.plans.research import crossover_search

START = dt.datetime(2022, 1, 1)
HOUR = dt.timedelta(hours=1)


def sharpe(values):
    values = [v for v in values if v is not None]
    deviation = statistics.stdev(values) if len(values) > 1 else 0
    return statistics.mean(values) / deviation * math.sqrt(8760) if deviation else None


def same(found, expected):
    assert len(found) == len(expected)
    for a, b in zip(found, expected, strict=True):
        assert a == b or (a is not None and b is not None and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)), (found, expected)


@pytest.fixture(scope="module")
def market(spark):
    """Five days of made-up prices; symbols start at different hours and have gaps."""
    rng, series, rows = random.Random(3), {}, []
    for symbol, first, last in (("A", 0, 119), ("B", 0, 60), ("C", 30, 119), ("D", 47, 90), ("E", 200, 200)):
        live = [first <= h <= last and (h in (first, last) or rng.random() > 0.2) for h in range(120)]
        close = [rng.choice([1.0, 1.5, 2.0, 3.0]) if x else None for x in live]
        interest = [None if h < first else rng.choice([0.0, 5.0, 7.0]) for h in range(120)]
        series[symbol] = (close, interest, first, last)
        rows += [(symbol, START + h * HOUR, close[h], 2.0 if live[h] else None, interest[h], first <= h <= last, None)
                 for h in range(120)]
    return spark.createDataFrame(rows, "symbol string, timestamp timestamp, close double, volume double, "
                                       "open_interest double, is_active boolean, funding_rate double"), series


def carried(closes):
    last, filled = None, []
    for x in closes:
        last = x if x is not None else last
        filled.append(last)
    return filled


def plain_index(series):
    level, rows = 1000.0, {}
    for h in range(24, 120):
        before = h // 24 * 24
        found = []
        for closes, interest, *_ in series.values():
            filled = carried(closes)
            if any(closes[before - 24:before]) and interest[before - 1] and filled[h] is not None and filled[h - 1]:
                found.append((interest[before - 1], filled[h] / filled[h - 1] - 1))
        ret = sum(w * r for w, r in found) / sum(w for w, _ in found) if found else None
        level *= 1 + (ret or 0)
        rows[h] = (len(found), ret, level)
    return rows


def test_index_weights_come_from_the_day_before(market):
    panel, series = market
    found = {(r.timestamp - START) // HOUR: tuple(r)[1:] for r in open_interest_index(panel, START).collect()}
    expected = plain_index(series)
    assert found.keys() == expected.keys()
    for h, row in expected.items():
        same(found[h], row)
    early = panel.where(f"timestamp < timestamp'{START + 70 * HOUR}'")
    for r in open_interest_index(early, START).collect():
        same(tuple(r)[1:], expected[(r.timestamp - START) // HOUR])


def test_listing_study(market):
    panel, series = market
    index = plain_index(series)
    found = {r.hours_after: tuple(r)[1:] for r in listing_event_study(panel, START).collect()}
    assert sorted(found) == list(range(1, 169))
    for k in range(1, 169):
        rets, excess = [], []
        for closes, _, first, last in (series[s] for s in "CD"):
            if first + k <= last:
                ret = carried(closes)[first + k] / closes[first] - 1
                rets.append(ret)
                excess.append(ret - (index[first + k][2] / index[first][2] - 1))
        same(found[k], (len(rets), *((statistics.mean(rets), statistics.median(rets), sum(r > 0 for r in rets) / len(rets),
                                      statistics.mean(excess)) if rets else (None,) * 4)))


def test_scoreboard(spark):
    rng = random.Random(4)
    series = {name: [rng.choice([None, -0.25, -0.125, 0.0, 0.125, 0.25]) if name != "flat" else 0.0 for _ in range(60)]
              for name in ("one", "two", "flat")}
    frames = {name: spark.createDataFrame([(START + h * HOUR, x) for h, x in enumerate(values)], "timestamp timestamp, ret double")
              for name, values in series.items()}
    shared = [h for h in range(60) if all(values[h] is not None for values in series.values())]
    found = {r.strategy: tuple(r)[1:] for r in scoreboard(frames).collect()}
    for name, values in series.items():
        total = peak = deepest = run = longest = 0
        for h in shared:
            total += values[h]
            peak = max(peak, total)
            deepest = max(deepest, peak - total)
            run = run + 1 if peak > total else 0
            longest = max(longest, run)
        same(found[name], (len(shared), total, sharpe([values[h] for h in shared]), deepest, longest))
    nothing = {name: frame.where("ret > 9") for name, frame in frames.items()}
    assert {tuple(r)[1:] for r in scoreboard(nothing).collect()} == {(0, None, None, None, 0)}


def test_crossover_search(spark):
    rng, closes = random.Random(5), {}
    for symbol in "AB":
        price, closes[symbol] = 100.0, []
        for _ in range(9 * 24):
            price *= 1 + rng.gauss(0.001, 0.02)
            closes[symbol].append(round(price, 6))
    after = {s: [b / a - 1 for a, b in zip(c, c[1:])] + [None] for s, c in closes.items()}
    rows = [(s, START + h * HOUR, c[h], after[s][h]) for s, c in closes.items() for h in range(len(c))]
    prices = spark.createDataFrame(rows, "symbol string, timestamp timestamp, close double, fwd_ret_1h double")

    def ret(h, fast, slow):
        sides = []
        for s, c in closes.items():
            if h + 1 >= slow and after[s][h] is not None:
                gap = sum(c[h + 1 - fast:h + 1]) / fast - sum(c[h + 1 - slow:h + 1]) / slow
                sides.append(math.copysign(1, gap) * after[s][h])
        return statistics.mean(sides) if sides else None

    bounds = (START, START + (9 * 24 - 1) * HOUR)
    found = {r.fold_id: tuple(r)[1:] for r in crossover_search(prices, bounds, (2, 5), (8, 20), 3, 2).collect()}
    assert len(found) == 3
    for fold, row in found.items():
        first, test = fold * 48, fold * 48 + 72
        scores = {(a, b): sharpe([ret(h, a, b) for h in range(first, test - 1)]) for a in (2, 5) for b in (8, 20)}
        pair = max(scores, key=scores.get)
        tested = [x for h in range(test, test + 48) if (x := ret(h, *pair)) is not None]
        assert row[0] == START + test * HOUR and row[1:3] == pair
        same(row[3:], (scores[pair], len(tested), sharpe(tested)))
    assert crossover_search(prices.limit(0), (None, None)).count() == 0
    early = crossover_search(prices, bounds, (2,), (200,), 3, 2).first()
    assert tuple(early)[2:] == (None, None, None, 0, None)
