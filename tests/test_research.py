"""Factor research, archive conflicts and spec history against plain Python."""

from __future__ import annotations

import datetime as dt
import json
import random

import numpy as np
import pytest

from tests.archive_kit import Store, kline, ms
from tidemark.operators import aggregates
from tidemark.plans.conflicts import archive_conflicts
from tidemark.plans.research import information_coefficients, walk_forward_model
from tidemark.schemas import EXCHANGE_INFO_SCHEMA
from tidemark.sources.specs import contract_spec_history

START = dt.datetime(2022, 1, 1)
SYMBOLS = ("A", "B", "C", "D", "E")


def mean_ranks(values):
    """1-based ranks, values within 1e-12 of their neighbour sharing the mean."""
    order = sorted(range(len(values)), key=lambda i: values[i])
    ranks, i = [0.0] * len(values), 0
    while i < len(order):
        j = i
        while j + 1 < len(order) and values[order[j + 1]] - values[order[j]] <= 1e-12:
            j += 1
        for k in order[i:j + 1]:
            ranks[k] = (i + j) / 2 + 1
        i = j + 1
    return ranks


def made_up_panel(spark, days):
    """A dense panel with gaps, ties and an inactive stretch; prices are made up."""
    rng, series, rows = random.Random(5), {}, []
    for symbol in SYMBOLS:
        closes = [None if rng.random() < 0.05 else rng.choice([1.0, 1.1, 1.25, 2.0]) for _ in range(days * 24)]
        funding = [rng.choice([None, 0.0, 0.1, 0.2]) for _ in closes]
        series[symbol] = (closes, funding)
        for h, close in enumerate(closes):
            after = closes[h + 1] if h + 1 < len(closes) else None
            fwd = after / close - 1 if close and after is not None else None
            rows.append((symbol, START + dt.timedelta(hours=h), close, 1.0, close, funding[h], h >= 5, fwd))
    frame = spark.createDataFrame(rows, "symbol string, timestamp timestamp, close double, volume double, "
                                        "dollar_volume double, funding_rate double, is_active boolean, fwd_ret_1h double")
    return frame, series


def factor_values(series, symbol, h):
    closes, funding = series[symbol]
    base = closes[h - 24] if h >= 24 else None
    momentum = closes[h] / base - 1 if base and closes[h] is not None else None
    smoothed = sum(f or 0.0 for f in funding[h - 2:h + 1]) / 3 if h >= 2 else None
    return momentum, smoothed


def test_information_coefficients(spark):
    panel, series = made_up_panel(spark, days=5)
    got = {(r.factor, r.horizon_hours): r for r in information_coefficients(panel).collect()}
    assert len(got) == 6
    for which, factor in enumerate(("mom_24h", "avg_funding_8h")):
        for horizon in (1, 8, 24):
            found = []
            for h in range(5, 120 - horizon):
                pairs = [(factor_values(series, s, h)[which], series[s][0][h + horizon] / series[s][0][h] - 1)
                         for s in SYMBOLS if series[s][0][h] and series[s][0][h + horizon] is not None]
                pairs = [p for p in pairs if p[0] is not None]
                if len(pairs) < 2:
                    continue
                x, y = mean_ranks([p[0] for p in pairs]), mean_ranks([p[1] for p in pairs])
                if len(set(x)) > 1 and len(set(y)) > 1:
                    found.append(np.corrcoef(x, y)[0, 1])
            row = got[factor, horizon]
            assert row.hours == len(found) > 10
            assert row.mean_ic == pytest.approx(np.mean(found)) and row.std_ic == pytest.approx(np.std(found, ddof=1))
            assert row.ic_ratio == pytest.approx(np.mean(found) / np.std(found, ddof=1))
    empty = information_coefficients(panel.where("false")).collect()
    assert len(empty) == 6 and {(r.hours, r.mean_ic, r.ic_ratio) for r in empty} == {(0, None, None)}


def test_walk_forward_model(spark):
    panel, series = made_up_panel(spark, days=9)
    got = {r.fold_id: r for r in walk_forward_model(panel, train_days=4, test_days=2).collect()}
    assert sorted(got) == [0, 1]
    samples = []
    for h in range(5, 9 * 24 - 1):
        values = {s: factor_values(series, s, h) for s in SYMBOLS}
        ranks = []
        for which in (0, 1):
            known = [s for s in SYMBOLS if values[s][which] is not None]
            fractions = mean_ranks([values[s][which] for s in known])
            ranks.append({s: r / len(SYMBOLS) for s, r in zip(known, fractions)})
        for s in SYMBOLS:
            now, after = series[s][0][h], series[s][0][h + 1]
            if now and after is not None and s in ranks[0] and s in ranks[1]:
                samples.append((h, ranks[0][s], ranks[1][s], after / now - 1))
    samples = np.array(samples)
    for fold, row in got.items():
        begin, split, end = fold * 48, fold * 48 + 96, fold * 48 + 144
        train = samples[(samples[:, 0] >= begin) & (samples[:, 0] < split - 1)]
        test = samples[(samples[:, 0] >= split) & (samples[:, 0] < end)]
        design = np.column_stack([np.ones(len(train)), train[:, 1:3]])
        coefficients = np.linalg.lstsq(design, train[:, 3], rcond=None)[0]
        errors = test[:, 3] - np.column_stack([np.ones(len(test)), test[:, 1:3]]) @ coefficients
        r2 = 1 - (errors ** 2).sum() / ((test[:, 3] - train[:, 3].mean()) ** 2).sum()
        assert (row.train_samples, row.test_samples) == (len(train), len(test))
        assert [row.intercept, row.mom_coef, row.funding_coef, row.test_r2] == pytest.approx([*coefficients, r2], rel=1e-6)
    constant = panel.selectExpr("* except (funding_rate)", "0.0D as funding_rate")
    assert all(r.mom_coef is None and r.test_r2 is None and r.train_samples > 0
               for r in walk_forward_model(constant, train_days=4, test_days=2).collect())
    assert walk_forward_model(panel, train_days=90, test_days=30).count() == 0


def test_archive_conflicts(spark):
    s = Store()
    month, day = "klines/A/A-1h-2022-01.zip", "klines/A/A-1h-2022-01-02.zip"
    s.add_text(month, "\n".join([kline(24, 1, 2, 0.5, 1, 7), kline(25, 1, 2, 0.5, 1, 7), kline(25, 1, 2, 0.5, 1.5, 7)]))
    daily = "\n".join([kline(24, 1, 2, 0.5, 1, None), kline(25, 1, 2, 0.5, 1.25, 7), kline(26, 1, 2, 0.5, 3, 7)])
    s.add_text(day, daily)
    s.add_text(day, daily)  # a second copy of the same path
    head = "calc_time,funding_interval_hours,last_funding_rate\n"
    s.add_text("fundingRate/A/A-fundingRate-2022-01.zip", head + f"{ms(8)},8,0.1\n")
    s.add_text("fundingRate/A/A-fundingRate-2022-01-01.zip", head + f"{ms(8)},8,0.1\n")
    got = {(r.timestamp.hour, r.field): tuple(r)[3:] for r in archive_conflicts(s.frame(spark)).collect()}
    kept = max(month, day)
    assert got == {(0, "volume"): (2, kept, 7.0 if kept == month else None, 7.0, 7.0),
                   (1, "close"): (2, kept, 1.5 if kept == month else 1.25, 1.25, 1.5)}


def test_contract_spec_history(spark):
    def listing(**ticks):
        return json.dumps({"symbols": [{"symbol": s, "filters": [{"filterType": "PRICE_FILTER", "tickSize": t}]}
                                       for s, t in ticks.items()]})
    bodies = [listing(A="1", B="1"), listing(A="1"), json.dumps({"code": 1}), listing(A="2", B="1"), listing(A="2", B="1")]
    rows = [(i, START + dt.timedelta(days=i), 200, body) for i, body in enumerate(bodies)]
    history = contract_spec_history(spark.createDataFrame(rows, EXCHANGE_INFO_SCHEMA)).collect()
    got = sorted((r.symbol, r.valid_from.day, r.valid_to and r.valid_to.day, r.tick_size) for r in history)
    assert got == sorted([("A", 1, 4, 1.0), ("A", 4, None, 2.0), ("B", 1, 2, 1.0), ("B", 4, None, 1.0)], key=str)


def test_quantiles_narrow_until_few_values_are_left(spark, monkeypatch):
    monkeypatch.setattr(aggregates, "MAX_COLLECTED", 3)
    values = [random.Random(1).gauss(0, 1) for _ in range(500)] + [0.25] * 100
    frame = spark.createDataFrame([(v,) for v in values], "v double")
    got = aggregates.exact_quantiles(frame, "v", [0.0, 0.25, 0.5, 0.9, 1.0], accuracy=50)
    assert got == pytest.approx(np.quantile(values, [0.0, 0.25, 0.5, 0.9, 1.0]))
