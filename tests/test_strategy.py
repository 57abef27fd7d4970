"""Backtests against brute-force computations on small made-up panels."""

from __future__ import annotations

import datetime as dt
import math
import random
import statistics

import pytest

from tidemark.plans import strategy

UTC = dt.timezone.utc
T0 = dt.datetime(2022, 1, 1, tzinfo=UTC)


def small_panel(spark, seed=3, symbols=4, hours=60):
    rng = random.Random(seed)
    rows = []
    for s in range(symbols):
        for h in range(hours):
            ts = T0 + dt.timedelta(hours=h)
            rows.append((f"S{s}", ts,
                         None if rng.random() < 0.1 else rng.uniform(-0.02, 0.02),
                         None if rng.random() < 0.1 else round(rng.uniform(-1e-3, 1e-3), 5),
                         None if rng.random() < 0.2 else round(rng.choice([1, 2, 3]) * 1e-4, 5),
                         100 + rng.uniform(-3, 3), rng.random() < 0.8))
    schema = ("symbol string, timestamp timestamp, ret_1h double, funding_rate double, "
              "next_funding_rate double, close double, is_active boolean")
    return rows, spark.createDataFrame(rows, schema)


def brute_long_short(rows, cost=0.0004):
    by_time = {}
    for r in rows:
        by_time.setdefault(r[1], []).append(r)
    position = {}
    for t, group in by_time.items():
        values = sorted(x[4] for x in group if x[4] is not None)
        for r in group:
            if r[4] is None:
                rank = None
            else:
                lo = values.index(r[4]) + 1
                hi = len(values) - values[::-1].index(r[4])
                rank = (lo + hi) / 2 / len(group)
            p = -1 if rank is not None and rank > 0.8 else (1 if rank is not None and rank < 0.2 else 0)
            position[(r[0], t)] = p
    nets = {}
    for sym in {r[0] for r in rows}:
        mine = sorted((r for r in rows if r[0] == sym), key=lambda r: r[1])
        for i, r in enumerate(mine):
            if i == 0:
                net = None
            else:
                prev = position[(sym, mine[i - 1][1])]
                cur = position[(sym, r[1])]
                gross = None if r[2] is None else prev * r[2]
                txn = abs(cur - prev) * cost
                fund = None if r[3] is None else cur * r[3]
                net = None if gross is None or fund is None else gross - txn - fund
            nets.setdefault(r[1], []).append(net)
    out, equity = {}, 0.0
    for t in sorted(nets):
        values = [v for v in nets[t] if v is not None]
        ret = sum(values) / len(values) if values else None
        if ret is not None:
            equity += ret
        out[t] = (ret, equity if ret is not None else None)
    return out


def test_long_short_matches_brute_force(spark):
    rows, df = small_panel(spark)
    got = {r.timestamp.replace(tzinfo=UTC): (r.net_ret, r.equity)
           for r in strategy.long_short_returns(df).collect()}
    expected = brute_long_short(rows)
    assert set(got) == set(expected)
    for t, (ret, eq) in expected.items():
        assert (got[t][0] is None) == (ret is None)
        if ret is not None:
            assert got[t][0] == pytest.approx(ret, abs=1e-15)
            assert got[t][1] == pytest.approx(eq, abs=1e-12)


def test_first_row_of_each_symbol_has_no_previous_position(spark):
    rows = [("A", T0, 0.1, 0.0, 1.0, 1.0, True), ("B", T0, 0.1, 0.0, 2.0, 1.0, True)]
    df = spark.createDataFrame(rows, "symbol string, timestamp timestamp, ret_1h double, funding_rate double, "
                                     "next_funding_rate double, close double, is_active boolean")
    out = strategy.long_short_returns(df).collect()
    assert len(out) == 1 and out[0].net_ret is None and out[0].equity is None


def test_equity_resumes_after_null_across_days(spark):
    rows = []
    for h in range(60):
        ts = T0 + dt.timedelta(hours=h)
        rows.append(("A", ts, None if h % 7 == 3 else 0.001 * (h % 5)))
    df = spark.createDataFrame(rows, "symbol string, timestamp timestamp, strategy_ret double")
    got = sorted(strategy.portfolio_equity(df).collect(), key=lambda r: r.timestamp)
    running = 0.0
    for (_, _, value), row in zip(rows, got):
        if value is None:
            assert row.port_ret is None and row.equity is None
        else:
            running += value
            assert row.equity == pytest.approx(running, abs=1e-12)


def brute_sma(rows, fast, slow):
    out = []
    for sym in sorted({r[0] for r in rows}):
        mine = sorted((r for r in rows if r[0] == sym), key=lambda r: r[1])
        closes = [r[2] for r in mine]
        kept = []
        for i, r in enumerate(mine):
            def mean(n):
                if i + 1 < n:
                    return None
                window = closes[i + 1 - n:i + 1]
                return None if any(c is None for c in window) else sum(window) / n
            f, s = mean(fast), mean(slow)
            if s is None:
                continue
            target = 1.0 if f is not None and f > s else (-1.0 if f is not None and f < s else 0.0)
            sret = None if r[3] is None else target * r[3]
            kept.append((sym, r[1], target, sret, r[3]))
        g1 = g2 = 1.0
        for k in kept:
            if k[3] is not None:
                g1 *= 1 + k[3]
            if k[4] is not None:
                g2 *= 1 + k[4]
            out.append((k[0], k[1], k[2], k[3], None if k[3] is None else g1, None if k[4] is None else g2))
    return out


def test_sma_crossover_and_totals(spark):
    rng = random.Random(5)
    rows = []
    for sym in ("A", "B"):
        price = 100.0
        for h in range(80):
            price *= 1 + rng.uniform(-0.01, 0.01)
            close = None if rng.random() < 0.03 else price
            rows.append((sym, T0 + dt.timedelta(hours=h), close, None if rng.random() < 0.05 else rng.uniform(-0.01, 0.01)))
    df = spark.createDataFrame(rows, "symbol string, timestamp timestamp, close double, fwd_ret_1h double")
    got = strategy.sma_crossover(df, fast=3, slow=8).orderBy("symbol", "timestamp").collect()
    expected = brute_sma(rows, 3, 8)
    assert len(got) == len(expected) and len(got) > 10
    for g, e in zip(got, expected):
        assert g.symbol == e[0] and g.target_position == e[2]
        for a, b in ((g.strategy_ret, e[3]), (g.strategy_growth, e[4]), (g.buy_hold_growth, e[5])):
            assert (a is None) == (b is None) and (a is None or math.isclose(a, b, rel_tol=1e-9))
    totals = {r.symbol: r for r in strategy.total_returns(strategy.sma_crossover(df, 3, 8)).collect()}
    for sym in ("A", "B"):
        mine = [e for e in expected if e[0] == sym]
        want = mine[-2][4]
        assert (totals[sym].strategy_total is None) == (want is None)
        if want is not None:
            assert totals[sym].strategy_total == pytest.approx(want - 1)


def test_walk_forward_folds_and_sharpe(spark):
    hours = 24 * 200
    rows = [("A", T0 + dt.timedelta(hours=h), 0.001 * ((h * 7919) % 13 - 6)) for h in range(hours)]
    panel = spark.createDataFrame(rows, "symbol string, timestamp timestamp, port_ret double")
    folds = strategy.walk_forward_folds(panel, train_days=90, test_days=30).orderBy("fold_id").collect()
    t1 = T0 + dt.timedelta(hours=hours)
    expected = []
    k = 0
    while T0 + dt.timedelta(days=30 * k + 120) <= t1:
        expected.append(k)
        k += 1
    assert [f.fold_id for f in folds] == expected
    for f in folds:
        lo = T0 + dt.timedelta(days=30 * f.fold_id)
        assert f.train_rows == sum(1 for r in rows if lo <= r[1] < lo + dt.timedelta(days=90))
        assert f.test_rows == sum(1 for r in rows if lo + dt.timedelta(days=90) <= r[1] < lo + dt.timedelta(days=120))
    scored = {r.fold_id: r for r in strategy.fold_sharpe(panel, strategy.walk_forward_folds(panel)).collect()}
    for f in folds:
        values = [r[2] for r in rows if f.test_start.replace(tzinfo=UTC) <= r[1] < f.test_end.replace(tzinfo=UTC)]
        want = statistics.mean(values) / statistics.stdev(values) * math.sqrt(8760)
        assert scored[f.fold_id].test_hours == len(values)
        assert scored[f.fold_id].test_sharpe == pytest.approx(want, rel=1e-9)


def test_sharpe_and_tail(spark):
    rows = [(T0 + dt.timedelta(hours=h), v) for h, v in enumerate([0.01, None, -0.02, 0.03, 0.0, 0.01, 0.02])]
    df = spark.createDataFrame(rows, "timestamp timestamp, net_ret double")
    got = strategy.returns_sharpe(df).first()
    values = [v for _, v in rows if v is not None]
    assert got.hours == 6
    assert got.sharpe == pytest.approx(statistics.mean(values) / statistics.stdev(values) * math.sqrt(8760))
    assert [r.timestamp.replace(tzinfo=UTC) for r in strategy.tail(df, n=5).collect()] == \
        [t for t, _ in rows][::-1][:5]
    assert [r.timestamp.replace(tzinfo=UTC) for r in strategy.head(df, n=2).collect()] == [t for t, _ in rows][:2]
    one = spark.createDataFrame(rows[:1], "timestamp timestamp, net_ret double")
    assert strategy.returns_sharpe(one).first().sharpe is None
