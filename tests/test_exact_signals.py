"""Values of signals and condensed views, computed by hand or in plain Python."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tidemark.plans import factors, reports, strategy
from tidemark.streaming import PanelStream

START = dt.datetime(2022, 1, 1)


def hours(spark, columns, rows):
    """Rows of one symbol, one an hour."""
    data = [("A", START + dt.timedelta(hours=i), *row) for i, row in enumerate(rows)]
    return spark.createDataFrame(data, "symbol string, timestamp timestamp, " + columns)


def test_flat_price_holds_no_position(spark):
    prices = [0.3, 0.7, 0.2] + [0.1] * 12
    panel = hours(spark, "close double, fwd_ret_1h double", [(p, 0.0) for p in prices])
    rows = strategy.sma_crossover(panel, fast=3, slow=7).orderBy("timestamp").collect()
    assert len(rows) == len(prices) - 6
    for i, row in enumerate(rows, start=6):
        fast, slow = sum(prices[i - 2:i + 1]) / 3, sum(prices[i - 6:i + 1]) / 7
        assert row.sma_fast == pytest.approx(fast) and row.sma_slow == pytest.approx(slow)
        expected = 0.0 if abs(fast - slow) < 1e-9 else 1.0 if fast > slow else -1.0
        assert row.target_position == expected
    assert [r.target_position for r in rows[-6:]] == [0.0] * 6


def test_crossover_needs_whole_windows(spark):
    panel = hours(spark, "close double, fwd_ret_1h double", [(1.0, 0.0), (None, 0.0), (2.0, 0.0), (3.0, 0.0), (5.0, 0.0)])
    rows = strategy.sma_crossover(panel, fast=2, slow=3).collect()
    assert [(r.sma_fast, r.sma_slow, r.target_position) for r in rows] == [(4.0, pytest.approx(10 / 3), 1.0)]


def test_rounding_noise_of_vwap_ranks_as_ties(spark):
    data = [(s, START, p, v, p * v) for s, p, v in [("A", 0.1, 3.3), ("B", 7.7, 1.1), ("C", 1.3, 0.7)]]
    panel = spark.createDataFrame(data, "symbol string, timestamp timestamp, close double, volume double, dollar_volume double")
    assert {r[0] for r in panel.select(factors.vwap_deviation()).collect()} == {0.0}


def test_funding_carry_uses_earlier_payments_only(spark):
    paid = [0.1, None, 0.2, 0.3, None, 0.7, None]
    panel = hours(spark, "paid_funding_rate double", [(x,) for x in paid])
    carry = [r.carry for r in strategy.with_funding_carry(panel).orderBy("timestamp").collect()]
    assert carry == [None, None, None, None, pytest.approx(0.2), pytest.approx(0.2), pytest.approx(0.4)]


def test_daily_bars_skip_nulls(spark):
    rows = [(None, None, None, None, None, None, None, 5.0, 1.0, False)] * 24
    rows[3] = (2.0, 4.0, 1.0, 3.0, 10.0, 30.0, 0.01, 6.0, 1.0, True)
    rows[9] = (3.0, 3.5, 2.5, 2.0, 1.0, 2.0, None, 6.0, 2.0, True)
    rows += [(4.0, 4.0, 4.0, 4.0, 1.0, 4.0, 0.02, 7.0, 3.0, True)]
    panel = hours(spark, "open double, high double, low double, close double, volume double, dollar_volume double, "
                         "paid_funding_rate double, mark_price double, open_interest double, is_active boolean", rows)
    first, second = reports.daily_bars(panel).orderBy("day").collect()
    assert first[2:] == (2.0, 4.0, 1.0, 2.0, 11.0, 32.0, 0.01, 5.0, 1.0, True, None)
    assert second.ret_1d == 1.0 and second.funding_paid == 0.02


def test_liquid_universe_looks_one_month_back(spark):
    days = [(s, dt.datetime(2022, m, 5), v) for s, m, v in
            [("A", 1, 5.0), ("B", 1, 9.0), ("C", 1, 5.0), ("D", 1, 0.0), ("A", 2, 1.0), ("E", 2, None)]]
    panel = spark.createDataFrame(days, "symbol string, timestamp timestamp, dollar_volume double")
    found = [(str(r.month), r.symbol, r.liquidity_rank) for r in
             reports.liquid_universe(panel, size=2).orderBy("month", "liquidity_rank").collect()]
    assert found == [("2022-02-01", "B", 1), ("2022-02-01", "A", 2), ("2022-03-01", "A", 1)]


def test_stream_fails_when_its_state_cannot_be_read(spark, scratch):
    stream = PanelStream(spark, spark.createDataFrame([("A",)], "symbol string"), scratch)
    assert stream.lines() is None
    broken = f"{scratch}/lines/batch_id=0/attempt=a"
    spark.range(1).select(F.lit("made up, not Parquet")).write.text(broken)
    with pytest.raises(Exception) as failure:
        stream.lines()
    assert not isinstance(failure.value, AnalysisException) or "PATH_NOT_FOUND" not in str(failure.value)
