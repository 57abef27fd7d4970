"""Hand-computed cases for the time-series windows, ranks and positions."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidemark.functions.ranking import average_rank_fraction, quantile_position
from tidemark.operators.quality import ohlc_quality
from tidemark.operators.timeseries import (
    forward_fill, forward_return, full_window_mean, log_return, next_value, running_product,
    trailing_return, with_activity,
)

UTC = dt.timezone.utc


def series(spark, values, column="x", symbol="AAA"):
    rows = [(symbol, dt.datetime(2022, 1, 1, h, tzinfo=UTC), None if v is None else float(v))
            for h, v in enumerate(values)]
    return spark.createDataFrame(rows, f"symbol string, timestamp timestamp, {column} double")


def column(df, expr):
    return [r[0] for r in df.orderBy("symbol", "timestamp").select(expr).collect()]


def test_activity_window(spark):
    assert column(with_activity(series(spark, [0, 10, 20, 0], "volume")), "is_active") == [False, True, True, False]
    assert column(with_activity(series(spark, [None, 10, 20, None], "volume")), "is_active") == [False, True, True, False]
    assert column(with_activity(series(spark, [10, None, 0, 5], "volume")), "is_active") == [True] * 4
    assert column(with_activity(series(spark, [0, None], "volume")), "is_active") == [False, False]


def test_trailing_and_forward_returns(spark):
    df = series(spark, [100, 110, None, 121], "close")
    assert column(df, trailing_return("close")) == [None, pytest.approx(0.1), None, None]
    assert column(df, forward_return("close")) == [pytest.approx(0.1), None, None, None]
    zero = series(spark, [0, 5], "close")
    assert column(zero, trailing_return("close")) == [None, None]


def test_fill_and_next(spark):
    df = series(spark, [None, 0.01, None, 0.02], "funding_rate")
    filled = df.withColumn("f", forward_fill("funding_rate"))
    assert column(filled, "f") == [None, 0.01, 0.01, 0.02]
    assert column(filled, next_value("f")) == [0.01, 0.01, 0.02, None]


def test_full_window_mean(spark):
    df = series(spark, [1, 2, None, 4, 6], "close")
    assert column(df, full_window_mean("close", 2)) == [None, 1.5, None, None, 5.0]


def test_running_product_skips_nulls(spark):
    df = series(spark, [0.1, None, -0.5], "r")
    assert column(df, running_product("r")) == [pytest.approx(1.1), None, pytest.approx(0.55)]


def test_log_return_law(spark):
    df = series(spark, [100, 105, 0, 3, None, 4], "close")
    rows = df.select(log_return("close").alias("l"), trailing_return("close").alias("r")).collect()
    for r in rows:
        if r.l is not None and r.r is not None:
            assert abs((2.718281828459045 ** r.l - 1) - r.r) < 1e-12
    assert rows[0].l is None and rows[2].l is None and rows[3].l is None


def test_cross_sectional_rank_ties_and_nulls(spark):
    t = dt.datetime(2022, 1, 1, tzinfo=UTC)
    rows = [(f"S{i}", t, v) for i, v in enumerate([1.0, 1.0, 2.0, None])]
    df = spark.createDataFrame(rows, "symbol string, timestamp timestamp, s double")
    got = {r.symbol: r.rank for r in df.select("symbol", average_rank_fraction("s").alias("rank")).collect()}
    assert got == {"S0": 0.375, "S1": 0.375, "S2": 0.75, "S3": None}


def test_quantile_positions_are_strict(spark):
    t = dt.datetime(2022, 1, 1, tzinfo=UTC)
    rows = [(f"S{i}", t, float(i)) for i in range(5)]
    df = spark.createDataFrame(rows, "symbol string, timestamp timestamp, s double")
    pos = df.select("symbol", quantile_position(average_rank_fraction("s")).alias("p")).orderBy("symbol")
    assert [r.p for r in pos.collect()] == [0, 0, 0, 0, -1]
    assert spark.range(1).select(quantile_position(F.lit(None).cast("double"))).first()[0] == 0


def test_ohlc_flag(spark):
    rows = [(1.0, 1.5, 0.5, 2.0, 1.0), (1.0, 2.0, 0.5, 1.5, -1.0), (None, None, None, None, None)]
    df = spark.createDataFrame(rows, "open double, high double, low double, close double, volume double")
    assert [r[0] for r in df.select(ohlc_quality()).collect()] == ["ohlc_violation", "ohlc_violation", "ok"]


def test_mark_basis(spark):
    from tidemark.plans.factors import mark_basis

    rows = [(110.0, 100.0), (100.0, 0.0), (None, 100.0), (99.0, None)]
    df = spark.createDataFrame(rows, "close double, mark_price double")
    got = [r[0] for r in df.select(mark_basis()).collect()]
    assert got[0] == pytest.approx(0.1) and got[1:] == [None, None, None]


def test_open_interest_change_factor(spark):
    from tidemark.plans.factors import open_interest_change_factor

    t0 = dt.datetime(2022, 1, 1, tzinfo=UTC)
    rows = []
    for sym, base, growth, active in (("A", 100.0, 0.01, True), ("B", 50.0, 0.02, True), ("C", 10.0, 0.0, False)):
        for h in range(30):
            rows.append((sym, t0 + dt.timedelta(hours=h), base * (1 + growth) ** h, active))
    df = spark.createDataFrame(rows, "symbol string, timestamp timestamp, open_interest double, is_active boolean")
    out = {(r.symbol, r.timestamp.hour + 24 * (r.timestamp.day - 1)): r
           for r in open_interest_change_factor(df, periods=24).collect()}
    assert {s for s, _ in out} == {"A", "B"}
    assert out[("A", 23)].oi_chg_24h is None and out[("A", 23)].oi_rank is None
    assert out[("A", 24)].oi_chg_24h == pytest.approx(1.01 ** 24 - 1)
    assert (out[("A", 24)].oi_rank, out[("B", 24)].oi_rank) == (0.5, 1.0)
