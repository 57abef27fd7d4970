"""Exact quantiles and the column summary against numpy."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tidemark.operators.aggregates import describe_column, exact_quantiles


@pytest.mark.parametrize("kind", ["spread", "ties", "tiny"])
def test_exact_quantiles_match_numpy(spark, kind):
    rng = random.Random(11)
    if kind == "spread":
        values = [rng.gauss(0, 1) for _ in range(5000)]
    elif kind == "ties":
        values = [0.0] * 4000 + [rng.uniform(-1e-13, 1e-13) for _ in range(300)] + [1.0, 2.0]
    else:
        values = [3.0, 1.0]
    rows = [(v,) for v in values] + [(None,)] * 7
    df = spark.createDataFrame(rows, "x double")
    got = exact_quantiles(df, "x", [0.25, 0.5, 0.75], accuracy=100)
    want = np.quantile(np.array(values), [0.25, 0.5, 0.75], method="linear")
    assert got == pytest.approx(list(want), abs=1e-15)


def test_describe_column(spark):
    rows = [(1.0,), (2.0,), (None,), (4.0,), (10.0,)]
    r = describe_column(spark.createDataFrame(rows, "x double"), "x").first()
    assert (r["count"], r.null_count, r["min"], r["max"]) == (4, 1, 1.0, 10.0)
    assert r.q25 == pytest.approx(1.75) and r.q50 == pytest.approx(3.0) and r.q75 == pytest.approx(5.5)
    assert r.std == pytest.approx(np.std([1, 2, 4, 10], ddof=1))
    one = describe_column(spark.createDataFrame([(5.0,), (None,)], "x double"), "x").first()
    assert one.std is None and one.q50 == 5.0
    none = describe_column(spark.createDataFrame([(None,)], "x double"), "x").first()
    assert none["count"] == 0 and none.mean is None and none.q25 is None
