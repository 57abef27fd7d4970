"""Strict text-to-number parsing of CSV cells."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tidemark.functions.numeric import decimal_cell, integer_cell

# Cells made up for the test, including malformed ones.
DECIMALS = {
    "1.5": 1.5, "-0.25": -0.25, "+.5": 0.5, "5.": 5.0, "1e3": 1000.0, "2.5E-2": 0.025, "007": 7.0,
    "": None, "NaN": None, "-NaN": None, "Infinity": None, "-Infinity": None, "inf": None, "null": None,
    "1.2.3": None, "-": None, "+": None, ".": None, "e5": None, "1e": None, " 1.5": None, "1.5 ": None,
    "1.5d": None, "1.5f": None, "0x1p3": None, "0X1P3": None, "1e999": None, "-1e999": None, "1,5": None,
    "1_000": None, "١٢": None,
}
INTEGERS = {"1640995200000": 1640995200000, "-5": -5, "+7": 7, "": None, "1.0": None, "1e3": None,
            " 12": None, "12 ": None, "9" * 30: None, "abc": None}


@pytest.mark.parametrize("table,fn", [(DECIMALS, decimal_cell), (INTEGERS, integer_cell)])
def test_cells(spark, table, fn):
    df = spark.createDataFrame([(k,) for k in table], "c string")
    got = {r.c: r.v for r in df.select("c", fn(F.col("c")).alias("v")).collect()}
    assert got == table
