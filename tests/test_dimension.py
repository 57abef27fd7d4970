"""Symbol dimension, contract specs and the instrument list.

Contract-spec payloads here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

import duckdb
import pytest
from tidemark.schemas import EXCHANGE_INFO_SCHEMA
from tidemark.sources.specs import flatten_contract_specs
from tidemark.sources.tables import read_universe_lines
from tidemark.sources.universe import read_universe
from tidemark.sources.universe_sql import UNIVERSE_SQL

UTC = dt.timezone.utc


def day(n):
    return dt.datetime(2022, 1, n, tzinfo=UTC)


def naive(t):
    return None if t is None else t.replace(tzinfo=None)


def mini_panel(spark, rows):
    return spark.createDataFrame(rows, "timestamp timestamp, symbol string, is_active boolean, funding_rate double")


def no_specs(spark):
    return flatten_contract_specs(spark.createDataFrame([], EXCHANGE_INFO_SCHEMA))


def _body(entries):
    return json.dumps({"timezone": "UTC", "symbols": entries})


def _entry(symbol, onboard=1640995200000, filters=None, **extra):
    base = {"symbol": symbol, "baseAsset": symbol[:-4], "quoteAsset": "USDT", "marginAsset": "USDT",
            "contractType": "PERPETUAL", "status": "TRADING", "onboardDate": onboard,
            "deliveryDate": 4133404800000, "filters": filters if filters is not None else []}
    base.update(extra)
    return base


def test_spec_flattening_edge_cases(spark):
    f_full = [{"filterType": "PRICE_FILTER", "tickSize": "0.1"}, {"filterType": "PRICE_FILTER", "tickSize": "0.01"},
              {"filterType": "LOT_SIZE", "stepSize": "0.001", "minQty": "0.002"},
              {"filterType": "MIN_NOTIONAL", "notional": "5"}]
    f_no_notional = [{"filterType": "MIN_NOTIONAL"}]
    old = _body([_entry("OLDUSDT")])
    page1 = _body([_entry("AAAUSDT", filters=f_full), _entry("BBBUSDT", onboard=0, filters=f_no_notional),
                   _entry("AAAUSDT", status="FIRST_COPY", filters=f_full)])
    page2 = json.dumps({"symbols": [{k: v for k, v in _entry("CCCUSDT").items() if k != "filters"},
                                    _entry("AAAUSDT", status="LATEST", filters=f_full)]})
    error = json.dumps({"code": -1003, "msg": "Too many requests"})
    t_old, t_new = dt.datetime(2022, 1, 1, tzinfo=UTC), dt.datetime(2022, 1, 2, tzinfo=UTC)
    rows = [(1, t_old, 200, old), (2, t_new, 200, page1), (3, t_new, 200, page2), (4, t_new, 429, error)]
    specs = {r.symbol: r for r in flatten_contract_specs(spark.createDataFrame(rows, EXCHANGE_INFO_SCHEMA)).collect()}
    assert set(specs) == {"AAAUSDT", "BBBUSDT", "CCCUSDT"}
    a = specs["AAAUSDT"]
    assert a.status == "LATEST" and a.tick_size == 0.01 and a.lot_size == 0.001 and a.min_qty == 0.002
    assert a.min_notional == 5.0 and a.listing_time == dt.datetime(2022, 1, 1)
    b = specs["BBBUSDT"]
    assert b.listing_time is None and b.min_notional == 0.0 and b.tick_size is None
    c = specs["CCCUSDT"]
    assert c.min_notional is None and c.tick_size is None
    only_error = spark.createDataFrame([(9, t_new, 429, error)], EXCHANGE_INFO_SCHEMA)
    assert flatten_contract_specs(only_error).count() == 0
    odd = _body([_entry("TXTUSDT", onboard="1640995200000", tickSize=1), _entry("NUMUSDT")])
    odd_specs = {r.symbol: r for r in flatten_contract_specs(
        spark.createDataFrame([(10, t_new, 200, odd)], EXCHANGE_INFO_SCHEMA)).collect()}
    assert set(odd_specs) == {"TXTUSDT", "NUMUSDT"}
    assert odd_specs["TXTUSDT"].listing_time == dt.datetime(2022, 1, 1)


def test_universe_tokens(spark):
    # Instrument list lines made up for the test, with comments, tabs and CRs.
    lines = ["# list, block 0", "AAAUSDT, BBBUSDT,CCCUSDT", "\tDDDUSDT   \r", "#EEEUSDT  FFFUSDT",
             "", "aaausdt", "AAAUSDT", "GGGUSDT\u00a0HHHUSDT\u3000IIIUSDT\x1fJJJUSDT\x85KKKUSDT"]
    df = spark.createDataFrame(list(enumerate(lines)), "line_id bigint, line string")
    got = sorted(r.symbol for r in read_universe(df).collect())
    assert got == sorted(["list", "block", "0", "AAAUSDT", "BBBUSDT", "CCCUSDT", "DDDUSDT", "FFFUSDT", "aaausdt",
                          "GGGUSDT", "HHHUSDT", "IIIUSDT", "JJJUSDT", "KKKUSDT"])
    con = duckdb.connect()
    con.register("universe_lines", df.toPandas())
    assert sorted(r[0] for r in con.execute(UNIVERSE_SQL).fetchall()) == got


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_universe_matches_reference_sql(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    got = sorted(r.symbol for r in read_universe(read_universe_lines(spark, folder)).collect())
    con = duckdb.connect()
    con.execute(f"CREATE VIEW universe_lines AS SELECT * FROM read_parquet('{folder}/universe_lines.parquet')")
    want = sorted(r[0] for r in con.execute(UNIVERSE_SQL).fetchall())
    assert got == want and got
