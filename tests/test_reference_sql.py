"""Jobs whose inputs DuckDB can read directly, compared with their reference SQL."""

from __future__ import annotations

import datetime as dt

import duckdb
import pytest

from tidemark.plans import jobs
from tidemark.plans.reports import LATE_ARCHIVES_SQL
from tidemark.sources.coverage import COVERAGE_PLAN_SQL


def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("archives", "universe_lines"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        return round(v, 9)
    return v


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_coverage_plan_matches_sql(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    got = sorted(tuple(_norm(x) for x in r) for r in jobs.archive_coverage_plan(spark, folder).collect())
    want = sorted(tuple(_norm(x) for x in r) for r in duck(folder).execute(COVERAGE_PLAN_SQL).fetchall())
    assert got == want and got


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_late_archives_match_sql(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    got = sorted(tuple(_norm(x) for x in r) for r in jobs.late_archive_report(spark, folder).collect())
    want = sorted(tuple(_norm(x) for x in r) for r in duck(folder).execute(LATE_ARCHIVES_SQL).fetchall())
    assert got == want and got
