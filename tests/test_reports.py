"""Quality reports, fingerprint and the listing screen on small made-up panels."""

from __future__ import annotations

import datetime as dt

from tidemark.operators import quality
from tidemark.plans.reports import fingerprint, restated_rows, screen_universe
from tidemark.schemas import PANEL_SCHEMA

UTC = dt.timezone.utc


def panel_rows(symbol, closes, active=None, volume=None):
    rows = []
    for h, c in enumerate(closes):
        ts = dt.datetime(2022, 1, 1, tzinfo=UTC) + dt.timedelta(hours=h)
        act = True if active is None else active[h]
        vol = 1.0 if volume is None else volume[h]
        rows.append((ts, c, c, c, c, vol, None if c is None else "ok", 0.1, c, 5.0, symbol, act,
                     None if c is None else c * vol, 0.1, None, None))
    return rows


def test_gaps_inside_active_life(spark):
    closes = [1.0] + [None] * 5 + [2.0, None, None, 3.0] + [None] * 6
    active = [True] * 10 + [False] * 6
    df = spark.createDataFrame(panel_rows("A", closes, active), PANEL_SCHEMA)
    gaps = quality.find_gaps(df, longer_than=4).collect()
    assert [(g.gap_start.hour, g.gap_end.hour, g.hours) for g in gaps] == [(1, 5, 5)]


def test_integrity_counts(spark):
    rows = panel_rows("A", [1.0, 2.0, 3.0], volume=[1.0, -2.0, 1.0])
    rows.append(rows[1])
    rows.append(rows[2][:0] + (rows[2][0] + dt.timedelta(hours=3),) + rows[2][1:])
    df = spark.createDataFrame(rows, PANEL_SCHEMA)
    r = quality.audit_integrity(df).first()
    assert (r.rows, r.duplicate_keys, r.irregular_steps, r.negative_volume) == (5, 1, 1, 2)


def test_fill_gaps_and_empty_symbols(spark):
    df = spark.createDataFrame(panel_rows("A", [None, 2.0, None, 4.0]) + panel_rows("B", [None, None]),
                               PANEL_SCHEMA)
    filled = {(r.symbol, r.timestamp.hour): r for r in quality.fill_gaps(df).collect()}
    assert filled[("A", 0)].close is None and not filled[("A", 0)].filled
    assert filled[("A", 2)].close == 2.0 and filled[("A", 2)].volume == 0.0 and filled[("A", 2)].filled
    assert filled[("A", 2)].dollar_volume == 0.0 and filled[("A", 2)].high == 2.0
    assert [r.symbol for r in quality.empty_symbols(df).collect()] == ["B"]


def test_ohlc_audit(spark):
    rows = panel_rows("A", [1.0, 2.0])
    bad = list(rows[0])
    bad[1:5] = [1.0, 1.5, 0.5, 2.0]  # high below the close only
    rows[0] = tuple(bad)
    inactive = panel_rows("B", [1.0], active=[False])
    out = {r.symbol: r for r in quality.audit_ohlc(spark.createDataFrame(rows + inactive, PANEL_SCHEMA)).collect()}
    assert set(out) == {"A"}
    assert (out["A"].active_rows, out["A"].high_violations, out["A"].high_ok, out["A"].low_ok) == (2, 1, False, True)


def test_fingerprint_ignores_order_and_layout(spark):
    rows = panel_rows("A", [1.0, None, 3.0]) + panel_rows("B", [2.0, 2.5])
    a = spark.createDataFrame(rows, PANEL_SCHEMA)
    b = spark.createDataFrame(list(reversed(rows)), PANEL_SCHEMA).repartition(3)
    fa, fb = fingerprint(a).first(), fingerprint(b).first()
    assert fa == fb and fa.rows == 5
    changed = list(rows)
    changed[1] = changed[1][:1] + (0.0,) + changed[1][2:]
    assert fingerprint(spark.createDataFrame(changed, PANEL_SCHEMA)).first().fingerprint != fa.fingerprint
    assert fingerprint(spark.createDataFrame(rows[:-1], PANEL_SCHEMA)).first().fingerprint != fa.fingerprint


def test_restated_rows(spark):
    before = spark.createDataFrame(panel_rows("A", [1.0, 2.0, None]), PANEL_SCHEMA)
    after_rows = panel_rows("A", [1.0, 2.5, None, 4.0])
    after = spark.createDataFrame(after_rows, PANEL_SCHEMA)
    got = sorted((r.timestamp.hour, r.change) for r in restated_rows(before, after).collect())
    assert got == [(1, "changed"), (3, "added")]
    assert sorted(r.change for r in restated_rows(after, before).collect()) == ["changed", "removed"]


def test_screen_universe(spark):
    panel = spark.createDataFrame(panel_rows("A", [1.0]) + panel_rows("B", [1.0]) + panel_rows("C", [1.0]),
                                  PANEL_SCHEMA)
    dim = spark.createDataFrame([("A", dt.datetime(2022, 1, 1, tzinfo=UTC)), ("B", None),
                                 ("C", dt.datetime(2022, 7, 1, tzinfo=UTC))], "symbol string, listing_time timestamp")
    cutoff = dt.datetime(2022, 6, 1, tzinfo=UTC)
    assert [r.symbol for r in screen_universe(panel, dim, cutoff).collect()] == ["A"]
    none = dim.where("symbol = 'C'")
    assert screen_universe(panel, none, cutoff).count() == 0


def test_late_archives_against_brute_force(spark):
    from tidemark.plans.reports import late_archives
    from tidemark.schemas import ARCHIVE_SCHEMA

    # Archive rows made up for the test; contents are irrelevant here.
    rows = [
        (1, "klines/A/A-1h-2022-01.zip", dt.datetime(2022, 2, 1, 12, tzinfo=UTC), 1, b"x"),
        (2, "klines/A/A-1h-2022-01.zip", dt.datetime(2022, 2, 3, 0, tzinfo=UTC), 1, b"x"),
        (3, "openInterest/A/A-metrics-2022-01-05.zip", dt.datetime(2022, 1, 7, 1, tzinfo=UTC), 1, b"x"),
        (4, "openInterest/A/A-metrics-2022-01-05.zip", dt.datetime(2022, 1, 6, 3, tzinfo=UTC), 1, b"x"),
        (5, "klines/A/readme.txt", dt.datetime(2023, 1, 1, tzinfo=UTC), 1, b"x"),
    ]
    got = {r.file_id: r.delay_hours for r in late_archives(spark.createDataFrame(rows, ARCHIVE_SCHEMA)).collect()}
    assert got == {2: 48.0, 3: 25.0}


def test_funding_schedule_changes(spark):
    from tidemark.plans.reports import funding_schedule_changes

    hours = [0, 8, 16, 24, 28, 32, 36, 44]
    rows = [("A", dt.datetime(2022, 1, 1, tzinfo=UTC) + dt.timedelta(hours=h), 0.0001) for h in hours]
    df = spark.createDataFrame(rows, "symbol string, timestamp timestamp, funding_rate double")
    got = [(r.timestamp.hour + 24 * (r.timestamp.day - 1), r.previous_interval_hours, r.interval_hours)
           for r in funding_schedule_changes(df).orderBy("timestamp").collect()]
    assert got == [(28, 8.0, 4.0), (44, 4.0, 8.0)]
