"""A plain-Python panel build, row by row, to check the Spark build against."""

from __future__ import annotations

import datetime as dt

UTC = dt.timezone.utc
HOUR = dt.timedelta(hours=1)


def _div(a, b):
    if a is None or b is None or b == 0:
        return None
    return a / b


def brute_force_panel(candles, funding, marks, interest, universe, start, end_date=None):
    """``candles``: {(symbol, hour): (o, h, l, c, v)}; the others {(symbol, hour): value}.

    Returns {(symbol, hour): row dict} with the 16 panel columns.
    """
    requested = set(universe)
    with_candles = {s for (s, _) in candles}
    kept = sorted(requested & with_candles)
    if end_date is None:
        hours = [h for (s, h) in candles if s in requested]
        end_date = max(hours).date() if hours else start.date()
    grid_end = dt.datetime(end_date.year, end_date.month, end_date.day, 23, tzinfo=UTC)
    grid = []
    t = start
    while t < grid_end:
        grid.append(t)
        t += HOUR
    out = {}
    for s in kept:
        rows = []
        last_f = last_m = last_oi = None
        for t in grid:
            c = candles.get((s, t))
            o, h, l, cl, v = c if c is not None else (None,) * 5
            if (s, t) in funding and funding[(s, t)] is not None:
                last_f = funding[(s, t)]
            if (s, t) in marks and marks[(s, t)] is not None:
                last_m = marks[(s, t)]
            if (s, t) in interest and interest[(s, t)] is not None:
                last_oi = interest[(s, t)]
            quality = None
            if c is not None:
                hi_ref = max([x for x in (o, l, cl) if x is not None], default=None)
                lo_ref = min([x for x in (o, h, cl) if x is not None], default=None)
                bad = ((h is not None and hi_ref is not None and h < hi_ref)
                       or (l is not None and lo_ref is not None and l > lo_ref)
                       or (h is not None and l is not None and h < l)
                       or (v is not None and v < 0))
                quality = "ohlc_violation" if bad else "ok"
            rows.append(dict(timestamp=t, open=o, high=h, low=l, close=cl, volume=v, data_quality=quality,
                             funding_rate=last_f, mark_price=last_m, open_interest=last_oi, symbol=s))
        traded = [r["timestamp"] for r in rows if r["volume"] is not None and r["volume"] > 0]
        first, last = (min(traded), max(traded)) if traded else (None, None)
        for i, r in enumerate(rows):
            r["is_active"] = first is not None and first <= r["timestamp"] <= last
            r["dollar_volume"] = None if r["close"] is None or r["volume"] is None else r["close"] * r["volume"]
            r["next_funding_rate"] = rows[i + 1]["funding_rate"] if i + 1 < len(rows) else None
            prev_close = rows[i - 1]["close"] if i > 0 else None
            next_close = rows[i + 1]["close"] if i + 1 < len(rows) else None
            ratio = _div(r["close"], prev_close)
            r["ret_1h"] = None if ratio is None else ratio - 1
            fwd = _div(next_close, r["close"])
            r["fwd_ret_1h"] = None if fwd is None else fwd - 1
            out[(s, r["timestamp"])] = r
    return out
