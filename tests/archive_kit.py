"""Builders for small archive stores used by the tests.

All market data here is made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import io
import zipfile

from tidemark.schemas import ARCHIVE_SCHEMA

UTC = dt.timezone.utc
HOUR_MS = 3_600_000
BASE = dt.datetime(2022, 1, 1, tzinfo=UTC)


def ms(hours: float, offset_ms: int = 0) -> int:
    """Epoch ms of 2022-01-01 00:00 UTC plus ``hours`` (plus a jitter)."""
    return int((BASE + dt.timedelta(hours=hours)).timestamp() * 1000) + offset_ms


def zipped(text: str, name: str = "data.csv", extra_member: bool = False) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        archive.writestr(name, text)
        if extra_member:
            archive.writestr("readme.txt", "not data\n")
    return buffer.getvalue()


def kline(hours: float, o, h, l, c, v, offset_ms: int = 0) -> str:
    def cell(x):
        return "" if x is None else str(x)
    return ",".join([str(ms(hours, offset_ms)), cell(o), cell(h), cell(l), cell(c), cell(v),
                     str(ms(hours) + HOUR_MS - 1), "0", "0", "0", "0", "0"])


class Store:
    """An in-memory archive store: add files, then make a DataFrame."""

    def __init__(self):
        self.rows = []
        self.next_id = 1

    def add(self, path: str, content: bytes, landed: dt.datetime | None = None, file_id: int | None = None):
        fid = file_id if file_id is not None else self.next_id
        self.next_id = max(self.next_id, fid) + 1
        self.rows.append((fid, path, landed or BASE, len(content), content))
        return fid

    def add_text(self, path: str, text: str, **kw):
        return self.add(path, zipped(text), **kw)

    def frame(self, spark):
        return spark.createDataFrame(self.rows, ARCHIVE_SCHEMA)


def universe_frame(spark, symbols):
    return spark.createDataFrame([(s,) for s in symbols], "symbol string")
