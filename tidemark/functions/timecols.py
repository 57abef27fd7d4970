"""Time expressions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

_HOUR_MS = 3_600_000
# Epoch milliseconds of 0001-01-01 and 9999-12-31 23:59:59.999: the span a
# timestamp can hold.  Values outside it are treated as unreadable.
_MIN_MS = -62_135_596_800_000
_MAX_MS = 253_402_300_799_999


def epoch_ms_to_hour(ms: Column) -> Column:
    """Epoch milliseconds to the UTC timestamp of the hour that contains them."""
    inside = ms.between(_MIN_MS, _MAX_MS)
    return F.when(inside, F.timestamp_millis(ms - F.pmod(ms, F.lit(_HOUR_MS))))


def floor_to_hour(ts: Column) -> Column:
    """Floor a timestamp to its UTC hour."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(_HOUR_MS * 1000)))


def parse_utc_seconds(text: Column, checked: bool = False) -> Column:
    """Parse exactly ``YYYY-MM-DD HH:MM:SS`` as a UTC instant; NULL otherwise.

    Uses Spark's fast string-to-timestamp cast with an explicit ``Z`` zone, so
    the session time zone plays no part.  ``checked`` skips the shape test when
    the caller has already matched the text against that form.
    """
    parsed = F.concat(text, F.lit("Z")).try_cast("timestamp")
    if checked:
        return parsed
    well_formed = text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$")
    return F.when(well_formed, parsed)
