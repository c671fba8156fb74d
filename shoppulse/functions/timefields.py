"""Day and hour text from epoch milliseconds, in a chosen zone, independent of the session zone."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Epoch milliseconds of the years 1 to 9999.
FIRST_MS, LAST_MS = -62_135_596_800_000, 253_402_300_799_999


def in_calendar(epoch_ms: Column) -> Column:
    """False for times before year 1 or after year 9999, which have no day or hour."""
    return epoch_ms.between(FIRST_MS, LAST_MS)


def _epoch() -> Column:
    # Text to timestamp_ntz involves no zone; a Python datetime literal would be shifted by the
    # session zone on its way to timestamp_ntz.
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def wall_clock(epoch_ms: Column, tz: str = "UTC") -> Column:
    """Local wall-clock time (timestamp_ntz) of an instant given in epoch milliseconds.

    Null outside the calendar's years, so that no message can stop a job by its time.
    """
    utc = F.timestamp_add("MILLISECOND", F.when(in_calendar(epoch_ms), epoch_ms), _epoch())
    if tz.upper() in ("UTC", "Z", "GMT", "ETC/UTC"):
        return utc
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc)


def day_text(epoch_ms: Column, tz: str = "UTC") -> Column:
    """yyyy-MM-dd of the instant in zone ``tz``."""
    return F.date_format(wall_clock(epoch_ms, tz), "yyyy-MM-dd")


def hour_text(epoch_ms: Column, tz: str = "UTC") -> Column:
    """Two-digit hour 00-23 of the instant in zone ``tz``."""
    return F.date_format(wall_clock(epoch_ms, tz), "HH")


def epoch_ms(ts: Column) -> Column:
    """Epoch milliseconds of a timestamp column."""
    return F.unix_millis(ts)


def interval_start(ms: Column, length_ms: int) -> Column:
    """Start, in epoch ms, of the fixed interval of ``length_ms`` holding ``ms``."""
    return F.floor(ms / F.lit(length_ms)).cast("bigint") * F.lit(length_ms)


def parse_day(day: str) -> _dt.date:
    """A yyyy-MM-dd report date; raises ValueError when it does not parse."""
    return _dt.datetime.strptime(day, "%Y-%m-%d").date()


def day_before(day: str) -> str:
    return (parse_day(day) - _dt.timedelta(days=1)).isoformat()
