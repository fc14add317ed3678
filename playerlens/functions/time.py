"""Time expressions. Event time is the client's epoch-millisecond ``ts_ms``;
windows are epoch-aligned and half-open, [start, end), in UTC."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


# First and last millisecond of the years 1 to 9999. Clients set event times, and
# one outside a timestamp's range must not stop a job.
FIRST_MS, LAST_MS = -62_135_596_800_000, 253_402_300_799_999


def valid_ms(ms: Column) -> Column:
    """``ms`` where it is a time that a timestamp can hold, else null."""
    return F.when(ms.between(FIRST_MS, LAST_MS), ms)


def timestamp_of_ms(ms: Column | str) -> Column:
    """An epoch-millisecond time as a timestamp; null when out of range."""
    return F.timestamp_millis(valid_ms(F.col(ms) if isinstance(ms, str) else ms))


def event_time(ts_ms: str = "ts_ms") -> Column:
    return timestamp_of_ms(ts_ms)


def window_of(time_col: Column | str, length: str, slide: str | None = None) -> Column:
    return F.window(time_col, length, slide) if slide else F.window(time_col, length)


def window_columns(window_col: str = "window") -> list[Column]:
    return [F.col(f"{window_col}.start").alias("window_start"), F.col(f"{window_col}.end").alias("window_end")]


def hour_of_ms(ts_ms: Column) -> Column:
    """``ts_ms`` truncated to the hour, as a UTC timestamp."""
    return timestamp_of_ms(ts_ms - F.pmod(ts_ms, F.lit(3_600_000)))


def day_of_ms(ts_ms: Column) -> Column:
    """UTC date of an epoch-millisecond time."""
    return F.date_from_unix_date(F.floor(valid_ms(ts_ms) / F.lit(86_400_000)).cast("int"))


def utc_text(ts: Column, fmt: str) -> Column:
    """Format a timestamp; jobs pin the session time zone to UTC."""
    return F.date_format(ts, fmt)
