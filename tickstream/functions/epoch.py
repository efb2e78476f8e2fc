"""Epoch arithmetic that does not depend on the session time zone.

Timestamps are instants; days, minutes and clock strings are derived in UTC from exact
integer microseconds or milliseconds, so results are the same in every session.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000
US_PER_MINUTE = 60_000_000

# Epoch milliseconds of 0001-01-01T00:00:00Z and 9999-12-31T23:59:59.999Z.
MIN_EPOCH_MS = -62_135_596_800_000
MAX_EPOCH_MS = 253_402_300_799_999


def floor_div(a: Column, b: int) -> Column:
    """Integer division rounded toward negative infinity, exact for bigint inputs."""
    return F.call_function("div", a - F.pmod(a, F.lit(b)), F.lit(b))


def millis_to_timestamp(ms: Column) -> Column:
    """Epoch milliseconds to a timestamp; NULL outside years 1 to 9999 instead of failing."""
    in_range = ms.between(F.lit(MIN_EPOCH_MS), F.lit(MAX_EPOCH_MS))
    return F.when(in_range, F.timestamp_millis(ms))


def timestamp_to_millis(ts: Column) -> Column:
    """Timestamp to epoch milliseconds, rounded down."""
    return floor_div(F.unix_micros(ts), 1000)


def lag_millis(later: Column, earlier_ms: Column) -> Column:
    """Whole milliseconds from an epoch-ms instant to a timestamp, rounded down."""
    return floor_div(F.unix_micros(later) - earlier_ms * F.lit(1000), 1000)


def utc_day_of_millis(ms: Column) -> Column:
    """UTC calendar date of an epoch-millisecond instant."""
    return F.date_from_unix_date(floor_div(ms, MS_PER_DAY).cast("int"))


def utc_minute(ts: Column) -> Column:
    """Timestamp truncated to its UTC minute."""
    us = F.unix_micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(US_PER_MINUTE)))


def utc_clock(ts: Column) -> Column:
    """Time of day of a timestamp as HH:mm:ss in UTC."""
    sec = floor_div(F.unix_micros(ts), 1_000_000)
    of_day = F.pmod(sec, F.lit(86_400))
    return F.format_string(
        "%02d:%02d:%02d",
        F.call_function("div", of_day, F.lit(3600)),
        F.call_function("div", F.pmod(of_day, F.lit(3600)), F.lit(60)),
        F.pmod(of_day, F.lit(60)),
    )


def seconds_between(later: Column, earlier: Column) -> Column:
    """Seconds from one timestamp to another, truncated toward zero."""
    diff_us = F.unix_micros(later) - F.unix_micros(earlier)
    return F.call_function("div", diff_us, F.lit(1_000_000))
