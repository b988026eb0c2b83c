"""Day boundaries, computed without depending on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def local_day(local_ts: Column) -> Column:
    """Calendar date of a wall-clock ``timestamp_ntz`` (no zone shift)."""
    return local_ts.cast("date")


def utc_day(ts: Column) -> Column:
    """Calendar date of a UTC instant on the UTC clock."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def day_in_zone(ts: Column, zone: str) -> Column:
    """Calendar date of a UTC instant on the wall clock of ``zone``.

    ``from_utc_timestamp`` shifts the instant by the zone's offset at that
    moment (daylight saving included); the day is then read on the UTC clock,
    so the session time zone plays no part.
    """
    return utc_day(F.from_utc_timestamp(ts, zone))


def utc_midnight(day: Column) -> Column:
    """The instant 00:00 UTC of a date."""
    return F.timestamp_seconds(F.unix_date(day).cast("long") * F.lit(86_400))


def wall_clock_instant(local_ts: Column) -> Column:
    """A wall-clock ``timestamp_ntz`` as the instant with the same UTC reading.

    Useful where Spark needs a ``timestamp`` (event-time windows and
    watermarks) but the day boundaries must be the merchant's.
    """
    micros = (F.unix_date(local_ts.cast("date")).cast("long") * F.lit(MICROS_PER_DAY)
              + (F.hour(local_ts) * 3600 + F.minute(local_ts) * 60).cast("long") * F.lit(1_000_000)
              + (F.date_part(F.lit("SECOND"), local_ts) * F.lit(1_000_000)).cast("long"))
    return F.timestamp_micros(micros)
