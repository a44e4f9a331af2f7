"""Time expressions: event time from the simulation hour, UTC buckets, spans."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Start of the simulation: step 0. Each step is one hour after it.
SIMULATION_START = "2026-04-01 00:00:00"


def event_time_from_step(step: Column, base: str = SIMULATION_START) -> Column:
    """``base`` plus ``step`` hours (negative steps go back); null step gives null."""
    start = F.to_timestamp(F.lit(base))
    return F.timestamp_add("HOUR", step, start)


def floor_div(value: Column, divisor: int) -> Column:
    """``floor(value / divisor)`` for whole numbers.

    The remainder is taken first, so the division is of an exact multiple and
    exact for magnitudes below 2**53: every epoch microsecond and offset.
    """
    d = F.lit(divisor)
    return ((value - F.pmod(value, d)) / d).cast("long")


def bucket_of(ts: Column, micros: int) -> Column:
    """Index of the epoch-aligned bucket of ``micros`` microseconds holding ``ts``."""
    return floor_div(F.unix_micros(ts), micros)


def floor_to(ts: Column, seconds: int) -> Column:
    """Start of the epoch-aligned bucket of ``seconds`` holding ``ts`` (UTC)."""
    micros = F.unix_micros(ts)
    size = seconds * 1_000_000
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(size)))


def minute_of(ts: Column) -> Column:
    return floor_to(ts, 60)


def hour_of(ts: Column) -> Column:
    return floor_to(ts, 3600)


def day_of(ts: Column) -> Column:
    return floor_to(ts, 86400)


def millis_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in whole milliseconds, rounded toward minus infinity."""
    return floor_div(F.unix_micros(later) - F.unix_micros(earlier), 1000)
