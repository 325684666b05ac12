"""Column expressions shared by the jobs.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation.  Time labels are computed from epoch microseconds and do not
depend on the session time zone: a minute label is always the UTC minute.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from quoteflow import schemas

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * 60 * MICROS_PER_MINUTE

DEFAULT_LOOKBACK = dt.timedelta(hours=1)


def to_utc_datetime(value: str | dt.datetime) -> dt.datetime:
    """Parse an instant; text and naive datetimes are read as UTC."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.strip().replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return value.astimezone(dt.timezone.utc)


def epoch_micros(value: str | dt.datetime) -> int:
    delta = to_utc_datetime(value) - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * MICROS_PER_SECOND + delta.microseconds


def instant(value: str | dt.datetime) -> Column:
    """A timestamp literal for a UTC instant, independent of the session time zone."""
    return F.timestamp_micros(F.lit(epoch_micros(value)))


def micros(t: Column | str) -> Column:
    return F.unix_micros(F.col(t) if isinstance(t, str) else t)


def minute_label(t: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm`` of the UTC minute holding instant ``t``."""
    us = micros(t)
    in_day = F.pmod(us, F.lit(MICROS_PER_DAY))
    day = F.date_from_unix_date(((us - in_day) / F.lit(MICROS_PER_DAY)).cast("int"))
    minute_of_day = (in_day / F.lit(MICROS_PER_MINUTE)).cast("int")
    hh = F.lpad((minute_of_day / 60).cast("int").cast("string"), 2, "0")
    mm = F.lpad((minute_of_day % 60).cast("string"), 2, "0")
    return F.concat(day.cast("string"), F.lit(" "), hh, F.lit(":"), mm)


def format_instant(t: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss.SSSSSS`` of instant ``t`` in UTC, as the logs write it."""
    us = micros(t)
    in_day = F.pmod(us, F.lit(MICROS_PER_DAY))
    seconds = (in_day / F.lit(MICROS_PER_SECOND)).cast("long")
    fraction = F.lpad(F.pmod(us, F.lit(MICROS_PER_SECOND)).cast("string"), 6, "0")

    def two(value: Column) -> Column:
        return F.lpad(value.cast("string"), 2, "0")

    return F.concat(
        utc_date(t).cast("string"),
        F.lit(" "),
        two((seconds / 3600).cast("long")),
        F.lit(":"),
        two(((seconds % 3600) / 60).cast("long")),
        F.lit(":"),
        two(seconds % 60),
        F.lit("."),
        fraction,
    )


def format_date(d: Column | str) -> Column:
    """``yyyy-MM-dd`` of a date."""
    return (F.col(d) if isinstance(d, str) else d).cast("string")


def utc_date(t: Column | str) -> Column:
    """The UTC calendar date of instant ``t``."""
    us = micros(t)
    return F.date_from_unix_date(((us - F.pmod(us, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)).cast("int"))


def in_trailing_range(
    t: Column | str, as_of: str | dt.datetime, lookback: dt.timedelta | None
) -> Column:
    """``as_of - lookback < t <= as_of``; with no lookback, the whole log.

    Both bounds are literals, so the predicate is pushed down to the Parquet scan.
    """
    t = F.col(t) if isinstance(t, str) else t
    if lookback is None:
        return F.lit(True)
    lower_us = epoch_micros(as_of) - int(lookback / dt.timedelta(microseconds=1))
    return (t > F.timestamp_micros(F.lit(lower_us))) & (t <= instant(as_of))


def seconds_between(earlier: Column, later: Column) -> Column:
    """Difference of two instants in seconds, to the microsecond."""
    return (micros(later) - micros(earlier)) / F.lit(float(MICROS_PER_SECOND))


def shift(t: Column | str, offset: dt.timedelta) -> Column:
    """Instant ``t`` moved by an exact offset."""
    us = int(offset / dt.timedelta(microseconds=1))
    return F.timestamp_micros(micros(t) + F.lit(us))


# ---- pricing -------------------------------------------------------------


def base_price(unit_price: Column, quantity: Column) -> Column:
    """Unit price times quantity, exact."""
    return (unit_price * quantity).cast(schemas.MONEY)


def shipping_price(weight: Column, quantity: Column, weight_rate: Column, distance: Column) -> Column:
    """Weight x quantity x rate x hops, exact to twelve decimals; 0 within one neighborhood.

    The integer factors are multiplied as 64-bit integers first, so the decimal
    product never needs to give up precision.
    """
    hops_units = (quantity.cast("long") * distance.cast("long")).cast("decimal(19,0)")
    return (weight * weight_rate * hops_units).cast(schemas.EXACT_MONEY)


def total_price(base: Column, shipping: Column) -> Column:
    """Base plus shipping, rounded once to cents with halves going up."""
    exact = base.cast("decimal(20,2)") + shipping.cast("decimal(28,12)")
    return F.round(exact, 2).cast(schemas.MONEY)
