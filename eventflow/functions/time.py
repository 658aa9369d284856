"""Time helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 instant: date, 'T', time with seconds, optional fraction, then Z or an offset.
ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})\z"

MICROS = {"microsecond": 1, "millisecond": 1000, "second": 1_000_000,
          "minute": 60_000_000, "hour": 3_600_000_000, "day": 86_400_000_000}


def parse_instant(text: Column) -> Column:
    """Timestamp for a well-formed ISO-8601 instant, NULL otherwise.

    The pattern guard rejects bare dates and zone-less times, which a plain cast
    would accept; the cast rejects impossible dates such as month 13.
    """
    return F.when(text.rlike(ISO_INSTANT), text.try_cast("timestamp"))


def instant(value) -> Column:
    """A literal instant from a datetime (naive means UTC) or ISO-8601 text; other text fails the query."""
    import datetime as _dt
    if isinstance(value, str):
        return F.lit(value).cast("timestamp")
    if isinstance(value, _dt.datetime) and value.tzinfo is None:
        value = value.replace(tzinfo=_dt.timezone.utc)
    return F.lit(value).cast("timestamp")


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / MICROS["day"]).cast("int"))


def floor_to(ts: Column, unit_micros: int) -> Column:
    """Start of the epoch-aligned interval of the given length containing ts."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / unit_micros) * unit_micros)


def to_micros(duration) -> int:
    """Length of a duration in microseconds.

    Accepts a number of seconds, a ``datetime.timedelta`` or text such as
    ``"30 seconds"``, ``"10 min"``, ``"6 hours"`` or ``"1 day"``.
    """
    import datetime as _dt
    if isinstance(duration, _dt.timedelta):
        return (duration.days * 86_400 + duration.seconds) * 1_000_000 + duration.microseconds
    if isinstance(duration, (int, float)):
        return int(round(duration * 1_000_000))
    amount, unit = str(duration).strip().split(None, 1)
    unit = unit.strip().lower().rstrip("s")
    aliases = {"sec": "second", "min": "minute", "hr": "hour", "ms": "millisecond", "us": "microsecond",
               "micro": "microsecond", "milli": "millisecond"}
    unit = aliases.get(unit, unit)
    return int(round(float(amount) * MICROS[unit]))


def plus(ts: Column, duration) -> Column:
    """ts shifted by a duration, exact to the microsecond."""
    return F.timestamp_micros(F.unix_micros(ts) + F.lit(to_micros(duration)))
