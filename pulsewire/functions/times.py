"""Time expressions that do not depend on the session time zone.

All instants are Spark ``TIMESTAMP`` values (UTC microseconds).  Window bounds,
dates and hours are computed from epoch arithmetic so a job gives the same answer
whatever ``spark.sql.session.timeZone`` is.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from pulsewire import config

# ISO-8601 date-time with seconds, an optional fraction and a 'Z' or +hh:mm offset.
ISO_INSTANT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})\z"


def parse_event_time(text: Column) -> Column:
    """``created_at`` text to an instant; anything but the ISO form above gives null.

    Never raises: the shape is checked first and the cast is a ``try_cast``, so
    ``junk``, a bare date or an impossible month all give null.
    """
    return F.when(text.rlike(ISO_INSTANT), text.try_cast("timestamp"))


def utc_literal(value) -> Column:
    """A timestamp literal from a ``datetime`` or ISO text, read as UTC when naive."""
    if isinstance(value, _dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=_dt.timezone.utc)
        text = value.astimezone(_dt.timezone.utc).isoformat()
    else:
        text = str(value).strip().replace(" ", "T", 1)
        if not (text.endswith("Z") or "+" in text[10:] or "-" in text[10:]):
            text += "Z"
    return F.lit(text).cast("timestamp")


def to_utc_datetime(value) -> _dt.datetime:
    """A parameter (``datetime`` or ISO text) as an aware UTC ``datetime``."""
    if isinstance(value, _dt.datetime):
        return value.replace(tzinfo=_dt.timezone.utc) if value.tzinfo is None else value.astimezone(_dt.timezone.utc)
    text = str(value).strip().replace(" ", "T", 1).replace("Z", "+00:00")
    parsed = _dt.datetime.fromisoformat(text)
    return to_utc_datetime(parsed)


def seconds_of(duration) -> float:
    """Seconds in a duration given as seconds, a ``timedelta`` or text like '1 minute'."""
    if isinstance(duration, (int, float)):
        return float(duration)
    if isinstance(duration, _dt.timedelta):
        return duration.total_seconds()
    amount, unit = str(duration).split()
    unit = unit.lower().rstrip("s")
    scale = {"second": 1, "minute": 60, "hour": 3600, "day": 86400, "week": 604800}[unit]
    return float(amount) * scale


def floor_time(ts: Column, length_seconds: float) -> Column:
    """Start of the epoch-aligned window of the given length holding ``ts``."""
    step = int(round(length_seconds * 1_000_000))
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(step)))


def utc_date(ts: Column) -> Column:
    """UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def utc_hour(ts: Column) -> Column:
    """UTC hour of day (0-23) of an instant."""
    return F.pmod(F.floor(F.unix_micros(ts) / F.lit(3_600_000_000)), F.lit(24)).cast("int")


def minutes_interval(minutes: float) -> Column:
    """A day-time interval of a possibly fractional number of minutes."""
    return F.make_dt_interval(secs=F.lit(round(float(minutes) * 60.0, 6)))


def effective_lookback(lookback_minutes) -> float:
    """The lookback to use: null or 0 means the default."""
    if lookback_minutes is None or float(lookback_minutes) == 0:
        return float(config.LOOKBACK_MINUTES)
    return float(lookback_minutes)


def cutoff_of(as_of, lookback_minutes) -> Column:
    """``as_of - lookback`` as a timestamp column."""
    return utc_literal(as_of) - minutes_interval(effective_lookback(lookback_minutes))


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds as a double, exact to the microsecond."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)
