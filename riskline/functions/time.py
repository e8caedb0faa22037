"""Time parsing and calendar parts, always in UTC."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted start-time texts: ISO form with a Z suffix (fraction optional) or a
# plain "date time" form; both name UTC instants.
ISO_Z_FORM = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z\z"
PLAIN_FORM = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def parse_utc_time(text: Column) -> Column:
    """Text to a UTC timestamp; anything not of the two forms, or naming no real
    date and time, gives null. Never fails; spaces are not trimmed."""
    if text is None:
        raise ValueError("text column required")
    zoned = (F.when(text.rlike(ISO_Z_FORM), text)
             .when(text.rlike(PLAIN_FORM), F.concat(F.regexp_replace(text, " ", "T"), F.lit("Z"))))
    return zoned.try_cast("timestamp")


def as_timestamp(col: Column, is_text: bool) -> Column:
    """A timestamp column from either raw text or an already parsed timestamp."""
    return parse_utc_time(col) if is_text else col


def utc_wall_clock(ts: Column) -> Column:
    """Shift an instant so session-zone field functions read its UTC fields."""
    return F.to_utc_timestamp(ts, F.current_timezone())


def calendar_columns(ts: Column) -> dict[str, Column]:
    """Hour, day of month, month, year, day of week (Monday 0) and weekend flag.

    With a null time the first five are null and the weekend flag is 0.
    """
    wall = utc_wall_clock(ts)
    dow = F.weekday(wall)
    return {
        "transaction_hour": F.hour(wall),
        "transaction_day": F.dayofmonth(wall),
        "transaction_month": F.month(wall),
        "transaction_year": F.year(wall),
        "transaction_dayofweek": dow,
        "transaction_weekend": F.when(dow >= 5, F.lit(1)).otherwise(F.lit(0)),
    }


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC."""
    return F.to_date(utc_wall_clock(ts))


MICROS_PER_DAY = 86_400_000_000


def floor_days_between(later: Column, earlier: Column) -> Column:
    """Whole days of 86,400 s from ``earlier`` to ``later``, floored (negative allowed)."""
    diff = F.unix_micros(later) - F.unix_micros(earlier)
    return F.floor(diff / F.lit(MICROS_PER_DAY)).cast("bigint")
