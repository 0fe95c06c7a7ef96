"""Wall-clock and epoch helpers that never depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted shape of local wall-clock text: a date, a space, a 1- or 2-digit hour
# and 2-digit minutes, as in '2025-01-05 9:15' and '2025-01-05 09:15'.
# Text of this shape is cast: that takes a fraction of the time of parsing by a format.
WALL_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{1,2}:[0-9]{2}\z"

MICROS_PER_DAY = 86_400_000_000


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def wall_time_ok_sql(column_sql: str) -> str:
    """SQL form of :func:`wall_time_ok` for a column given as SQL text."""
    pattern = WALL_TIME_PATTERN.replace("\\", "\\\\")
    return (
        f"({column_sql} RLIKE '{pattern}' AND "
        f"try_cast({column_sql} AS timestamp_ntz) IS NOT NULL)"
    )


def wall_time_ok(text) -> Column:
    """True when the text is a real local date and time in the accepted shape.

    NULL input gives NULL, so callers decide how a missing value counts.
    """
    t = _c(text)
    return t.rlike(WALL_TIME_PATTERN) & t.try_cast("timestamp_ntz").isNotNull()


def wall_timestamp(text) -> Column:
    """Parse wall-clock text to ``timestamp_ntz``; anything else gives NULL.

    The zone is not applied: the value is the local time as written.
    """
    t = _c(text)
    return F.when(t.rlike(WALL_TIME_PATTERN), t.try_cast("timestamp_ntz"))


def wall_date(text) -> Column:
    """The local calendar day of wall-clock text, NULL when it does not parse."""
    return F.to_date(wall_timestamp(text))


def utc_date(ts) -> Column:
    """UTC calendar day of a timestamp, independent of the session zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_micros(_c(ts)) / F.lit(MICROS_PER_DAY)).cast("int")
    )


def epoch_utc_date(epoch_seconds) -> Column:
    """UTC calendar day of an epoch in seconds."""
    return F.date_from_unix_date(F.floor(_c(epoch_seconds) / F.lit(86_400)).cast("int"))


def seconds_between(later_ts, earlier_epoch_seconds) -> Column:
    """Whole seconds from an epoch to a timestamp (timestamp minus epoch)."""
    return F.unix_seconds(_c(later_ts)) - _c(earlier_epoch_seconds)


def utc_instant(iso_text: str) -> Column:
    """A timestamp literal for a UTC instant, whatever the session zone."""
    return F.to_timestamp(F.lit(iso_text.replace(" ", "T") + "Z"))
