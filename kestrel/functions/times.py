"""Time parsing and arithmetic that never raise on bad input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 date-time: date, 'T' or space, hh:mm[:ss[.fraction]], optional
# zone ('Z' or +hh[:mm]).  Anything else (empty text, bare epoch numbers,
# month/day/year dates) is not a time.
ISO_DATETIME_PATTERN = (
    r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?"
    r"(Z|[+-]\d{2}(:?\d{2})?)?$"
)
_ZONE_SUFFIX = r"(Z|[+-]\d{2}(:?\d{2})?)$"


def parse_iso_datetime(text: Column | str) -> Column:
    """Parse ISO-8601 date-time text to a timestamp, NULL when it is not one.

    An explicit offset is honoured; text without one is read as UTC whatever
    the session zone is.
    """
    t = F.col(text) if isinstance(text, str) else text
    zoned = F.when(t.rlike(_ZONE_SUFFIX), t).otherwise(F.concat(t, F.lit("Z")))
    return F.when(t.rlike(ISO_DATETIME_PATTERN), F.try_to_timestamp(zoned))


def minutes_between(start: Column, end: Column) -> Column:
    """``end - start`` in fractional minutes (may be zero or negative)."""
    micros = F.timestamp_diff("MICROSECOND", start, end)
    return micros.cast("double") / F.lit(60_000_000.0)


def seconds_between(start: Column, end: Column) -> Column:
    """``end - start`` in fractional seconds (may be zero or negative)."""
    micros = F.timestamp_diff("MICROSECOND", start, end)
    return micros.cast("double") / F.lit(1_000_000.0)


def hour_start_utc(ts: Column) -> Column:
    """Start of the UTC hour holding ``ts``, independent of the session zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / F.lit(3600)) * F.lit(3600))


def to_millis_precision(ts: Column) -> Column:
    """Truncate a timestamp to whole epoch milliseconds (broker CreateTime)."""
    return F.timestamp_millis(F.unix_millis(ts))
