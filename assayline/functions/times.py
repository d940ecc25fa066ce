"""Event-time parsing and time arithmetic expressions.

All helpers compute on epoch microseconds where the result must not depend on
the session time zone, so an hour or a date is always the UTC one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 date and time, optional fraction of a second, optional 'Z' or numeric offset.
ISO_DATETIME = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}(:?\d{2})?)?\z"

_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_DAY = 86_400_000_000


def parse_event_time(text: Column) -> Column:
    """ISO-8601 text to a UTC instant; NULL for empty, malformed or impossible dates.

    Text without a zone is read as UTC (the session zone the jobs pin).
    """
    # The cast wants minutes in an offset, which ISO 8601 lets out.
    full = F.regexp_replace(text, r"(T| )(.*[+-]\d{2})\z", "$1$2:00")
    return F.when(text.rlike(ISO_DATETIME), full.try_cast("timestamp"))


def hour_start(ts: Column) -> Column:
    """Start of the UTC hour holding ``ts``."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(_MICROS_PER_HOUR)))


def hour_number(ts: Column) -> Column:
    """UTC hours from the epoch to ``ts``, rounded down."""
    return F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_HOUR))


def utc_date(ts: Column) -> Column:
    """UTC calendar date of ``ts``."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds, fractions kept."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)


def minus_hours(ts: Column, hours: int) -> Column:
    """``ts`` moved back by a whole number of hours."""
    return ts - F.make_dt_interval(hours=F.lit(hours))
