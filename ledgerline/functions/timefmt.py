"""Event-time parsing and UTC clock buckets.

Landing files carry event time as text in exactly one form,
``yyyy-MM-dd'T'HH:mm:ss.SSS'Z'``. Anything else (no fraction, six fraction
digits, no ``Z``, a space for ``T``, empty text) is unreadable and becomes null;
the row itself is kept by the callers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The one accepted text form of an event time, anchored at both ends.
EVENT_TIME_REGEX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z$"

# Parse pattern: the trailing X reads the literal Z as the UTC offset, so the
# result does not depend on the session time zone.
EVENT_TIME_PARSE = "yyyy-MM-dd'T'HH:mm:ss.SSSX"

# Text form written to landing files; format in a UTC session.
EVENT_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"

HOUR_LABEL_FORMAT = "yyyy-MM-dd-HH"
DAY_LABEL_FORMAT = "yyyy-MM-dd"

# Base of the hour numbers (step): 2023-01-01T00:00:00Z; step 1 is the first hour after it.
BASE_TIME_SECONDS = 1672531200

MICROS_PER_HOUR = 3_600_000_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_event_time_text(text: str | Column) -> Column:
    """True when the text has the exact event-time form (it may still name an invalid date)."""
    return F.coalesce(_col(text).rlike(EVENT_TIME_REGEX), F.lit(False))


def event_time(text: str | Column) -> Column:
    """The text read as a UTC instant, or null when it is not exactly in the event-time form."""
    t = _col(text)
    return F.when(t.rlike(EVENT_TIME_REGEX), F.try_to_timestamp(t, F.lit(EVENT_TIME_PARSE)))


def hour_label(ts: str | Column) -> Column:
    """``yyyy-MM-dd-HH`` of a timestamp (the session must be in UTC)."""
    return F.date_format(_col(ts), HOUR_LABEL_FORMAT)


def day_label(ts: str | Column) -> Column:
    """``yyyy-MM-dd`` of a timestamp (the session must be in UTC)."""
    return F.date_format(_col(ts), DAY_LABEL_FORMAT)


def unix_hours(ts: str | Column) -> Column:
    """Whole hours since the epoch, rounded down; independent of the session zone."""
    return F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_HOUR))


def hour_start(ts: str | Column) -> Column:
    """Start of the UTC clock hour holding the timestamp."""
    return F.timestamp_seconds(unix_hours(ts) * F.lit(3600))
