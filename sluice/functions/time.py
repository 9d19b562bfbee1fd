"""Time helpers: local wall time, durations and API window formatting."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# The service reports in Western Indonesian Time.
LOCAL_ZONE = "Asia/Jakarta"
# Format of the API's startDate / endDate parameters: whole seconds, no zone.
API_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss"
# End of an open validity interval in the history table.
OPEN_END = "9999-12-31 00:00:00"


def local_datetime(ts: Column, zone: str = LOCAL_ZONE) -> Column:
    """Instant to the wall-clock time in ``zone`` (a timestamp without time zone).

    Relies on a UTC session zone (``sluice.session.configure``).
    """
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), ts.cast("timestamp_ntz"))


def duration_minutes(start: Column, end: Column) -> Column:
    """Whole seconds of ``end`` minus whole seconds of ``start``, in minutes to 2 places.

    Counting second boundaries means .900 to 1.100 is one second. Halves round away
    from zero. NULL when either end is NULL; negative when end precedes start.
    """
    seconds = F.unix_seconds(end.cast("timestamp")) - F.unix_seconds(start.cast("timestamp"))
    return F.round(seconds / F.lit(60.0), 2)


def format_api_time(ts: Column) -> Column:
    """Instant as UTC ``yyyy-MM-ddTHH:mm:ss``, fractional seconds dropped."""
    return F.date_format(ts, API_TIME_FORMAT)


def open_end() -> Column:
    return F.lit(OPEN_END).cast("timestamp")


def as_utc(value) -> datetime:
    """A run time given as ISO text or a datetime, as an aware UTC datetime."""
    if isinstance(value, str):
        value = datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return value.astimezone(timezone.utc)


def instant(value) -> Column:
    """A run time as a timestamp literal, independent of the session and process zones."""
    text = as_utc(value).strftime("%Y-%m-%dT%H:%M:%S.%fZ")
    return F.lit(text).cast("timestamp")
