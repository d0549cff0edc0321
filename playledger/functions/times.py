"""Parsing and arithmetic for dates and timestamps without a time zone (NTZ).

Spark uses the session time zone to cast between ``timestamp`` and ``timestamp_ntz``, and functions
such as ``date_trunc`` and ``timestampdiff`` do so implicitly. This module avoids those casts.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Local time zone of the play log.
LISTENING_ZONE = "America/Chicago"

# Sentinel end-of-validity timestamp for current rows.
OPEN_END = "2099-12-31 00:00:00"

MILLIS_PER_MINUTE = 60_000

_EPOCH = "1970-01-01 00:00:00"

# Spark's casts are lenient, so validate the format first. Year 0000 is rejected.
_ZONED_TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)\z"
)
_PARTIAL_DATE_PATTERN = r"\A(?!0000)\d{4}(?:-\d\d){0,2}\z"


def timestamp_ntz_literal(text: str) -> Column:
    """Build an NTZ timestamp literal."""
    return F.lit(text).cast("timestamp_ntz")


def parse_instant(text: Column, keep_fraction: bool = False) -> Column:
    """Parse an ISO 8601 string with ``Z`` or an offset into an NTZ timestamp in UTC.

    Any other input yields null. Fractional seconds are truncated, never rounded, unless
    ``keep_fraction`` is set.
    """
    is_utc = text.endswith("Z")
    length_without_zone = F.length(text) - F.when(is_utc, len("Z")).otherwise(
        len("+hh:mm")
    )
    length = length_without_zone if keep_fraction else F.lit(len("yyyy-MM-ddTHH:mm:ss"))
    local = F.left(text, length).try_cast("timestamp_ntz")
    offset = F.right(text, F.lit(len("+hh:mm"))).try_cast("interval hour to minute")
    utc = F.when(is_utc, local).otherwise(local - offset)
    return F.when(text.rlike(_ZONED_TIMESTAMP_PATTERN), utc)


def utc_to_local(utc: Column, zone: str = LISTENING_ZONE) -> Column:
    """Convert an NTZ timestamp from UTC to local time in ``zone``."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc)


def local_to_utc(local: Column, zone: str = LISTENING_ZONE) -> Column:
    """Convert an NTZ timestamp from local time in ``zone`` to UTC.

    Times in a DST overlap resolve to the earlier instant; times in a DST gap use standard time.
    """
    return F.convert_timezone(F.lit(zone), F.lit("UTC"), local)


def parse_release_date(text: Column) -> Column:
    """Parse ``yyyy``, ``yyyy-MM`` or ``yyyy-MM-dd`` into a date.

    A missing month or day defaults to 01. Any other input yields null.
    """
    return F.when(text.rlike(_PARTIAL_DATE_PATTERN), text.try_cast("date"))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of whole seconds between two NTZ timestamps."""
    return (end - start).cast("bigint")


def epoch_seconds(ts: Column) -> Column:
    """Convert an NTZ timestamp to whole seconds since the Unix epoch."""
    return seconds_between(timestamp_ntz_literal(_EPOCH), ts)


def epoch_micros(ts: Column) -> Column:
    """Convert an NTZ timestamp to microseconds since the Unix epoch."""
    return (
        (ts - timestamp_ntz_literal(_EPOCH)).cast("decimal(18,6)") * 1_000_000
    ).cast("bigint")


def truncate_to_day(ts: Column) -> Column:
    """Truncate an NTZ timestamp to its date."""
    return ts.cast("date")


def truncate_to_week(ts: Column) -> Column:
    """Truncate an NTZ timestamp to the Monday that starts its week."""
    return F.trunc(truncate_to_day(ts), "week")


def ceil_to_week(ts: Column) -> Column:
    """Return the first Monday that starts at or after an NTZ timestamp."""
    return F.next_day(truncate_to_day(ts - F.expr("INTERVAL 1 MICROSECOND")), "Mon")


def truncate_to_month(ts: Column) -> Column:
    """Truncate an NTZ timestamp to the first day of its month."""
    return F.trunc(truncate_to_day(ts), "month")


def calendar_months_between(start: Column, end: Column) -> Column:
    """Return the number of calendar months from ``start`` to ``end``, ignoring the day."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def truncate_to_hour(ts: Column) -> Column:
    """Truncate an NTZ timestamp to the start of its hour."""
    return F.timestamp_add(
        "HOUR", F.hour(ts), truncate_to_day(ts).cast("timestamp_ntz")
    )


def duration_seconds(milliseconds: Column) -> Column:
    """Convert milliseconds to whole seconds by truncation, e.g. 215999 becomes 215."""
    return (milliseconds / 1000).cast("int")
