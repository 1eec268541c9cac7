"""Time expressions.  All times are UTC.

Event times travel as epoch milliseconds (``bigint``).  Dates derived from
them use integer day numbers, so they do not depend on the session zone;
text times are parsed and formatted under the UTC session the jobs pin.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TIME_PATTERN = "yyyy-MM-dd HH:mm:ss"
NO_DAY = "none"  # part of rows without an event time, which no summary counts
MS_PER_DAY = 86_400_000
# The order-wide job's age rule: whole years of 365 days.
MS_PER_365_DAYS = 31_536_000_000


def ms_to_date(ms: Column) -> Column:
    """UTC calendar date of an epoch-ms value."""
    return F.date_from_unix_date(F.floor(ms / F.lit(MS_PER_DAY)).cast("int"))


def day_part(ms: Column) -> Column:
    """The UTC date as text, for tables in parts by day; :data:`NO_DAY` without a time."""
    return F.coalesce(ms_to_date(ms).cast("string"), F.lit(NO_DAY))


def parse_time_ms(text: Column) -> Column:
    """Epoch ms of ``yyyy-MM-dd HH:mm:ss`` UTC text; null when empty or not in the pattern."""
    ts = F.try_to_timestamp(text, F.lit(TIME_PATTERN))
    return F.unix_millis(ts)


def event_time_ms(text: Column, fallback_ms: Column | None = None) -> Column:
    """Parsed time, or ``fallback_ms`` (a record's own timestamp) when the text is invalid."""
    parsed = parse_time_ms(text)
    return parsed if fallback_ms is None else F.coalesce(parsed, fallback_ms)


def format_ms(ms: Column, pattern: str = TIME_PATTERN) -> Column:
    """Format epoch ms as UTC text."""
    return F.date_format(F.timestamp_millis(ms), pattern)


def format_ts(ts: Column, pattern: str = TIME_PATTERN) -> Column:
    return F.date_format(ts, pattern)


def window_start_ms(ms: Column, size_ms: int) -> Column:
    """Start of the epoch-aligned tumbling window holding ``ms``."""
    return ms - F.pmod(ms, F.lit(size_ms))


def rowtime(ms: Column) -> Column:
    """Event-time timestamp for watermarks and windows, from epoch ms."""
    return F.timestamp_millis(ms)


def text_date(stt: Column) -> Column:
    """Date of a ``yyyy-MM-dd HH:mm:ss`` text (its first ten characters)."""
    return F.to_date(F.substring(stt, 1, 10))


def text_hour(stt: Column) -> Column:
    """Two-digit hour of a ``yyyy-MM-dd HH:mm:ss`` text."""
    return F.substring(stt, 12, 2)


def age_in_365_day_years(birthday_text: Column, as_of_ms: int) -> Column:
    """Whole 365-day years from ``birthday`` (``yyyy-MM-dd``, midnight UTC) to ``as_of``."""
    born = F.unix_millis(F.try_to_timestamp(birthday_text, F.lit("yyyy-MM-dd")))
    return F.floor((F.lit(as_of_ms) - born) / F.lit(MS_PER_365_DAYS)).cast("int")


def emit_time_ms() -> Column:
    """Wall-clock time of the run in epoch ms, as summary rows stamp it."""
    return F.unix_millis(F.current_timestamp())
