"""SQL expressions for timezone-naive timestamps, independent of the session time zone."""

from ordersentry.functions.sql import literal

# The only accepted timestamp format: yyyy-MM-dd HH:mm:ss.
_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"


def parse_time(text: str) -> str:
    """Parse a string as ``timestamp_ntz``, returning null for other formats and invalid dates."""
    return f"IF({text} RLIKE {literal(_TIMESTAMP_PATTERN)}, try_cast({text} AS TIMESTAMP_NTZ), NULL)"


def time_literal(text: str) -> str:
    """Convert an ISO date or timestamp to a ``timestamp_ntz`` literal."""
    return f"TIMESTAMP_NTZ {literal(text)}"


def _seconds_between(start: str, end: str) -> str:
    return f"CAST({end} - {start} AS BIGINT)"


def hours_between(start: str, end: str) -> str:
    """Return fractional hours from ``start`` to ``end``, negative if ``end`` is earlier."""
    return f"({_seconds_between(start, end)} / 3600D)"


def days_between(start: str, end: str) -> str:
    """Return elapsed 24-hour periods, rounded down so that minus one hour is -1 day."""
    return f"CAST(floor({_seconds_between(start, end)} / 86400D) AS INT)"


def calendar_month(timestamp: str) -> str:
    """Format a timestamp as ``yyyy-MM``."""
    return f"left(CAST(CAST({timestamp} AS DATE) AS STRING), 7)"
