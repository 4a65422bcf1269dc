"""Timestamp arithmetic in UTC, independent of the session time zone."""

_SECONDS_PER_DAY = 24 * 60 * 60

_HOUR_AND_MINUTE = r"([01]\d|2[0-3]):[0-5]\d"
_SECOND = r"([0-5]\d|60)(\.\d+)?"
_RFC_3339 = rf"\A\d{{4}}-\d\d-\d\d[Tt]{_HOUR_AND_MINUTE}:{_SECOND}([Zz]|[+-]{_HOUR_AND_MINUTE})\z"
_IN_TIMESTAMP_RANGE = "BETWEEN TIMESTAMP '0001-01-01T00:00:00Z' AND TIMESTAMP '9999-12-31T23:59:59.999999Z'"


def parse_rfc3339(text: str) -> str:
    """Parse an RFC 3339 string into a timestamp, or return null if it is invalid.

    The offset is applied manually because the standard allows offsets beyond Spark's 18-hour limit.
    Precision is truncated to microseconds. Timestamps outside the years 1 to 9999 become null.
    A leap second is valid only at the end of a UTC day, and maps to that day's last microsecond.
    """
    is_utc = f"right({text}, 1) IN ('Z', 'z')"
    is_leap_second = f"substr({text}, 18, 2) = '60'"
    raw_time = f"substr({text}, 12, length({text}) - IF({is_utc}, 12, 17))"
    time_of_day = (
        f"IF({is_leap_second}, substr({text}, 12, 6) || '59.999999', {raw_time})"
    )
    local_timestamp = (
        f"try_cast(concat(left({text}, 10), 'T', {time_of_day}, 'Z') AS TIMESTAMP)"
    )
    offset = (
        f"try_cast(IF({is_utc}, '00:00', right({text}, 6)) AS INTERVAL HOUR TO MINUTE)"
    )
    timestamp = f"{local_timestamp} - {offset}"
    is_end_of_day = f"pmod(unix_seconds({timestamp}) + 1, {_SECONDS_PER_DAY}) = 0"
    is_valid = f"{timestamp} {_IN_TIMESTAMP_RANGE} AND (NOT {is_leap_second} OR {is_end_of_day})"
    return f"IF({text} RLIKE r'{_RFC_3339}' AND {is_valid}, {timestamp}, NULL)"


def utc_date(timestamp: str) -> str:
    """Return the UTC calendar date of a timestamp."""
    return f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / {_SECONDS_PER_DAY})))"


def micros_between(start: str, end: str) -> str:
    """Return the number of microseconds from ``start`` to ``end``."""
    return f"(unix_micros({end}) - unix_micros({start}))"


def seconds_between(start: str, end: str) -> str:
    """Return the number of seconds from ``start`` to ``end``, including the fractional part."""
    return f"({micros_between(start, end)} / 1e6)"


def is_older_than(timestamp: str, days: int, now: str) -> str:
    """Check whether ``timestamp`` is strictly more than ``days`` 24-hour periods before ``now``."""
    return f"({micros_between(timestamp, now)} > {days * _SECONDS_PER_DAY * 1_000_000})"
