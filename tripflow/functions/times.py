"""Timestamp, duration and date helpers.

Raw data stores instants (``timestamp``); clean tables store timezone-naive UTC values (``timestamp_ntz``).
Spark's built-in casts between the two depend on the session time zone. These helpers do not.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_PYTHON_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
_MICROS_PER_DAY = 86_400_000_000

UNKNOWN_MONTH = 0
WEEKS_PER_MONTH = 4


def to_utc_ntz(timestamp: str) -> str:
    """Convert a ``timestamp`` to a ``timestamp_ntz`` in UTC."""
    return f"({_EPOCH} + INTERVAL '0.000001' SECOND * unix_micros({timestamp}))"


def from_utc_ntz(timestamp_ntz: str) -> str:
    """Convert a ``timestamp_ntz`` in UTC to a ``timestamp``."""
    day = day_of(timestamp_ntz)
    micros_of_day = (
        f"CAST(({timestamp_ntz} - CAST({day} AS TIMESTAMP_NTZ)) * 1000000 AS BIGINT)"
    )
    return f"timestamp_micros(unix_date({day}) * {_MICROS_PER_DAY} + {micros_of_day})"


def elapsed_seconds(start: str, end: str) -> str:
    """Return the seconds between two ``timestamp`` values, truncating any fraction."""
    return f"((unix_micros({end}) - unix_micros({start})) DIV 1000000)"


def elapsed_seconds_ntz(start: str, end: str) -> str:
    """Return the seconds between two ``timestamp_ntz`` values, truncating any fraction."""
    return f"CAST({end} - {start} AS BIGINT)"


def epoch_seconds(timestamp_ntz: str) -> str:
    """Convert a ``timestamp_ntz`` to whole seconds since the Unix epoch."""
    return elapsed_seconds_ntz(_EPOCH, timestamp_ntz)


def format_duration(seconds: str) -> str:
    """Format seconds as ``HH:MM:SS``. Each part is exactly two characters wide, so 123 hours truncate to ``12``."""
    parts = (f"{seconds} DIV 3600", f"({seconds} % 3600) DIV 60", f"{seconds} % 60")
    return (
        "concat("
        + ", ':', ".join(f"lpad(CAST({part} AS STRING), 2, '0')" for part in parts)
        + ")"
    )


def parse_duration(text: str) -> str:
    """Parse ``HH:MM:SS`` into seconds."""
    hours, minutes, seconds = (
        f"CAST(substr({text}, {start}, 2) AS BIGINT)" for start in (1, 4, 7)
    )
    return f"({hours} * 3600 + {minutes} * 60 + {seconds})"


def day_of(timestamp_ntz: str) -> str:
    """Return the date of a ``timestamp_ntz``."""
    return f"CAST({timestamp_ntz} AS DATE)"


def utc_day(timestamp: str) -> str:
    """Return the UTC date of a ``timestamp``."""
    micros = f"unix_micros({timestamp})"
    return f"date_from_unix_date(CAST(({micros} - pmod({micros}, {_MICROS_PER_DAY})) DIV {_MICROS_PER_DAY} AS INT))"


def month_of(day: str) -> str:
    """Truncate a date or ``timestamp_ntz`` to the first day of its month."""
    return f"trunc({day_of(day)}, 'MONTH')"


def year_month(day: str) -> str:
    """Convert a date or ``timestamp_ntz`` to a YYYYMM integer such as 202501, or ``UNKNOWN_MONTH`` for null."""
    return (
        f"coalesce(year({day_of(day)}) * 100 + month({day_of(day)}), {UNKNOWN_MONTH})"
    )


def week_of_month(day: str) -> str:
    """Return the approximate week of the month (0 to 3) of a date or ``timestamp_ntz``, or 0 for null."""
    return f"coalesce(int(dayofmonth({day_of(day)}) DIV 8), 0)"


def month_number(day: date) -> int:
    """Convert a Python date to a YYYYMM integer, matching ``year_month``."""
    return day.year * 100 + day.month


def from_micros(micros: int) -> datetime:
    """Convert a collected ``unix_micros`` value to a UTC datetime, regardless of the local time zone."""
    return _PYTHON_EPOCH + timedelta(microseconds=micros)


def to_micros(timestamp: datetime) -> int:
    """Convert a datetime to epoch microseconds, the inverse of ``from_micros``. Naive values are treated as UTC."""
    aware = timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)
    return (aware - _PYTHON_EPOCH) // timedelta(microseconds=1)
