"""SQL expression builders for UTC dates and timestamps, independent of the session time zone."""

from convoqa.functions.expressions import literal

_EXPORT_DAY_PATTERN = literal(r"\A\d{4}-\d\d-\d\d")
_EXPORT_TIME_PATTERN = literal(r"\A\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z")


def parse_time(text: str) -> str:
    """Parse a UTC timestamp formatted exactly as ``yyyy-MM-dd HH:mm:ss``; null for anything else."""
    return f"CASE WHEN {text} RLIKE {_EXPORT_TIME_PATTERN} THEN try_cast(concat({text}, 'Z') AS timestamp) END"


def parse_plausible_time(text: str) -> str:
    """Like ``parse_time``, but null if over a day in the future, which would push a watermark past incoming events."""
    return f"IF({parse_time(text)} < now() + INTERVAL 1 DAY, {parse_time(text)}, NULL)"


def export_day(text: str) -> str:
    """Return the ``yyyy-MM-dd`` prefix of an exported timestamp, or ``unknown``."""
    return f"IF({text} RLIKE {_EXPORT_DAY_PATTERN}, left({text}, 10), 'unknown')"


def utc_date(timestamp: str) -> str:
    """Return the UTC date of ``timestamp``."""
    return f"cast(convert_timezone('UTC', {timestamp}) AS date)"


def utc_week(timestamp: str) -> str:
    """Return the Monday of the UTC week containing ``timestamp``."""
    return f"trunc({utc_date(timestamp)}, 'week')"


def utc_month(timestamp: str) -> str:
    """Return the UTC month of ``timestamp`` as ``yyyy-MM``, or ``unknown``."""
    return f"coalesce(left(string({utc_date(timestamp)}), 7), 'unknown')"
