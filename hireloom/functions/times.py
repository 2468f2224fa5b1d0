"""Conversions between the three time representations in the tables: strings, epoch seconds and epoch milliseconds."""

from hireloom.functions.sql import literal
from hireloom.functions.text import matches

_TIME_PATTERN = r"\d\d:\d\d:\d\d"
_TIMESTAMP_PATTERN = (
    rf"^\d{{4}}-\d\d-\d\d(?:T{_TIME_PATTERN}\.\d{{3}}Z| {_TIME_PATTERN})\z"
)
_ISO_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"


def parse_timestamp(text: str) -> str:
    """The instant spelled ``2025-03-04T05:06:07.890Z`` or ``2025-03-04 05:06:07`` (UTC), else null."""
    return f"if({matches(text, _TIMESTAMP_PATTERN)}, try_cast(concat(left({text}, 23), 'Z') AS TIMESTAMP), NULL)"


def parse_epoch_seconds(text: str) -> str:
    """Parse a timestamp string to epoch seconds, rounded down; invalid input yields null."""
    return f"unix_seconds({parse_timestamp(text)})"


def format_iso_timestamp(timestamp: str) -> str:
    """Format a timestamp as ISO 8601 in UTC, e.g. ``2025-03-04T05:06:07.890Z``."""
    # to_csv is the only formatter that accepts an explicit time zone instead of using the session's.
    options = f"map('timestampFormat', {literal(_ISO_FORMAT)}, 'timeZone', 'UTC')"
    return f"if({timestamp} IS NULL, NULL, to_csv(named_struct('at', {timestamp}), {options}))"


def floor_div(dividend: str, divisor: int) -> str:
    """Divide and round down, including for negative values such as times before 1970."""
    return f"({dividend} DIV {divisor} - if({dividend} % {divisor} < 0, 1, 0))"


def to_utc_date(epoch_seconds: str) -> str:
    """Convert epoch seconds to a UTC date."""
    return f"date_from_unix_date(try_cast(floor({epoch_seconds} / 86400) AS INT))"


def to_local_date(timestamp: str, time_zone: str) -> str:
    """Convert a timestamp to a date in the given time zone."""
    return to_utc_date(
        f"unix_seconds(from_utc_timestamp({timestamp}, {literal(time_zone)}))"
    )
