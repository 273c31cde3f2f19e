"""Date and time expressions. All use the stored wall-clock time and ignore the session time zone."""

from __future__ import annotations

from lendprint.functions.sql import literal, matches
from lendprint.vocabulary import DAYTIME_HOURS, NIGHT

# Supported timestamp formats: ISO style with optional fractional seconds and UTC offset, or US style (month first).
_TIME_PATTERN = "[0-9]{2}:[0-9]{2}:[0-9]{2}"
_TIMEZONE_PATTERN = "(?:Z|[+-][0-9]{2}:[0-9]{2})"
_ISO_TIMESTAMP_PATTERN = rf"[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[T ]{_TIME_PATTERN}(?:\.[0-9]{{1,6}})?{_TIMEZONE_PATTERN}?"
_US_TIMESTAMP_PATTERN = rf"([0-9]{{2}})/([0-9]{{2}})/([0-9]{{4}}) ({_TIME_PATTERN})"


def parse_timestamp(text: str) -> str:
    """Parse a timestamp in a supported format, returning null if invalid. Any UTC offset is dropped, not applied."""
    return f"""try_cast(CASE
        WHEN {matches(text, _ISO_TIMESTAMP_PATTERN)} THEN regexp_replace({text}, {literal(_TIMEZONE_PATTERN + '$')}, '')
        WHEN {matches(text, _US_TIMESTAMP_PATTERN)} THEN regexp_replace({text}, {literal(_US_TIMESTAMP_PATTERN)}, '$3-$1-$2 $4')
    END AS timestamp_ntz)"""


def day_period(timestamp: str) -> str:
    """Bucket a timestamp into Morning, Afternoon, Evening or Night."""
    branches = " ".join(
        f"WHEN hour({timestamp}) >= {start} AND hour({timestamp}) < {end} THEN {literal(period)}"
        for period, (start, end) in DAYTIME_HOURS.items()
    )
    return f"CASE {branches} ELSE {literal(NIGHT)} END"


def minute_of_day(timestamp: str) -> str:
    return f"(hour({timestamp}) * 60 + minute({timestamp}))"


def second_of_day(timestamp: str) -> str:
    return f"({minute_of_day(timestamp)} * 60 + second({timestamp}))"


def hour_start(timestamp: str) -> str:
    """Truncate a timestamp to the hour. ``date_trunc`` would shift hours in a DST gap of the session time zone."""
    return f"(CAST(CAST({timestamp} AS date) AS timestamp_ntz) + make_dt_interval(0, hour({timestamp})))"


def seconds_between(start: str, end: str) -> str:
    """Return the elapsed seconds as a double, including fractional seconds."""
    return f"((({end} - {start}) DIV INTERVAL '0.000001' SECOND) / 1e6)"
