"""Strict parsers for dates and timezone-naive timestamps.

Spark's pattern-based parsers use the session time zone, which shifts times that fall in a
daylight-saving gap. These parsers validate the format with a regular expression and cast an ISO string instead.
"""

from cityledger.functions.sql import literals

MONTH_NAMES = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)
WEEKDAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

_YEAR_PATTERN = r"(?!0000)\d{4}"


def parse_us_date(text: str) -> str:
    """Parse ``MM/dd/yyyy`` as a date, returning null unless the entire string is a valid date."""
    iso_date = f"concat_ws('-', substr({text}, 7, 4), substr({text}, 1, 2), substr({text}, 4, 2))"
    return rf"CASE WHEN {text} RLIKE r'\A\d\d/\d\d/{_YEAR_PATTERN}\z' THEN try_cast({iso_date} AS DATE) END"


def is_date_in_year(text: str, year: int) -> str:
    """Check for a valid ``MM/dd/yyyy`` date in ``year``. Never null; only parses values ending in that year."""
    return f"coalesce({text} LIKE '%/{year:04d}' AND {parse_us_date(text)} IS NOT NULL, false)"


def parse_record_timestamp(text: str) -> str:
    """Parse ``yyyy/MM/dd HH:mm`` as ``TIMESTAMP_NTZ``, returning null if invalid."""
    pattern = rf"\A{_YEAR_PATTERN}/\d\d/\d\d (?:[01]\d|2[0-3]):[0-5]\d\z"
    return f"CASE WHEN {text} RLIKE r'{pattern}' THEN try_cast(replace({text}, '/', '-') AS TIMESTAMP_NTZ) END"


def parse_mixed_timestamp(text: str) -> str:
    """Parse ``M/d/yyyy h:mm:ss AM/PM`` or ``M/d/yyyy`` (as midnight), returning null if invalid."""
    pattern = rf"\A(\d\d?)/(\d\d?)/({_YEAR_PATTERN})(?:( (?:0?[1-9]|1[0-2]):[0-5]\d:[0-5]\d) [AP]M)?\z"
    timestamp_12h = (
        f"try_cast(regexp_replace({text}, r'{pattern}', '$3-$1-$2$4') AS TIMESTAMP_NTZ)"
    )
    hour_offset = (
        f"if(endswith({text}, 'PM'), 12, 0) - if(contains({text}, ' 12:'), 12, 0)"
    )
    return f"CASE WHEN {text} RLIKE r'{pattern}' THEN {timestamp_12h} + make_dt_interval(0, {hour_offset}) END"


def date_parts(timestamp: str, prefix: str) -> dict[str, str]:
    """Return year, month and day-of-month expressions, keyed by ``<prefix>_year`` and so on."""
    return {
        f"{prefix}_{part}": f"{part}(CAST({timestamp} AS DATE))"
        for part in ("year", "month", "day")
    }


def quarter_of_month(month: str) -> str:
    return f"CAST(({month} + 2) div 3 AS INT)"


def month_name(timestamp: str) -> str:
    return f"get(array({literals(MONTH_NAMES)}), month(CAST({timestamp} AS DATE)) - 1)"


def weekday_number(timestamp: str) -> str:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return f"(weekday(CAST({timestamp} AS DATE)) + 1)"


def weekday_name(timestamp: str) -> str:
    return f"get(array({literals(WEEKDAY_NAMES)}), {weekday_number(timestamp)} - 1)"


def time_of_day(timestamp: str) -> str:
    """Format the time of day as ``HH:mm:ss``."""
    return f"substr(CAST({timestamp} AS STRING), 12, 8)"


def epoch_minutes(timestamp: str) -> str:
    """Convert a ``TIMESTAMP_NTZ`` to whole minutes since the Unix epoch."""
    return f"(unix_date(CAST({timestamp} AS DATE)) * 1440L + hour({timestamp}) * 60 + minute({timestamp}))"


def from_epoch_minutes(minutes: str) -> str:
    return f"(TIMESTAMP_NTZ '1970-01-01 00:00:00' + {minutes} * INTERVAL 1 MINUTE)"


def hour_start(timestamp: str) -> str:
    return f"(CAST(CAST({timestamp} AS DATE) AS TIMESTAMP_NTZ) + make_dt_interval(0, hour({timestamp})))"
