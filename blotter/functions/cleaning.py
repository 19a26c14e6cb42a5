"""Parse and clean raw victim, street and court fields. Malformed values parse to null."""

from __future__ import annotations

from blotter.functions.sql import is_in, text
from blotter.schemas import AGE_GROUPS, OTHER_RACE, RACE_CODES

# Placeholder the victim source uses for an unknown time of day.
NULL_TIME_SENTINEL = "<Null>"
# Inclusive upper bounds of the first three age groups.
AGE_LIMITS = (17, 30, 45)
# The court portal omits this prefix from incident numbers.
INCIDENT_PREFIX = "20"

_DECIMAL = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_PLAIN_KEY = r"[1-9][0-9]{0,14}(?:\.[0-9]*)?"
_DATE_AND_TIME = r"(?!0000)\d{4}-\d\d-\d\d (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_MONTH_DAY_YEAR = r"\d\d/\d\d/(?!0000)\d{4}"


def matches_pattern(value: str, pattern: str) -> str:
    """Check whether the entire string matches a regular expression."""
    anchored_pattern = rf"\A(?:{pattern})\z"
    return f"({value} RLIKE {text(anchored_pattern)})"


def normalize_integer_string(value: str) -> str:
    """Normalize a numeric string to an integer string of up to 15 digits, dropping any fraction.

    Spreadsheets turn the key `202000000003` into `202000000003.0` or `2.02000000003E11`; all
    three must yield the same join key. Parsing as a decimal avoids floating-point precision loss.
    """
    trimmed = f"trim({value})"
    magnitude = f"abs(try_cast({trimmed} AS DOUBLE))"
    digits = f"string(try_cast(try_cast({trimmed} AS DECIMAL(38, 22)) AS BIGINT))"
    return f"""CASE
        WHEN {matches_pattern(trimmed, _PLAIN_KEY)} THEN substring_index({trimmed}, '.', 1)
        WHEN NOT {matches_pattern(trimmed, _DECIMAL)} THEN NULL
        WHEN {magnitude} < 0.5D THEN '0'
        WHEN {magnitude} <= 1E15 AND length(ltrim('-', {digits})) <= 15 THEN {digits}
    END"""


def parse_bigint(value: str) -> str:
    """Parse a numeric string as a bigint, allowing padding and a fractional part."""
    return f"try_cast(try_cast({value} AS DECIMAL(38, 18)) AS BIGINT)"


def parse_finite_double(value: str) -> str:
    """Parse a decimal string as a double; `NaN`, infinities and non-numeric values become null."""
    parsed = f"try_cast({value} AS DOUBLE)"
    is_decimal = matches_pattern(f"trim({value})", _DECIMAL)
    return f"IF({is_decimal} AND abs({parsed}) < double('inf'), {parsed}, NULL)"


def has_time_of_day(time: str) -> str:
    """Check whether the source provides a time of day; a missing one defaults to midnight."""
    return f"coalesce({time} != {text(NULL_TIME_SENTINEL)}, false)"


def parse_incident_time(date: str, time: str) -> str:
    """Build a `TIMESTAMP_NTZ` from a string starting with an ISO date and an optional time."""
    timestamp = f"concat(substr({date}, 1, 10), ' ', IF({has_time_of_day(time)}, {time}, '00:00:00'))"
    return f"IF({matches_pattern(timestamp, _DATE_AND_TIME)}, try_cast({timestamp} AS TIMESTAMP_NTZ), NULL)"


def format_published_date(timestamp: str) -> str:
    """Format a `TIMESTAMP_NTZ` as `yyyy/MM/dd HH:mm:ss`.

    `date_format` would shift times that fall in the session time zone's daylight-saving gap.
    """
    return f"replace(string({timestamp}), '-', '/')"


def hours_between(start: str, end: str) -> str:
    """Return the wall-clock difference in fractional hours, regardless of session time zone."""
    return f"(double(CAST({end} - {start} AS DECIMAL(24, 6))) / 3600)"


def map_race_group(race: str, latino: str) -> str:
    """Map to the published race: Hispanic ethnicity takes precedence and rare codes are grouped."""
    is_known = is_in(race, RACE_CODES)
    return f"CASE WHEN {latino} = 1 THEN 'H' WHEN {is_known} THEN {race} ELSE {text(OTHER_RACE)} END"


def age_group(age: str) -> str:
    """Bucket a numeric age into its published age group."""
    *bounded_labels, oldest_label, unknown_label = map(text, AGE_GROUPS)
    when_clauses = " ".join(
        f"WHEN {age} <= {max_age} THEN {label}"
        for max_age, label in zip(AGE_LIMITS, bounded_labels)
    )
    return f"CASE WHEN {age} IS NULL THEN {unknown_label} {when_clauses} ELSE {oldest_label} END"


def floor_to_hundred_block(address: str) -> str:
    """Round an address number down to a multiple of 100."""
    return f"try_subtract({address}, pmod({address}, 100))"


def to_incident_key(dc_number: str) -> str:
    """Convert a court portal number to a police incident key."""
    return f"concat({text(INCIDENT_PREFIX)}, {dc_number})"


def is_court_number(dc_number: str) -> str:
    """Check whether a court portal number is exactly ten digits."""
    return matches_pattern(dc_number, "[0-9]{10}")


def parse_filing_date(value: str) -> str:
    """Parse a date in strict `MM/dd/yyyy` format; invalid dates become null."""
    iso_date = f"concat_ws('-', substr({value}, 7, 4), substr({value}, 1, 2), substr({value}, 4, 2))"
    return f"IF({matches_pattern(value, _MONTH_DAY_YEAR)}, try_cast({iso_date} AS DATE), NULL)"


def month_day_key(timestamp: str) -> str:
    """Return an integer `MMdd` sort key that is consistent across leap and non-leap years."""
    return f"(month({timestamp}) * 100 + day({timestamp}))"
