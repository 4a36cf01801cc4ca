"""Parse sale timestamps and dates from the formats the search service is known to return."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    concat,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    substring,
    substring_index,
    when,
)

from slabledger.schemas import DATE, TIMESTAMP

MONTHS = [
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
]

_YEAR_PATTERN = r"(?!0000)\d{4}"
_LENIENT_DATE_PATTERN = rf"{_YEAR_PATTERN}-\d\d?-\d\d?"
_ISO_TIMESTAMP_PATTERN = (
    rf"^({_YEAR_PATTERN}-\d\d-\d\dT\d\d:\d\d(?::\d\d(?:\.\d+)?)?)(?:Z|[+-]\d\d:\d\d)?\z"
)
_PLAIN_TIMESTAMP_PATTERN = (
    rf"^(?:{_YEAR_PATTERN}-\d\d-\d\d \d\d:\d\d:\d\d|{_LENIENT_DATE_PATTERN})\z"
)
_SLASH_DATE_PATTERN = rf"^(\d\d?)/(\d\d?)/({_YEAR_PATTERN})\z"
_MONTH_NAME_DATE_PATTERN = rf"^[A-Za-z]{{3}} (\d\d?), ({_YEAR_PATTERN})\z"


def month_number(abbreviation: Column) -> Column:
    """Map a case-insensitive three-letter English month abbreviation to 1-12, or null."""
    position = array_position(lit(MONTHS), lower(abbreviation))
    return nullif(position.cast("int"), lit(0))


def as_day(value: Column) -> Column:
    """Parse a VARIANT string as a year-month-day date, up to its first 'T'; null if invalid."""
    text = value.cast("string")
    is_date = text.rlike(rf"^{_LENIENT_DATE_PATTERN}(?:T|\z)")
    return when(is_date, substring_index(text, "T", 1)).try_cast(DATE)


def as_sale_time(value: Column) -> Column:
    """Parse a VARIANT string as a wall-clock timestamp; any UTC offset is dropped, not converted.

    Accepts ISO timestamps, '2024-01-05 13:30:00' and, as midnight, '2024-1-5', '1/5/2024' and
    'Jan 5, 2024'. Returns null for other formats and invalid dates.
    """
    text = value.cast("string")
    date_from_month_name = concat(
        regexp_extract(text, _MONTH_NAME_DATE_PATTERN, 2),
        lit("-"),
        month_number(substring(text, 1, 3)).cast("string"),
        regexp_replace(text, _MONTH_NAME_DATE_PATTERN, "-$1"),
    )
    return (
        when(
            text.rlike(_ISO_TIMESTAMP_PATTERN),
            regexp_extract(text, _ISO_TIMESTAMP_PATTERN, 1),
        )
        .when(text.rlike(_PLAIN_TIMESTAMP_PATTERN), text)
        .when(
            text.rlike(_SLASH_DATE_PATTERN),
            regexp_replace(text, _SLASH_DATE_PATTERN, "$3-$1-$2"),
        )
        .when(text.rlike(_MONTH_NAME_DATE_PATTERN), date_from_month_name)
        .try_cast(TIMESTAMP)
    )
