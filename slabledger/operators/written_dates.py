"""Parse free-text dates with regular expressions instead of a date parser.

A pattern must match the whole text, apart from a leading 'sold' or 'ended'. Text with any unmatched
word or number parses to null, since a wrong timestamp is worse than a missing one.
"""

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    date_sub,
    dayofmonth,
    format_string,
    greatest,
    length,
    lit,
    lower,
    nullif,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    rint,
    rpad,
    split,
    struct,
    timestamp_add,
    when,
    zip_with,
)

from slabledger.functions.dates import month_number
from slabledger.operators.parsing import with_columns_evaluated_once
from slabledger.schemas import DATE, TIMESTAMP

_WEEKDAYS = ["mon", "tue", "wed", "thu", "fri", "sat", "sun"]
_NUMBER_WORDS = "one two three four five six seven eight nine ten eleven twelve".split()
# Common time zone abbreviations.
_ZONE_NAMES = """
    z ut utc gmt wet west bst cet cest eet eest msk ist sgt hkt jst kst awst acst acdt aest aedt
    nzst nzdt hst akst akdt pt pst pdt mt mst mdt ct cst cdt et est edt ast adt nst ndt brt sast
""".split()

# Duration units, expressed in calendar months or in seconds.
_MONTHS_PER_UNIT = {"years?|yrs?|y": 12, "months?|mos?": 1}
_SECONDS_PER_UNIT = {
    "weeks?|wks?|w": 604_800,
    "days?|d": 86_400,
    "hours?|hrs?|h": 3_600,
    "minutes?|mins?|m": 60,
    "seconds?|secs?|s": 1,
}
# Upper bound on durations: anything longer falls outside the years 1 to 9999.
_CALENDAR_YEARS = 10_000

_WEEKDAY_PATTERN = r"(?:(?:mon|fri|sun)(?:day)?|tue(?:sday)?|wed(?:nesday)?|thu(?:rsday)?|sat(?:urday)?)"
_MONTH_NAME_PATTERN = (
    r"(?<m>january|february|march|april|june|july|august|september|october|november|december"
    r"|(?:jan|feb|mar|apr|may|jun|jul|aug|sept?|oct|nov|dec)\.?)"
)
_ORDINAL_DAY_PATTERN = r"(?:the )?(?<d>\d\d?)(?:st|nd|rd|th)?"
_SEPARATOR_PATTERN = r"(?:, ?|[ -])"
_TRAILING_YEAR_PATTERN = r"(?:'(?=\d\d\z))?(?<y>\d{4}|\d\d)"

# Each pattern defines the named groups y, m and d. A group is empty if that part is absent.
_DATE_PATTERNS = [
    r"(?<y>\d{4})(?<m>\d\d)(?<d>\d\d)",
    r"(?<y>\d{4})(?<by>[-/.])(?<m>\d\d?)\k<by>(?<d>\d\d?)",
    r"(?<m>0?\d|1[0-2])(?<by>[-/.])(?<d>\d\d?)\k<by>(?<y>\d{4}|\d\d)",
    r"(?<d>\d\d)(?<by>[-/.])(?<m>\d\d?)\k<by>(?<y>\d{4}|\d\d)",
    rf"(?:{_WEEKDAY_PATTERN}{_SEPARATOR_PATTERN})?{_MONTH_NAME_PATTERN}{_SEPARATOR_PATTERN}{_ORDINAL_DAY_PATTERN}(?:{_SEPARATOR_PATTERN}{_TRAILING_YEAR_PATTERN})?",
    rf"(?:{_WEEKDAY_PATTERN}{_SEPARATOR_PATTERN})?{_ORDINAL_DAY_PATTERN}(?: of |{_SEPARATOR_PATTERN})?{_MONTH_NAME_PATTERN}(?:{_SEPARATOR_PATTERN}?{_TRAILING_YEAR_PATTERN})?",
    rf"(?<y>\d{{4}}){_SEPARATOR_PATTERN}{_MONTH_NAME_PATTERN}{_SEPARATOR_PATTERN}{_ORDINAL_DAY_PATTERN}",
]
_PARTIAL_DATE_PATTERNS = [
    rf"{_MONTH_NAME_PATTERN}{_SEPARATOR_PATTERN}(?='|\d{{4}}){_TRAILING_YEAR_PATTERN}(?<d>)",
    r"(?<y>\d{4})-(?<m>\d\d?)(?<d>)",
    r"(?<m>\d\d?)/(?<y>\d{4})(?<d>)",
    r"(?<y>\d{4})(?<m>)(?<d>)",
]
_RELATIVE_DAY_NAMES = ["today", "yesterday", "day before yesterday"]

_TIME_PATTERN = (
    r"(\d\d?)(?=[:.]\d\d| ?[ap](?:m|\.m\.))(?:[:.](\d\d)(?::(\d\d(?:\.\d+)?))?)?"
    r"(?: ?([ap])(?:m|\.m\.))?"
    rf"(?: ?(?:(?:gmt|utc)?[+-]\d\d:?\d\d|{'|'.join(_ZONE_NAMES)}))?"
)
_DATETIME_PATTERN = rf"^(.+?)(?:,? at |, ?| |t){_TIME_PATTERN}\z"

# Applied in order before matching: pattern -> replacement.
_NORMALIZATION_RULES = {
    r"(?U)\s+": " ",
    r"^ ?(?:(?:sold|ended)(?: ?: ?| on | ))?(?:the (?=day))?| \z": "",
    r"(?:\b12 )?noon\b": "12:00",
    r"(?:\b12 )?midnight\b": "0:00",
    r"^(\d{8})t(\d\d)(\d\d)(\d\d)(?!\d)": "$1 $2:$3:$4",
    r"^([a-z]{3} [a-z]{3} \d\d?) (\d\d:\d\d:\d\d) (\d{4})\z": "$1 $3 $2",
    r"^(\d.*?),? on (.+)": "$2 $1",
    r"^just now\z": "0s ago",
    r"^last week\z": "1w ago",
}

_AMOUNT_PATTERN = rf"(?:\d{{1,3}}(?:,\d{{3}})++|\d++)(?:\.\d++)?|\b(?:an?|{'|'.join(_NUMBER_WORDS)})\b"
_DURATION_TERM_PATTERN = (
    rf"({_AMOUNT_PATTERN}) ?({'|'.join([*_MONTHS_PER_UNIT, *_SECONDS_PER_UNIT])})\b"
)
_TIME_AGO_PATTERN = rf"^(?:about )?{_DURATION_TERM_PATTERN}(?:(?:,? and |, ?| ){_DURATION_TERM_PATTERN})*+ ago\z"


def with_parsed_time(
    df: DataFrame, text_column: str, reference_column: str
) -> DataFrame:
    """Parse `text_column` and add the wall-clock timestamp `written_time` and its `precision`.

    Precision is 'year', 'month', 'day', 'time', or 'span' for text like '3 days ago'. Missing parts
    default to their minimum. Numeric dates are month first unless the first number exceeds 12.
    Time zones are ignored, and ten or thirteen digits are read as a Unix timestamp. An invalid date
    or time gives null. `reference_column` holds when the text was observed, and is used to resolve
    durations, relative dates like 'yesterday', two-digit years and missing years.
    """
    text = col("_words")
    date_parts = col("_date")
    reference_time = col(reference_column)
    has_time = text.rlike(_DATETIME_PATTERN)
    parsed_df = with_columns_evaluated_once(
        df, _words=_normalize_text(col(text_column))
    )
    parsed_df = with_columns_evaluated_once(
        parsed_df,
        _clock=when(has_time, _parse_time_of_day(text)),
        _rest=when(has_time, regexp_extract(text, _DATETIME_PATTERN, 1)).otherwise(
            text
        ),
        _span=when(text.rlike(_TIME_AGO_PATTERN), _parse_duration(text)),
    )
    parsed_df = with_columns_evaluated_once(
        parsed_df, _date=_extract_date_parts(col("_rest"))
    )
    date = coalesce(
        _build_date(date_parts, reference_time.cast(DATE)),
        _resolve_relative_date(col("_rest"), reference_time.cast(DATE)),
    )
    datetime_text = concat(
        date.cast("string"), lit(" "), coalesce("_clock", lit("0:0:0"))
    )
    is_partial_date = coalesce(date_parts[2] == "", lit(False))
    timestamp = coalesce(
        when(col("_clock").isNull() | ~is_partial_date, datetime_text).try_cast(
            TIMESTAMP
        ),
        _parse_epoch_timestamp(text),
        _subtract_duration(reference_time, col("_span")),
    )
    precision = (
        when(col("_span").isNotNull(), "span")
        .when(col("_clock").isNotNull() | text.rlike(r"^\d{10}"), "time")
        .when(date_parts[1] == "", "year")
        .when(is_partial_date, "month")
        .otherwise("day")
    )
    is_valid_year = F.year("_time").between(1, 9999)
    return with_columns_evaluated_once(parsed_df, _time=timestamp).select(
        *df.columns,
        when(is_valid_year, col("_time")).alias("written_time"),
        when(is_valid_year, precision).alias("precision"),
    )


def _normalize_text(text: Column) -> Column:
    normalized = lower(text)
    for pattern, replacement in _NORMALIZATION_RULES.items():
        normalized = regexp_replace(normalized, pattern, replacement)
    return normalized


def _parse_time_of_day(text: Column) -> Column:
    """Return the time of day as 24-hour 'H:M:S'. Invalid times fail the later timestamp cast."""
    hour, minute, second, am_pm = (
        nullif(regexp_extract(text, _DATETIME_PATTERN, group), lit(""))
        for group in range(2, 6)
    )
    hour = hour.cast("int")
    hour_24 = when(hour.between(1, 12), hour % 12 + 12 * (am_pm == "p").cast("int"))
    hour = when(am_pm.isNull(), hour).otherwise(hour_24.otherwise(24)).cast("string")
    return concat_ws(
        ":", hour, *(coalesce(part, lit("0")) for part in (minute, second))
    )


def _extract_date_parts(text: Column) -> Column:
    """Extract the raw [year, month, day] strings using the first matching pattern, or null."""
    patterns = (
        rf"^{pattern}\z" for pattern in [*_DATE_PATTERNS, *_PARTIAL_DATE_PATTERNS]
    )
    matches = [
        when(text.rlike(p), regexp_replace(text, p, "${y}|${m}|${d}")) for p in patterns
    ]
    return split(coalesce(*matches), r"\|")


def _build_date(parts: Column, reference_date: Column) -> Column:
    """Build a date from `parts`. Without a year, use the latest one not past `reference_date`."""
    year, month, day = (
        when(parts[i].rlike(r"\d"), parts[i]).cast("int") for i in range(3)
    )
    month = coalesce(month, month_number(parts[1].substr(1, 3)), lit(1))
    day = coalesce(day, lit(1))
    is_later_in_year = month * 100 + day > F.month(reference_date) * 100 + dayofmonth(
        reference_date
    )
    min_year = F.year(reference_date) - 50
    year = (
        when(length(parts[0]) == 2, min_year + pmod(year - min_year, lit(100)))
        .when(parts[0] == "", F.year(reference_date) - is_later_in_year.cast("int"))
        .otherwise(year)
    )
    date_text = format_string("%04d-%d-%d", year, month, day)
    return when(parts.isNotNull(), date_text).try_cast(DATE)


def _resolve_relative_date(text: Column, reference_date: Column) -> Column:
    weekday = array_position(lit(_WEEKDAYS), text.substr(len("last ") + 1, 3)) - 1
    days_since_weekday = pmod(F.weekday(reference_date) - weekday - 1, lit(7)) + 1
    days_ago = when(
        text.isin(_RELATIVE_DAY_NAMES),
        array_position(lit(_RELATIVE_DAY_NAMES), text) - 1,
    ).when(text.rlike(rf"^last {_WEEKDAY_PATTERN}\z"), days_since_weekday)
    return date_sub(reference_date, days_ago.cast("int"))


def _parse_duration(text: Column) -> Column:
    """Sum a duration's terms into `months` and `seconds`. Fractional months or years add nothing."""

    def sum_terms(unit_factors: dict[str, int], integers_only: bool) -> Column:
        def convert_term(amount_text: Column, unit: Column) -> Column:
            word_value = greatest(
                array_position(lit(_NUMBER_WORDS), amount_text), lit(1)
            )
            numeric_value = replace(amount_text, lit(",")).cast("double")
            amount = when(amount_text.rlike(r"\d"), numeric_value).otherwise(word_value)
            amount = when(amount % 1 == 0, amount) if integers_only else amount
            parts = (
                when(unit.rlike(rf"^(?:{pattern})\z"), amount * factor)
                for pattern, factor in unit_factors.items()
            )
            return reduce(add, (part.otherwise(0.0) for part in parts))

        amounts, units = (
            regexp_extract_all(text, lit(_DURATION_TERM_PATTERN), group)
            for group in (1, 2)
        )
        return aggregate(
            zip_with(amounts, units, convert_term), lit(0.0), lambda acc, x: acc + x
        )

    months = sum_terms(_MONTHS_PER_UNIT, integers_only=True)
    seconds = sum_terms(_SECONDS_PER_UNIT, integers_only=False)
    return struct(months.alias("months"), seconds.alias("seconds"))


def _subtract_duration(reference_time: Column, duration: Column) -> Column:
    months = duration["months"]
    micros = rint(duration["seconds"] * 1e6)
    is_in_range = months / 12 + duration["seconds"] / (366 * 86_400) < _CALENDAR_YEARS
    minus_months = timestamp_add("MONTH", -months.cast("long"), reference_time)
    return when(
        is_in_range, timestamp_add("MICROSECOND", -micros.cast("long"), minus_months)
    )


def _parse_epoch_timestamp(text: Column) -> Column:
    micros = when(text.rlike(r"^\d{10}(?:\d{3})?\z"), rpad(text, 16, "0")).cast("long")
    return timestamp_add("MICROSECOND", micros, lit("1970-01-01").cast(TIMESTAMP))
