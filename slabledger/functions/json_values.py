"""Type checks and conversions for loosely typed JSON values.

Values are VARIANT columns, in which SQL null is a missing field and a variant null is a JSON
null. No function raises on an invalid value, with or without ANSI mode.

VARIANT sorts object keys and normalises number formatting. Where the original formatting matters,
a function also takes the raw JSON from `get_raw_json` as `written`. Extracting it is expensive, so
it is evaluated only for the rare value that is not a string, a boolean or a 64-bit integer.
"""

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    exists,
    from_json,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    schema_of_variant,
    to_json,
    transform_values,
    when,
)
from pyspark.sql.types import DecimalType

from slabledger.schemas import INT, PRICE

EXPONENT_PATTERN = r"(?:[eE][+-]?\d++)?"
_DECIMAL_PATTERN = rf"^ *[+-]?(?:\d++\.?\d*|\.\d+){EXPONENT_PATTERN} *\z"
_INTEGER_PATTERN = r"^ *[+-]?\d+ *\z"

_FALSY_JSON = ["null", "false", "0", "0.0", "-0.0", '""', "[]", "{}"]
_LOSSLESS_VARIANT_TYPES = ["STRING", "BIGINT", "BOOLEAN", "VOID"]

# Prefix for numbers escaped as strings during parsing. Random, to avoid collisions with input.
_NUMBER_SENTINEL = uuid.uuid4().hex[-12:]
_NEXT_NUMBER_PATTERN = r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)(-?\d[\d.eE+-]*+)'


def escape_numbers(json_text: Column) -> Column:
    """Escape each number in valid JSON as a sentinel-prefixed string to preserve its formatting."""
    return regexp_replace(json_text, _NEXT_NUMBER_PATTERN, f'$1"{_NUMBER_SENTINEL}$2"')


def unescape_numbers(json_text: Column) -> Column:
    """Restore the original numbers in any fragment of `escape_numbers` output."""
    return regexp_replace(json_text, f'"?{_NUMBER_SENTINEL}([^"]*+)"?', "$1")


def get_raw_json(json_text: Column, path: str | Column) -> Column:
    """Extract the compact text at a JSON path, preserving key order and number formatting."""
    extracted = call_function("get_json_object", escape_numbers(json_text), lit(path))
    return unescape_numbers(extracted)


def get_raw_members(json_object: Column, values: list[Column]) -> Column:
    """Map each key to its text, as `get_raw_json` returns it; null if none of `values` needs it."""
    members = from_json(escape_numbers(json_object), "map<string,string>")
    raw_members = transform_values(members, lambda _, text: unescape_numbers(text))
    return when(exists(array(*values), _needs_raw_json), raw_members)


def is_string(value: Column) -> Column:
    """Check whether the value is a JSON string; null for a missing field."""
    return schema_of_variant(value) == "STRING"


def is_filled(value: Column) -> Column:
    """Check that the value is present and neither null nor ''."""
    return coalesce(value.cast("string") != "", lit(False))


def is_truthy(value: Column, absent: bool = False) -> Column:
    """Return false for null, false, zero and empty values; the strings "false" and "0" are true."""
    return coalesce(~to_json(value).isin(_FALSY_JSON), lit(absent))


def json_type(value: Column) -> Column:
    """Return 'string', 'null', 'boolean', 'array', 'object' or 'number'; null if missing."""
    variant_type = schema_of_variant(value)
    return (
        when(variant_type.isin("STRING", "BOOLEAN"), lower(variant_type))
        .when(variant_type == "VOID", "null")
        .when(variant_type.startswith("ARRAY"), "array")
        .when(variant_type.startswith("OBJECT"), "object")
        .when(variant_type.isNotNull(), "number")
    )


def as_text(value: Column, written: Column) -> Column:
    """Convert to text: strings are unquoted, null stays null, other types become compact JSON."""
    return when(_needs_raw_json(value), written).otherwise(value.cast("string"))


def as_text_or_empty(value: Column, written: Column) -> Column:
    """Like `as_text`, but a missing field defaults to '' while an explicit null stays null."""
    return when(value.isNull(), "").otherwise(as_text(value, written))


def as_json(value: Column, written: Column) -> Column:
    """Serialise to compact JSON, so values compare equal only if both type and text match."""
    return when(_needs_raw_json(value), written).otherwise(to_json(value))


def as_identifier(value: Column, written: Column) -> Column:
    """Convert a non-empty string or a non-zero integer to a string id; null for anything else."""
    digits = regexp_extract(as_text(value, written), r"^-?[1-9]\d*\z", 0)
    return nullif(
        when(is_string(value), value.cast("string")).otherwise(digits), lit("")
    )


def as_number(value: Column, kind: DecimalType = PRICE) -> Column:
    """Cast a number, boolean or numeric string to decimal; null if invalid or out of range."""
    text = value.cast("string")
    number = when(~is_string(value), value.try_cast(kind))
    return number.when(text.rlike(_DECIMAL_PATTERN), parse_decimal(text, kind))


def parse_decimal(text: Column, kind: DecimalType) -> Column:
    """Parse a decimal string with an optional exponent, rounding to `kind`; null on overflow.

    Rescaling 1e-999999999 would stall a task for hours, whereas as a double it underflows to zero
    immediately. Only values that are non-zero and finite as doubles are therefore parsed exactly.
    """
    magnitude = F.abs(text.try_cast("double"))
    return when(magnitude == 0, lit(0).cast(kind)).when(
        magnitude < float("inf"), text.try_cast(kind)
    )


def as_integer(value: Column) -> Column:
    """Cast a number (truncated), boolean or integer string to a 32-bit int; null on overflow."""
    is_castable = ~is_string(value) | value.cast("string").rlike(_INTEGER_PATTERN)
    return when(is_castable, value.try_cast(INT))


def as_integer_or_zero(value: Column) -> Column:
    """Like `as_integer`, but a missing field defaults to 0 while an explicit null stays null."""
    return when(value.isNull(), 0).otherwise(as_integer(value))


def _needs_raw_json(value: Column) -> Column:
    return ~schema_of_variant(value).isin(_LOSSLESS_VARIANT_TYPES)
