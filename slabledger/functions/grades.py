"""Parse and normalise the graders, grades and card ids in sales and population lookups."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    lower,
    regexp_replace,
    translate,
    upper,
    when,
)

from slabledger.functions.json_values import EXPONENT_PATTERN, parse_decimal, is_string
from slabledger.schemas import GRADE

# Named population grade keys: key -> (grade type, grade value). The value of g10 is on PSA's
# scale; `to_population_grade` lowers it for the other graders.
NAMED_GRADES = {
    "auth": ("auth", None),
    "gA": ("auth", None),
    "g10": ("gem_mint", "10"),
    "g10b": ("gem_mint", "9.5"),
    "g10p": ("pristine", "10"),
    "perfect": ("perfect", "10"),
}

GEM_TYPES = ["gem_mint", "pristine", "perfect"]

# Placeholder values that the search service returns for a missing id.
PLACEHOLDER_IDS = ["", "null"]

_NUMERIC_KEY_PATTERN = r"^g\d+(?:_\d+)?\z"

_HALF_GRADE_CONDITION_PATTERN = r"^g(\d+)_(?:0(?=\d))*+(\d+)\z"
_NUMERIC_CONDITION_PATTERN = rf"^g(?:\d+| *[+-]?(?:\d+\.\d*|\.\d+){EXPONENT_PATTERN})\z"
_UNPREFIXED_CONDITION_PATTERN = r"^(?:\d++[._]?\d*|[._]\d+)\z"


def is_valid_card_id(card_id: Column) -> Column:
    """Check that a card id is neither null nor a placeholder."""
    return card_id.isNotNull() & ~card_id.isin(PLACEHOLDER_IDS)


def normalize_grader(grader: Column) -> Column:
    """Uppercase a grader name, mapping Beckett to BGS and null to ''."""
    name = upper(coalesce(grader, lit("")))
    return when(name == "BECKETT", "BGS").otherwise(name)


def condition_grade(condition: Column) -> Column:
    """Parse the grade from a sale's VARIANT condition code: g8_5, g8.5, 8_5 and 8.5 all give 8.5.

    With a 'g' prefix, leading zeros after the underscore are ignored, so g8_05 is also 8.5.
    """
    code = lower(regexp_replace(condition.cast("string"), r"(?U)^\s+|\s+\z", ""))
    grade_text = when(
        code.rlike(_HALF_GRADE_CONDITION_PATTERN),
        regexp_replace(code, _HALF_GRADE_CONDITION_PATTERN, "$1.$2"),
    )
    grade_text = grade_text.when(
        code.rlike(f"{_NUMERIC_CONDITION_PATTERN}|{_UNPREFIXED_CONDITION_PATTERN}"),
        translate(code, "_g", "."),
    )
    return parse_decimal(when(is_string(condition), grade_text), GRADE)


def to_population_grade(grade: Column, grader: Column) -> Column:
    """Convert a sale's grade to the population scale: a plain 10 is 9.5 for all graders but PSA."""
    return when((grade == 10) & (grader != "PSA"), lit(Decimal("9.5"))).otherwise(grade)


def grade_type(key: Column) -> Column:
    """Classify a population grade key as its `NAMED_GRADES` type, 'numeric' or 'unknown'."""
    type_expr = when(
        key.rlike(_NUMERIC_KEY_PATTERN) & ~key.isin(*NAMED_GRADES), "numeric"
    )
    for name, (named_type, _) in NAMED_GRADES.items():
        type_expr = type_expr.when(key == name, named_type)
    return type_expr.otherwise("unknown")


def grade_value(key: Column, grader: Column) -> Column:
    """Return a population grade key's numeric value for a grader (e.g. 8.5 for g8_5), or null."""
    grade_text = when(key.rlike(_NUMERIC_KEY_PATTERN), translate(key, "_g", "."))
    for name, (_, value) in NAMED_GRADES.items():
        grade_text = grade_text.when(key == name, value)
    grade = grade_text.try_cast(GRADE)
    return when(key == "g10", to_population_grade(grade, grader)).otherwise(grade)
