"""Parse population lookups, which report a card's graded copies by grader and grade.

A response lists *entries*, one per grader, and each entry maps grade keys to counts.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    collect_list,
    explode,
    explode_outer,
    format_string,
    from_json,
    get,
    lit,
    map_keys,
    posexplode,
    posexplode_outer,
    row_number,
    struct,
    to_json,
    try_variant_get,
    when,
)

from slabledger.functions.dates import as_day
from slabledger.functions.grades import normalize_grader, grade_type, grade_value
from slabledger.functions.json_values import (
    as_integer,
    as_integer_or_zero,
    as_number,
    as_text,
    as_text_or_empty,
    get_raw_json,
)
from slabledger.operators.keys import last_per_key
from slabledger.operators.parsing import json_object_schema, with_json_object
from slabledger.plans.pages import get_successful_body, classify_response_error
from slabledger.schemas import RATE

# Maps each text column of the population table to its source field in the entry.
_ENTRY_TEXT_FIELDS = {
    "card_name": "name",
    "card_number": "card_number",
    "card_year": "year",
    "set_name": "set_name",
    "card_parallel": "parallel",
    "category": "category",
}
_ENTRY_METRIC_FIELDS = [
    "card_gem_rate",
    "card_gems",
    "card_total_grades",
    "last_population_change",
]
CARD_COLUMNS = ["card_description", *_ENTRY_TEXT_FIELDS, *_ENTRY_METRIC_FIELDS]

_GRADES_ONLY_SCHEMA = json_object_schema(["grader"], grades="map<string,variant>")
FULL_ENTRY_SCHEMA = json_object_schema(
    ["grader", *_ENTRY_TEXT_FIELDS.values(), *_ENTRY_METRIC_FIELDS],
    grades="map<string,variant>",
)

# Unique key per card in the population table. Rows with a null `grade_value` are exempt.
GRADE_UNIQUE_KEY = ["grading_company", "grade_type", "grade_value"]


def parse_responses(
    responses: DataFrame, entry_schema: str = json_object_schema()
) -> DataFrame:
    """Add the parsed body as `answer` and its `entries`, which are null if it is unreadable."""
    schema = json_object_schema(
        ["gemrate_id", "description"], population_data=f"array<{entry_schema}>"
    )
    parsed_df = with_json_object(
        responses, "answer", get_successful_body("response_id"), schema
    )
    return parsed_df.withColumn("entries", col("answer.population_data"))


def get_response_field(field: str) -> tuple[Column, Column]:
    """Return a response field's parsed value from `answer` and its raw JSON from `body`."""
    return col("answer")[field], get_raw_json(col("body"), f"$.{field}")


def _get_entry_field(field: str) -> tuple[Column, Column]:
    path = format_string(f"$.population_data[%d].{field}", "entry_pos")
    return col("entry")[field], get_raw_json(col("body"), path)


def get_latest_responses(responses: DataFrame) -> DataFrame:
    """Return the readable response with the highest `response_id` per requested id, unparsed."""
    readable_df = parse_responses(responses).filter(col("entries").isNotNull())
    return last_per_key(
        readable_df.select(*responses.columns), ["requested_id"], ["response_id"]
    )


def explode_entries(
    responses: DataFrame, entry_schema: str = _GRADES_ONLY_SCHEMA
) -> DataFrame:
    """Explode readable responses into one row per `entry` with its position, grader and JSON."""
    raw_entries = from_json("body", "population_data array<string>")["population_data"]
    return (
        parse_responses(responses, entry_schema)
        .withColumn("entry_texts", raw_entries)
        .select("*", posexplode("entries").alias("entry_pos", "entry"))
        .withColumn("entry_text", get("entry_texts", "entry_pos"))
        .withColumn(
            "grading_company", normalize_grader(as_text(*_get_entry_field("grader")))
        )
    )


def with_card_columns(entries: DataFrame) -> DataFrame:
    """Add the typed card columns to entries parsed with `FULL_ENTRY_SCHEMA`."""
    entry = col("entry")
    gem_rate = coalesce(as_number(entry["card_gem_rate"], RATE), lit(0).cast(RATE))
    return entries.withColumns(
        {
            "gemrate_id": as_text_or_empty(*get_response_field("gemrate_id")),
            "card_description": as_text_or_empty(*get_response_field("description")),
            **{
                name: as_text_or_empty(*_get_entry_field(f))
                for name, f in _ENTRY_TEXT_FIELDS.items()
            },
            "card_gem_rate": gem_rate,
            "card_gems": as_integer_or_zero(entry["card_gems"]),
            "card_total_grades": as_integer_or_zero(entry["card_total_grades"]),
            "last_population_change": as_day(entry["last_population_change"]),
        }
    )


def explode_grades(entries: DataFrame) -> DataFrame:
    """Explode entries into one row per `grade_key`, with a null `grade_count` if unparseable."""
    grades = entries.select(
        "*", explode("entry.grades").alias("grade_key", "written_count")
    )
    return grades.withColumn("grade_count", as_integer(col("written_count")))


def get_nonzero_grades(entries: DataFrame) -> DataFrame:
    """Return one row per grade with a positive count."""
    return explode_grades(entries).filter(col("grade_count") > 0)


def with_normalized_grade(grades: DataFrame) -> DataFrame:
    """Add `grade_type` and `grade_value`, derived from the grade key and grading company."""
    key = col("grade_key")
    return grades.withColumns(
        {
            "grade_type": grade_type(key),
            "grade_value": grade_value(key, col("grading_company")),
        }
    )


def flag_duplicate_grades(latest_entries: DataFrame) -> DataFrame:
    """Return the nonzero grades of one response per card, with `kept` false for duplicates.

    When several keys normalize to the same grade, such as g10 and g10b, the first in the JSON is
    kept. Grades with a null value are never duplicates. VARIANT sorts object keys, so the original
    order is read from the entry's raw JSON. A window partition never spans multiple responses.
    """
    raw_grades = from_json("entry_text", "grades map<string,string>")["grades"]
    grades = get_nonzero_grades(
        latest_entries.withColumn("written_keys", map_keys(raw_grades))
    )
    grade_window = Window.partitionBy("requested_id", *GRADE_UNIQUE_KEY).orderBy(
        "entry_pos", array_position("written_keys", col("grade_key"))
    )
    is_kept = col("grade_value").isNull() | (row_number().over(grade_window) == 1)
    return with_normalized_grade(grades).withColumn("kept", is_kept)


def get_loadable_cards(responses: DataFrame) -> DataFrame:
    """Return the requested ids whose latest response has at least one positive grade count."""
    grades = get_nonzero_grades(explode_entries(get_latest_responses(responses)))
    return grades.select("requested_id").distinct()


def validate_responses(responses: DataFrame) -> DataFrame:
    """Return one quarantine row per unreadable response, entry without grades or invalid count."""
    count = as_integer(col("written_count"))
    is_unreadable = col("entries").isNull()
    has_no_grades = col("grades").isNull()
    reason = (
        classify_response_error("response_id", col("answer"))
        .when(is_unreadable, "no_population_data")
        .when(col("entry_pos").isNotNull() & has_no_grades, "no_grades")
        .when(
            col("grade_key").isNotNull() & (coalesce(count, lit(-1)) < 0), "bad_count"
        )
    )
    invalid_fragment = to_json(coalesce("written_count", "entry"))
    raw = when(is_unreadable, col("body")).otherwise(invalid_fragment)
    return (
        parse_responses(responses, "variant")
        .select("*", posexplode_outer("entries").alias("entry_pos", "entry"))
        .withColumn(
            "grades", try_variant_get("entry", "$.grades", "map<string,variant>")
        )
        .select("*", explode_outer("grades").alias("grade_key", "written_count"))
        .withColumns({"reason": reason, "raw": raw})
        .filter(col("reason").isNotNull())
        .select(
            "response_id", "entry_pos", "grade_key", "requested_id", "reason", "raw"
        )
        .distinct()
    )


def collect_grades_per_card(latest_responses: DataFrame) -> DataFrame:
    """Collect each latest response's nonzero grades into a `grades` array, or null if it has none.

    Counts are summed when a grader appears more than once.
    """
    grade_cols = ["grading_company", "grade_key"]
    grades_per_card = (
        get_nonzero_grades(explode_entries(latest_responses))
        .groupBy("requested_id", *grade_cols)
        .agg(F.sum("grade_count").alias("grade_count"))
        .groupBy("requested_id")
        .agg(collect_list(struct(*grade_cols, "grade_count")).alias("grades"))
    )
    return latest_responses.select("requested_id", "response_id").join(
        grades_per_card, "requested_id", "left"
    )
