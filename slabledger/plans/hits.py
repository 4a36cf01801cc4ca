"""Parse hits (individual JSON search results) into typed columns and report on data quality."""

from collections.abc import Callable, Collection, Iterable
from functools import cache, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    struct,
    trim,
    when,
)

from slabledger import schemas
from slabledger.functions.dates import as_day, as_sale_time
from slabledger.functions.grades import condition_grade
from slabledger.functions.json_values import (
    as_identifier,
    as_integer,
    as_number,
    as_text,
    as_text_or_empty,
    is_filled,
    is_truthy,
    json_type,
    get_raw_json,
    get_raw_members,
)
from slabledger.functions.searches import search_key
from slabledger.operators.parsing import json_object_schema, with_json_object
from slabledger.operators.written_dates import with_parsed_time

# Maps each text column of the sales table to its source field in the hit.
TEXT_FIELDS = {
    "card_id": "cardId",
    "card_description": "cardDescription",
    "gem_rate_id": "gemRateId",
    "universal_gem_rate_id": "universalGemRateId",
    "psa_spec_id": "psaSpecId",
    "grading_company": "gradingCompany",
    "condition_value": "condition",
    "slab_serial": "slabSerial",
    "title": "title",
    "platform": "platform",
    "listing_type": "listingType",
    "seller": "seller",
    "feedback": "feedback",
    "notes": "notes",
    "url": "url",
    "set_url": "setUrl",
    "image": "image",
    "original_image": "originalImage",
    "thumbnail": "thumbnail",
    "fix_image": "fixImage",
    "fix_image2": "fixImage2",
}

# All sales columns derived from a hit: column -> (hit field, converter).
HIT_COLUMNS: dict[str, tuple[str, Callable[..., Column]]] = {
    "item_id": ("itemId", as_identifier),
    "sold_at": ("date", as_sale_time),
    "date_normal": ("date", as_day),
    "price": ("price", as_number),
    "list_price": ("listPrice", as_number),
    "bids": ("bids", as_integer),
    "condition_numeric": ("condition", condition_grade),
    "hit_index": ("hitIndex", as_integer),
    "hit_score": ("hitScore", partial(as_number, kind=schemas.SCORE)),
    "verified": ("cardId", is_filled),
    "is_ebay_listing": ("isEbayListing", is_truthy),
    "scrape_success": ("scrapeSuccess", partial(is_truthy, absent=True)),
    **{column: (field, as_text_or_empty) for column, field in TEXT_FIELDS.items()},
}

KNOWN_FIELDS = sorted({field for field, _ in HIT_COLUMNS.values()})

# Quarantine reasons for values that are present but cannot be cast to their column's type.
_LOSSY_CAST_COLUMNS = {
    "bad_price": "price",
    "bad_list_price": "list_price",
    "bad_bids": "bids",
    "bad_date": "date_normal",
}


def build_hit_schema(columns: Iterable[str], extra_fields: Iterable[str] = ()) -> str:
    """Build a struct schema with only the hit fields for sales `columns`, plus `extra_fields`."""
    return json_object_schema(
        [HIT_COLUMNS[column][0] for column in columns] + list(extra_fields)
    )


def with_parsed_fields(
    df: DataFrame,
    text: Column,
    columns: Collection[str],
    extra_fields: Iterable[str] = (),
) -> DataFrame:
    """Parse each hit into the `fields` struct, keeping raw text values in `written` if needed."""
    parsed_df = with_json_object(
        df, "fields", text, build_hit_schema(columns, extra_fields)
    )
    text_cols = [
        col(f"fields.{field}")
        for column, field in TEXT_FIELDS.items()
        if column in columns
    ]
    return (
        parsed_df.withColumn("written", get_raw_members(text, text_cols))
        if text_cols
        else parsed_df
    )


@cache
def typed(column: str, text: str = "hit") -> Column:
    """Return a typed sales column for the hit in column `text`. Requires `with_parsed_fields`."""
    field, convert = HIT_COLUMNS[column]
    if column == "item_id":
        return convert(*get_parsed_and_raw_field(field, text)).alias(column)
    raw_args = [col("written")[field]] if column in TEXT_FIELDS else []
    return convert(col("fields")[field], *raw_args).alias(column)


def get_parsed_and_raw_field(field: str, text: str = "hit") -> tuple[Column, Column]:
    """Return a field's parsed value from `fields` and its raw JSON from column `text`."""
    return col("fields")[field], get_raw_json(col(text), f"$.{field}")


def get_hit_payload() -> Column:
    """Return a delivered hit's JSON payload, or null if the record is corrupt and has no id."""
    return when(col("hit_id").isNotNull(), col("hit"))


def with_hit_columns(hits: DataFrame, columns: Collection[str]) -> DataFrame:
    """Parse delivered hits into `fields` and add the requested sales columns."""
    return with_parsed_fields(hits, get_hit_payload(), columns).select(
        "*", *map(typed, columns)
    )


def with_search_columns(df: DataFrame) -> DataFrame:
    """Derive the sales table's `search_query` from `query_text` and default a null `tier` to ''."""
    return df.withColumns(
        {
            "search_query": search_key(col("query_text")),
            "tier": coalesce("tier", lit("")),
        }
    )


def build_origin(source: Column, record_id: str, *position_cols: str) -> Column:
    """Build a hit's `origin` struct from its source, record id and `position_cols`.

    All other fields of the struct are null.
    """
    values = {"source": source, "record_id": col(record_id)} | {
        name: col(name) for name in position_cols
    }
    fields = [
        values.get(field.name, lit(None)).cast(field.dataType).alias(field.name)
        for field in schemas.ORIGIN
    ]
    return struct(*fields).alias("origin")


def build_delivery_origin() -> Column:
    """Build the `origin` struct of a delivered hit."""
    return build_origin(lit("hits"), "hit_id")


def parse_hits(hits: DataFrame, columns: list[str]) -> DataFrame:
    """Return one row per `hit_id` with the given sales columns, deduplicating after projection."""
    return with_hit_columns(hits, columns).select("hit_id", *columns).distinct()


def extract_text_fields(hits: DataFrame) -> DataFrame:
    """Extract the sales table's text columns from every hit that has an item id."""
    deduplicated_df = with_search_columns(hits.dropDuplicates(["hit_id"]))
    return (
        with_hit_columns(deduplicated_df, ["item_id", *TEXT_FIELDS])
        .filter(col("item_id").isNotNull())
        .select("hit_id", "item_id", "search_query", "tier", "search_url", *TEXT_FIELDS)
    )


def recover_sale_times(hits: DataFrame) -> DataFrame:
    """Parse each hit's sale time and its precision, falling back to free-form date parsing.

    `method` is 'listed_format' if the sales table would store the same time, 'free_form' if only
    the fallback parser finds one, and otherwise 'unreadable' or 'missing'.
    """
    dates_df = (
        with_hit_columns(hits, ["sold_at"])
        .select(
            "hit_id",
            "fetched_at",
            "sold_at",
            as_text(*get_parsed_and_raw_field("date")).alias("date_text"),
        )
        .distinct()
    )
    method = (
        when(col("sold_at").isNotNull(), "listed_format")
        .when(col("written_time").isNotNull(), "free_form")
        .when(trim("date_text") != "", "unreadable")
        .otherwise("missing")
    )
    return with_parsed_time(dates_df, "date_text", "fetched_at").select(
        "hit_id",
        "date_text",
        coalesce("sold_at", "written_time").alias("sold_at"),
        "precision",
        method.alias("method"),
    )


def parse_date_texts(dates: DataFrame) -> DataFrame:
    """Parse each delivered date string into a `sold_at` timestamp and its `precision`."""
    parsed_df = with_parsed_time(dates.distinct(), "date_text", "fetched_at")
    return parsed_df.select(
        "text_id", "date_text", col("written_time").alias("sold_at"), "precision"
    )


def hit_problems(hits: DataFrame) -> DataFrame:
    """Return one row per hit and reason it cannot be stored or would lose a value when cast."""
    fields = col("fields")
    checks = [when(col("item_id").isNull(), "no_item_id")] + [
        when(is_filled(fields[HIT_COLUMNS[column][0]]) & col(column).isNull(), reason)
        for reason, column in _LOSSY_CAST_COLUMNS.items()
    ]
    reasons = when(fields.isNull(), lit(["not_object"])).otherwise(array(*checks))
    return (
        with_hit_columns(hits, ["item_id", *_LOSSY_CAST_COLUMNS.values()])
        .select(
            "hit_id",
            "item_id",
            explode(reasons).alias("reason"),
            col("hit").alias("raw"),
        )
        .filter(col("reason").isNotNull())
        .distinct()
        .select(build_delivery_origin(), "item_id", "reason", "raw")
    )


def profile_fields(hits: DataFrame) -> DataFrame:
    """Compute hit counts and first and last seen times per top-level field and JSON type."""
    distinct_hits = hits.select("hit_id", "fetched_at", "hit").dropDuplicates(
        ["hit_id"]
    )
    value = col("value")
    return (
        with_json_object(distinct_hits, "fields", col("hit"), "map<string,variant>")
        .select("fetched_at", explode("fields").alias("field_name", "value"))
        .groupBy("field_name", json_type(value).alias("json_kind"))
        .agg(
            count("*").alias("hit_count"),
            count_if(value.cast("string") == "").alias("empty_count"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
        .withColumn("known", col("field_name").isin(KNOWN_FIELDS))
    )
