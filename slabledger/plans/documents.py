"""Transformations for the document store, which holds raw hits, and its flat-file exports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_overlap,
    coalesce,
    col,
    concat,
    concat_ws,
    from_json,
    json_object_keys,
    lit,
    localtimestamp,
    map_entries,
    map_from_arrays,
    map_zip_with,
    parse_json,
    regexp_replace,
    substr,
    to_json,
    transform,
    when,
)

from slabledger.functions.dates import as_day
from slabledger.functions.json_values import (
    as_json,
    as_text,
    as_text_or_empty,
    is_string,
    is_truthy,
    escape_numbers,
    unescape_numbers,
)
from slabledger.functions.searches import search_key
from slabledger.operators.keys import lookup_join_non_null, prefilter_by_keys
from slabledger.operators.ordering import with_row_number
from slabledger.operators.parsing import json_object_schema, with_json_object
from slabledger.plans.hits import (
    HIT_COLUMNS,
    get_hit_payload,
    get_parsed_and_raw_field,
    build_origin,
    typed,
    with_parsed_fields,
)
from slabledger.session import checkpoint_df

# Fields added to a hit when it is stored as a document, mapped to their source delivery columns.
SEARCH_METADATA_FIELDS = {
    "search_url": "search_url",
    "search_query": "query_text",
    "Tier": "tier",
}


def extract_search_urls(documents_df: DataFrame) -> DataFrame:
    """Return each document's `search_url`."""
    parsed_df = with_json_object(
        documents_df, "fields", col("doc"), json_object_schema(["search_url"])
    )
    return parsed_df.select(
        as_text(*get_parsed_and_raw_field("search_url", "doc")).alias("search_url")
    )


def with_document_key(df: DataFrame, json_column: str) -> DataFrame:
    """Add the store's unique `key` and its `key_text`, extracted from `json_column`.

    Any `itemId` that is present is a valid key, even null or ''. 12 and "12" are different keys.
    """
    item_id = get_parsed_and_raw_field("itemId", json_column)
    parsed_df = with_json_object(
        df, "fields", col(json_column), json_object_schema(["itemId"])
    )
    return parsed_df.withColumns(
        {"key": as_json(*item_id), "key_text": as_text(*item_id)}
    )


def classify_load_outcomes(hits_df: DataFrame, documents_df: DataFrame) -> DataFrame:
    """Classify the load outcome of each distinct hit as 'inserted', 'duplicate' or 'error'."""
    keyed_hits_df = with_document_key(
        hits_df.withColumn("hit", get_hit_payload()), "hit"
    )
    keyed_hits_df = checkpoint_df(
        keyed_hits_df.select("hit_id", "key", "key_text").distinct()
    )
    stored_keys_df = with_document_key(documents_df, "doc").select("key").distinct()
    new_keys_df = (
        keyed_hits_df.groupBy("key")
        .agg(F.min("hit_id").alias("first_hit"))
        .join(stored_keys_df, "key", "left_anti")
    )
    outcome = (
        when(col("key").isNull(), "error")
        .when(col("hit_id") == col("first_hit"), "inserted")
        .otherwise("duplicate")
    )
    joined_df = lookup_join_non_null(
        keyed_hits_df, new_keys_df, "key", spread_by="hit_id"
    )
    return joined_df.select("hit_id", "key_text", outcome.alias("outcome"))


def build_new_documents(
    hits_df: DataFrame, inserted_df: DataFrame, documents_df: DataFrame
) -> DataFrame:
    """Convert the hits in `inserted_df` to documents, with IDs continuing from the highest stored ID."""
    max_id = documents_df.agg(coalesce(F.max("document_id"), lit(0))).scalar()
    row_numbers_df = with_row_number(
        inserted_df.select("hit_id"), [], ["hit_id"], "number"
    )
    prefiltered_df = prefilter_by_keys(hits_df, inserted_df, "hit_id").dropDuplicates(
        ["hit_id"]
    )
    return prefiltered_df.join(row_numbers_df.hint("merge"), "hit_id").select(
        (max_id + col("number")).alias("document_id"),
        localtimestamp().alias("stored_at"),
        _hit_to_document(col("hit")).alias("doc"),
    )


def documents_to_records(documents_df: DataFrame) -> DataFrame:
    """Convert the documents that are valid JSON objects to flat-file records."""
    return _parse_json_objects(documents_df, "doc").select(col("doc").alias("record"))


def hits_to_records(hits_df: DataFrame) -> DataFrame:
    """Convert distinct hits that are valid JSON objects to flat-file records with search metadata."""
    valid_df = _parse_json_objects(hits_df.dropDuplicates(["hit_id"]), "hit").fillna(
        "", list(SEARCH_METADATA_FIELDS.values())
    )
    return valid_df.select(_append_search_metadata(col("hit")).alias("record"))


def documents_to_candidates(documents_df: DataFrame) -> DataFrame:
    """Convert every document to an insert candidate for the sales table."""
    raw = when(col("item_id").isNull(), col("doc")).alias("raw")
    return (
        with_parsed_fields(documents_df, col("doc"), ["item_id"])
        .withColumn("item_id", typed("item_id", "doc"))
        .select("item_id", _build_document_origin(), raw)
    )


def documents_to_sales(documents_df: DataFrame, accepted_df: DataFrame) -> DataFrame:
    """Build typed sales rows for the accepted candidates, trusting each document's stored metadata."""
    accepted_ids_df = accepted_df.select(col("origin.record_id").alias("document_id"))
    accepted_docs_df = prefilter_by_keys(
        documents_df, accepted_ids_df, "document_id"
    ).join(accepted_ids_df, "document_id", "left_semi")
    fields = col("fields")
    columns = {column: typed(column, "doc") for column in HIT_COLUMNS} | {
        "origin": _build_document_origin(),
        "search_query": search_key(
            as_text(*get_parsed_and_raw_field("search_query", "doc"))
        ),
        "search_url": as_text_or_empty(*get_parsed_and_raw_field("search_url", "doc")),
        "tier": as_text_or_empty(*get_parsed_and_raw_field("Tier", "doc")),
        "verified": is_truthy(fields["Verified"]),
        "date_normal": as_day(fields["date_normal"]),
    }
    parsed_df = with_parsed_fields(
        accepted_docs_df,
        col("doc"),
        HIT_COLUMNS,
        [*SEARCH_METADATA_FIELDS, "Verified", "date_normal"],
    )
    return parsed_df.select(*[value.alias(name) for name, value in columns.items()])


def _hit_to_document(hit: Column) -> Column:
    """Return the text of a hit, which must be a JSON object, with `SEARCH_METADATA_FIELDS` set.

    All other fields are preserved verbatim, unless the hit already has a field with a metadata
    field's name. In that case the hit is reserialized without the conflicting field.
    """
    # Use VARIANT to detect strings, including escaped numbers. Other values keep their raw text.
    escaped_json = escape_numbers(hit)
    fields = map_zip_with(
        from_json(escaped_json, "map<string,string>"),
        parse_json(escaped_json).cast("map<string,variant>"),
        lambda _, text, value: coalesce(when(~is_string(value), text), to_json(value)),
    )
    serialized_fields = transform(
        F.filter(
            map_entries(fields), lambda field: ~field.key.isin(*SEARCH_METADATA_FIELDS)
        ),
        lambda field: concat_ws(":", to_json(field.key.cast("variant")), field.value),
    )
    reserialized_json = unescape_numbers(
        concat(lit("{"), array_join(serialized_fields, ","), lit("}"))
    )
    has_conflict = arrays_overlap(
        json_object_keys(hit), lit(list(SEARCH_METADATA_FIELDS))
    )
    return _append_search_metadata(when(has_conflict, reserialized_json).otherwise(hit))


def _append_search_metadata(json_object: Column) -> Column:
    """Insert the row's search metadata before the closing brace of the JSON object."""
    metadata_json = to_json(
        map_from_arrays(
            lit(list(SEARCH_METADATA_FIELDS)), array(*SEARCH_METADATA_FIELDS.values())
        )
    )
    json_prefix = regexp_replace(json_object, r"\}\s*\z", ",")
    return concat(
        regexp_replace(json_prefix, r"^\s*\{\s*,\z", "{"), substr(metadata_json, lit(2))
    )


def _parse_json_objects(df: DataFrame, json_column: str) -> DataFrame:
    return with_json_object(
        df, "fields", col(json_column), json_object_schema()
    ).filter("fields IS NOT NULL")


def _build_document_origin() -> Column:
    return build_origin(lit("documents"), "document_id")
