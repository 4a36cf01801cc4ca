"""Parse a JSON column once per row, regardless of how often later steps reference it."""

import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    concat,
    inline_outer,
    lit,
    struct,
    try_parse_json,
    try_variant_get,
    when,
)

# Random, so that no input can forge the sentinel and close the wrapper array early.
_END_SENTINEL = uuid.uuid4().hex
_ALLOW_DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated only once per row.

    Catalyst inlines a regular column's expression into every filter that it pushes down. It does
    not inline generator output, so this uses a generator that yields exactly one row.
    """
    record = struct(*[column.alias(name) for name, column in columns.items()])
    return rows.select("*", inline_outer(array(record)))


def json_object_schema(fields: Iterable[str] = (), **nested_types: str) -> str:
    """Build the DDL schema of a JSON object with VARIANT `fields` and explicit `nested_types`."""
    field_types = dict.fromkeys(fields, "variant") | nested_types
    return (
        "struct<"
        + ",".join(f"`{name}`:{data_type}" for name, data_type in field_types.items())
        + ">"
    )


def with_json_object(
    rows: DataFrame, output_column: str, json_text: Column, kind: str
) -> DataFrame:
    """Parse `json_text` as the struct or map type `kind`; null unless it is exactly one JSON object.

    A field of the wrong type becomes null without affecting the other fields. Spark's parser
    ignores anything after the first value, so the text is wrapped in an array with a trailing
    sentinel. The sentinel is the second element only if the text has no trailing content.

    Duplicate keys keep their last value instead of failing the parse. Spark only offers this as a
    session config, so this function enables it as a side effect.
    """
    rows.sparkSession.conf.set(_ALLOW_DUPLICATE_KEYS_CONF, "true")
    wrapped = try_parse_json(concat(lit("["), json_text, lit(f',"{_END_SENTINEL}"]')))
    is_single_value = try_variant_get("_framed", "$[1]", "string") == _END_SENTINEL
    parsed = when(is_single_value, try_variant_get("_framed", "$[0]", kind))
    return with_columns_evaluated_once(
        rows.withColumn("_framed", wrapped), **{output_column: parsed}
    ).drop("_framed")
