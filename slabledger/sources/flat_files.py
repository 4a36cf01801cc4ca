"""Read and write CSV exports whose columns are inferred from the data.

In Spark, each CSV row is represented as a JSON object string in a single `record` column.
"""

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    from_json,
    get,
    json_object_keys,
    json_tuple,
    lit,
    map_from_arrays,
    posexplode,
    to_json,
)

from slabledger.schemas import LONG, TEXT, columns
from slabledger.session import create_empty_df, overridden
from slabledger.sources import files

# RFC 4180, preserving line breaks and leading and trailing whitespace in cells.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_EXPORT_CSV_OPTIONS = CSV_OPTIONS | {"lineSep": "\n", "quoteAll": True}

# Sidecar file of column names. Spark's reader would rename any that are empty or differ only in case.
_COLUMN_NAMES_FILE = "_columns.json"


def write_records(records_df: DataFrame, location: str) -> None:
    """Write JSON records as CSV, with one row per record and one column per distinct key.

    Nothing is written if there are no keys. Every file includes the header. If a record has
    duplicate keys, the last non-null value is used.
    """
    keys_df = records_df.select(explode(json_object_keys("record"))).distinct()
    if column_names := sorted(name for (name,) in keys_df.collect()):
        spark = records_df.sparkSession
        # Keep keys such as `Tier` and `tier` as separate columns.
        with overridden(spark, {"spark.sql.caseSensitive": "true"}):
            flattened_df = records_df.select(json_tuple("record", *column_names)).toDF(
                *column_names
            )
            flattened_df.write.options(**_EXPORT_CSV_OPTIONS).csv(location)
        files.create_text(
            spark, f"{location}/{_COLUMN_NAMES_FILE}", json.dumps(column_names)
        )


def read_records(spark: SparkSession, location: str) -> DataFrame:
    """Read a CSV export as JSON records, each containing every column as a string."""
    header, rows_df = _read_header_and_rows(spark, location)
    return rows_df.select(to_json(map_from_arrays(header, "cells")).alias("record"))


def count_filled_cells(spark: SparkSession, location: str | None) -> DataFrame:
    """Count non-empty and total cells per column of a CSV export; no rows if `location` is None."""
    if location is None:
        return create_empty_df(
            spark, columns(column_name=TEXT, filled_rows=LONG, total_rows=LONG)
        )
    header, rows_df = _read_header_and_rows(spark, location)
    filled_count = count_if(col("cell") != "")
    total_count = count("*")
    return (
        rows_df.select(posexplode("cells").alias("place", "cell"))
        .groupBy("place")
        .agg(filled_count.alias("filled_rows"), total_count.alias("total_rows"))
        .select(get(header, "place").alias("column_name"), "filled_rows", "total_rows")
    )


def _read_header_and_rows(
    spark: SparkSession, location: str
) -> tuple[Column, DataFrame]:
    """Return the header as an array column, and a DataFrame with one `cells` array per row."""
    header_json = files.read_text(spark, f"{location}/{_COLUMN_NAMES_FILE}")
    schema = columns(
        **{f"c{index}": TEXT for index, _ in enumerate(json.loads(header_json))}
    )
    reader = spark.read.options(**_EXPORT_CSV_OPTIONS, maxColumns=len(schema) + 1)
    cells_expr = "transform(array(*), cell -> coalesce(cell, '')) AS cells"
    rows_df = reader.schema(schema).csv(location).selectExpr(cells_expr)
    return from_json(lit(header_json), "array<string>"), rows_df
