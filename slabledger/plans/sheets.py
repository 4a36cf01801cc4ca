"""Parse uploaded search sheets. The input has one record per sheet row, with the header in row 1."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_position,
    array_size,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    get,
    lit,
    sequence,
    size,
    when,
)

from slabledger.functions.searches import search_key
from slabledger.operators.keys import lookup_join
from slabledger.operators.ordering import with_row_number

# Maps each required sheet header to its output column.
REQUIRED_HEADERS = {"Queries": "query_text", "Tier": "tier"}


def get_sheet_layouts(sheets: DataFrame) -> DataFrame:
    """Return each sheet's `header` cells (null if missing) and the `width` of its longest row."""
    return sheets.groupBy("sheet_id").agg(
        F.max(when(col("row_no") == 1, col("cells"))).alias("header"),
        F.max(array_size("cells")).alias("width"),
    )


def explode_sheet_cells(sheets: DataFrame) -> DataFrame:
    """Return one row per data cell, padding short rows and naming unnamed columns by position."""
    column_no = col("column_no")
    positional_name = concat(lit("Column_"), column_no.cast("string"))
    return (
        _get_data_rows(sheets)
        .filter(col("width") > 0)
        .withColumn("column_no", explode(sequence(lit(1), "width")))
        .select(
            "sheet_id",
            "row_no",
            column_no,
            coalesce(get("header", column_no - 1), positional_name).alias(
                "column_name"
            ),
            _get_cell(column_no).alias("cell_text"),
        )
    )


def extract_sheet_searches(sheets: DataFrame) -> DataFrame:
    """Extract one search per data row, including blanks, from sheets with all required headers."""
    required_cols = [
        _get_cell(array_position("header", header).cast("int")).alias(column)
        for header, column in REQUIRED_HEADERS.items()
    ]
    return (
        _get_data_rows(sheets)
        .filter(size(_get_missing_headers()) == 0)
        .select("sheet_id", "row_no", *required_cols)
        .withColumn("search_query", search_key(col("query_text")))
    )


def search_list(sheet_searches: DataFrame) -> DataFrame:
    """Number the non-blank searches across all sheets (`query_seq`) and per sheet (`list_no`)."""
    non_blank = sheet_searches.filter(col("search_query") != "")
    numbered = with_row_number(non_blank, [], ["sheet_id", "row_no"], "query_seq")
    offsets = numbered.groupBy("sheet_id").agg(F.min("query_seq").alias("first_seq"))
    list_no = col("query_seq") - col("first_seq") + 1
    return (
        lookup_join(numbered, offsets, ["sheet_id"])
        .withColumn("list_no", list_no)
        .drop("first_seq")
    )


def sheet_report(sheets: DataFrame, sheet_searches: DataFrame) -> DataFrame:
    """Report each sheet's acceptance status, missing headers, and non-blank and blank search counts."""
    is_blank = col("search_query") == ""
    counts = sheet_searches.groupBy("sheet_id").agg(
        count_if(~is_blank).alias("searches"),
        count_if(is_blank).alias("blank_searches"),
    )
    return (
        get_sheet_layouts(sheets)
        .select("sheet_id", _get_missing_headers().alias("missing_columns"))
        .withColumn("accepted", size("missing_columns") == 0)
        .join(counts, "sheet_id", "left")
        .fillna(0)
    )


def _get_data_rows(sheets: DataFrame) -> DataFrame:
    return lookup_join(
        sheets.filter(col("row_no") > 1),
        get_sheet_layouts(sheets),
        ["sheet_id"],
        "inner",
    )


def _get_cell(column_no: Column) -> Column:
    return coalesce(get("cells", column_no - 1), lit(""))


def _get_missing_headers() -> Column:
    required = lit(list(REQUIRED_HEADERS))
    return coalesce(array_except(required, "header"), required)
