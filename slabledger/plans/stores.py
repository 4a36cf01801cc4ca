"""Views over the stored data: store sizes, facet counts, pagination and monthly totals."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    floor,
    lit,
    substring_index,
)

from slabledger.functions.aggregates import total
from slabledger.operators.ordering import with_row_number
from slabledger.plans.pages import PAGE_SIZE
from slabledger.schemas import AMOUNT, DATE

# The columns that users filter sales on.
FACETS = [
    "search_query",
    "card_id",
    "date_normal",
    "verified",
    "tier",
    "condition_numeric",
    "platform",
    "grading_company",
    "created_at",
]


def compute_store_size(store_name: str, df: DataFrame, timestamp_col: str) -> DataFrame:
    """Return one row with a store's row count and the range of write times in `timestamp_col`."""
    return df.agg(
        lit(store_name).alias("store"),
        count("*").alias("row_count"),
        F.min(timestamp_col).alias("first_written"),
        F.max(timestamp_col).alias("last_written"),
        count_distinct(col(timestamp_col).cast(DATE)).alias("write_days"),
    )


def get_loaded_sales(sales: DataFrame) -> DataFrame:
    """Return job-loaded sales with `origin` flattened, excluding pre-existing sales, which have none."""
    return sales.filter(col("origin").isNotNull()).select("*", "origin.*")


def compute_facet_counts(sales: DataFrame) -> DataFrame:
    """Count the sales for each value of each facet in a single scan."""
    dated_sales = sales.withColumn("created_at", col("created_at").cast(DATE))
    return (
        dated_sales.select(*[col(facet).cast("string") for facet in FACETS])
        .unpivot([], FACETS, "facet", "facet_value")
        .groupBy("facet", "facet_value")
        .agg(count("*").alias("sale_count"))
    )


def paginate_sales(sales: DataFrame) -> DataFrame:
    """Assign each sale a page number and position within its search, ordered newest first."""
    df = sales.select("item_id", "search_query", "sold_at")
    newest_first = [col("sold_at").desc_nulls_last(), "item_id"]
    offset = col("number") - 1
    return with_row_number(df, ["search_query"], newest_first, "number").select(
        *df.columns,
        floor(offset / PAGE_SIZE).alias("page_no"),
        (offset % PAGE_SIZE).cast("int").alias("hit_pos"),
    )


def sale_month() -> Column:
    """Return the month of `date_normal` as 'YYYY-MM', or 'unknown' if it is null."""
    month = substring_index(col("date_normal").cast("string"), "-", 2)
    return coalesce(month, lit("unknown"))


def compute_monthly_control_totals(sales_by_month: DataFrame) -> DataFrame:
    """Compute control totals per `sale_month` for reconciling two copies of the sales table."""
    return sales_by_month.groupBy("sale_month").agg(
        count("*").alias("row_count"),
        count_if("verified").alias("verified_rows"),
        total("price").cast(AMOUNT).alias("price_total"),
        F.min("item_id").alias("first_item_id"),
        F.max("item_id").alias("last_item_id"),
    )
