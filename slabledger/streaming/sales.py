"""Streaming loads into the sales table. Each returns the counters for all loads so far.

Items are deduplicated against the item index rather than through streaming state, which would
store a second copy of every item id. The search list is reloaded for every micro-batch.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from slabledger.functions.aggregates import sum_columns
from slabledger.jobs import crawl_loads, loading
from slabledger.plans.inserts import COUNTER_COLUMNS
from slabledger.plans.pages import (
    normalize_daily_crawl_pages,
    normalize_full_crawl_pages,
)
from slabledger.sources import feeds, live_sales, tables
from slabledger.sources.warehouse import Warehouse
from slabledger.streaming.runner import run_stream


def stream_pages(
    spark: SparkSession,
    search_list: str,
    pages: str,
    output: str,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Insert new items from search pages as they arrive, in any order."""
    warehouse = Warehouse(spark, output)

    def load_batch(batch_df: DataFrame, run_id: str) -> None:
        searches_df = feeds.SEARCH_LIST.read(spark, search_list)
        warehouse.run_once(
            run_id,
            loading.load_pages,
            normalize_full_crawl_pages(batch_df),
            searches_df,
        )

    stream_df = feeds.SEARCH_PAGES.stream(spark, pages, files_per_batch)
    run_stream(stream_df, "pages", warehouse, load_batch, loading.APPEND_TABLES, every)
    return get_cumulative_counters(warehouse, "pages")


def stream_hits(
    spark: SparkSession,
    hits: str,
    output: str,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Insert new items from fetched hits as they arrive, in any order."""
    warehouse = Warehouse(spark, output)

    def load_batch(batch_df: DataFrame, run_id: str) -> None:
        warehouse.run_once(run_id, loading.load_hits, batch_df)

    stream_df = feeds.FETCHED_HITS.stream(spark, hits, files_per_batch)
    run_stream(stream_df, "hits", warehouse, load_batch, loading.APPEND_TABLES, every)
    return get_cumulative_counters(warehouse, "hits")


def stream_daily_runs(
    spark: SparkSession,
    search_list: str,
    pages: str,
    output: str,
    stop_at_own_items: bool = False,
    every: str | None = None,
) -> DataFrame:
    """Run the daily update incrementally, reading only runs that landed since the last checkpoint.

    The stop rules need a complete run, so each micro-batch takes all new files, without a limit.
    """
    warehouse = Warehouse(spark, output)

    def load_batch(batch_df: DataFrame, _: str) -> None:
        searches_df = feeds.SEARCH_LIST.read(spark, search_list)
        crawl_loads.load_daily_runs(
            warehouse,
            normalize_daily_crawl_pages(batch_df),
            searches_df,
            stop_at_own_items,
        )

    stream_df = feeds.DAILY_PAGES.stream(spark, pages)
    run_stream(stream_df, "daily", warehouse, load_batch, loading.APPEND_TABLES, every)
    return warehouse.read(tables.CRAWL_COUNTERS).filter(
        "run_date IS NOT NULL AND batch_no IS NULL"
    )


def get_cumulative_counters(warehouse: Warehouse, stream_name: str) -> DataFrame:
    """Return one row with the stream's summed batch counters and the sales table's row count."""
    sales_count = live_sales.table_rows(warehouse).scalar()
    return (
        warehouse.read(tables.INSERT_COUNTERS)
        .filter(col("run_id").startswith(f"{stream_name}-"))
        .agg(*sum_columns(COUNTER_COLUMNS))
        .withColumn("table_rows", sales_count)
    )
