"""Queries that load and report on the sales table."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from slabledger.jobs import maintenance
from slabledger.jobs import sales as jobs
from slabledger.plans import crawls, inserts, stores
from slabledger.plans.pages import normalize_full_crawl_pages, index_pages
from slabledger.plans.searches import get_stored_counts, with_stored_count
from slabledger.session import checkpoint_df, stage_as_parquet
from slabledger.sources import live_sales
from slabledger.sources.dataset import STORE_NAMES, Dataset
from slabledger.sources.feeds import (
    DAILY_PAGES,
    FETCHED_HITS,
    SEARCH_LIST,
    SEARCH_PAGES,
)
from slabledger.sources.tables import CRAWL_COUNTERS, DOCUMENTS, POPULATION, SALES
from slabledger.sources.warehouse import Warehouse


def sales_full_load(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sales inserted by a full load, with their source search, page and position."""
    dataset = Dataset(spark, folder)
    warehouse = dataset.trial_warehouse(SALES)
    jobs.full_load(
        spark,
        dataset.location(SEARCH_LIST),
        dataset.location(SEARCH_PAGES),
        warehouse.root,
    )
    return stores.get_loaded_sales(warehouse.read(SALES)).select(
        "item_id",
        "query_seq",
        "page_no",
        "hit_pos",
        "search_query",
        "tier",
        "search_url",
        "verified",
        "title",
        "price",
        "date_normal",
    )


def full_load_search_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute per-search counters for a full load without building or writing typed sale rows."""
    dataset = Dataset(spark, folder)
    sales = dataset.read(SALES)
    searches = dataset.read(SEARCH_LIST)
    page_index = checkpoint_df(
        index_pages(normalize_full_crawl_pages(dataset.read(SEARCH_PAGES)))
    )
    readable_crawls = crawls.get_readable_crawls(searches, page_index)
    readable_crawls = stage_as_parquet(
        crawls.subtract_stored_counts(readable_crawls, get_stored_counts(sales))
    )
    candidates = crawls.get_crawl_candidates(page_index, readable_crawls)
    accepted = inserts.get_accepted_candidates(candidates, sales)
    return crawls.compute_search_counters(
        searches, readable_crawls, candidates, accepted
    )


def full_load_run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return full-load counters per batch of 50 searches, plus a total row with null `batch_no`."""
    batch_counters = crawls.compute_batch_counters(
        full_load_search_stats(spark, folder), crawls.FULL_LOAD_BATCH_SIZE
    )
    with_data = col("updated").alias("with_data")
    return crawls.with_run_total(batch_counters).select(
        "batch_no", "searches", "up_to_date", with_data, *inserts.COUNTER_COLUMNS
    )


def sales_daily_update(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sales inserted by the daily runs, with their source run, search and position."""
    return stores.get_loaded_sales(_run_daily_update(spark, folder).read(SALES)).select(
        "item_id",
        "run_date",
        "query_seq",
        "page_no",
        "hit_pos",
        "search_query",
        "tier",
        "price",
    )


def daily_run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return search outcomes, insert counters and the resulting table row count per daily run."""
    run_totals = (
        _run_daily_update(spark, folder)
        .read(CRAWL_COUNTERS)
        .filter(col("batch_no").isNull())
    )
    outcome_cols = ["not_fetched", "up_to_date", "updated", "unchanged"]
    return run_totals.select(
        "run_date", *outcome_cols, *inserts.COUNTER_COLUMNS, "table_rows"
    )


def sales_insert_ignore(spark: SparkSession, folder: str) -> DataFrame:
    """Insert new fetched hits and return the sales table; `hit_id` is null for existing rows."""
    dataset = Dataset(spark, folder)
    warehouse = dataset.trial_warehouse(SALES)
    jobs.insert_hits(spark, dataset.location(FETCHED_HITS), warehouse.root)
    hit_id = col("origin.record_id").alias("hit_id")
    return warehouse.read(SALES).select(
        "item_id",
        hit_id,
        "search_query",
        "tier",
        "card_id",
        "verified",
        "price",
        "date_normal",
    )


def sales_live_lookups(spark: SparkSession, folder: str) -> DataFrame:
    """Return incoming, existing, inserted and stored item counts per load day and search."""
    dataset = Dataset(spark, folder)
    warehouse_root = dataset.trial_warehouse(SALES).root
    maintenance.index_sales(spark, warehouse_root)
    return jobs.insert_hits_by_day(
        spark, dataset.location(FETCHED_HITS), warehouse_root
    )


def withdrawn_sales_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Archive sales that are no longer listed and return them with their search's remaining count."""
    dataset = Dataset(spark, folder)
    warehouse = dataset.trial_warehouse(SALES)
    input_paths = map(dataset.location, (SEARCH_LIST, SEARCH_PAGES, DAILY_PAGES))
    withdrawn = jobs.sweep_withdrawn(spark, *input_paths, warehouse.root)
    remaining_count = col("stored_count").alias("stored_left")
    return with_stored_count(withdrawn, live_sales.search_counts(warehouse)).select(
        "item_id", "query_seq", "search_query", "price", "date_normal", remaining_count
    )


def sales_upsert_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert price and card ID corrections and return the sales table with each row's outcome."""
    dataset = Dataset(spark, folder)
    warehouse = dataset.trial_warehouse(SALES)
    jobs.apply_corrections(spark, dataset.location(FETCHED_HITS), warehouse.root)
    outcome = (
        when(col("updated_at").isNotNull(), "updated")
        .when(col("origin").isNotNull(), "inserted")
        .otherwise("unchanged")
    )
    sales = warehouse.read(SALES)
    return sales.select(
        "item_id", "price", "card_id", "verified", outcome.alias("outcome")
    )


def sales_rebuild_from_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the sales table from all landed pages, keeping each item's first occurrence."""
    dataset = Dataset(spark, folder)
    warehouse = dataset.trial_warehouse()
    input_paths = map(dataset.location, (SEARCH_LIST, SEARCH_PAGES, DAILY_PAGES))
    jobs.rebuild_sales(spark, *input_paths, warehouse.root)
    return stores.get_loaded_sales(warehouse.read(SALES)).select(
        "item_id",
        col("source").alias("crawl"),
        col("record_id").alias("fetch_id"),
        "hit_pos",
        "search_query",
        "tier",
        "price",
        "date_normal",
    )


def sales_table_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly control totals read back from a month-partitioned copy of the sales table."""
    return maintenance.lay_out_sales(
        spark, Dataset(spark, folder).trial_warehouse(SALES).root
    )


def sales_facet_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count stored sales per value of each facet column that users filter on."""
    return stores.compute_facet_counts(Dataset(spark, folder).read(SALES))


def stored_sales_paging(spark: SparkSession, folder: str) -> DataFrame:
    """Paginate each search's stored sales like the source does: newest first, 50 per page."""
    return stores.paginate_sales(Dataset(spark, folder).read(SALES))


def store_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return row counts and freshness for the sales table, document store and population table."""
    dataset = Dataset(spark, folder)
    table_ts_cols = [
        (SALES, "created_at"),
        (DOCUMENTS, "stored_at"),
        (POPULATION, "created_at"),
    ]
    size_dfs = [
        stores.compute_store_size(STORE_NAMES[table.name], dataset.read(table), ts_col)
        for table, ts_col in table_ts_cols
    ]
    return reduce(DataFrame.unionByName, size_dfs)


def _run_daily_update(spark: SparkSession, folder: str) -> Warehouse:
    dataset = Dataset(spark, folder)
    warehouse = dataset.trial_warehouse(SALES)
    jobs.daily_update(
        spark,
        dataset.location(SEARCH_LIST),
        dataset.location(DAILY_PAGES),
        warehouse.root,
    )
    return warehouse
