"""Crawl monitoring streams. Each one incrementally updates a table and returns it.

Each micro-batch is merged into the existing rows for its keys. There is no watermark, because late
data must always be counted; a ledger of processed record ids deduplicates records, however far
apart the duplicates arrive.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, min_by, when, window

from slabledger.functions.aggregates import count_by_value, total, sum_columns
from slabledger.functions.searches import search_key
from slabledger.jobs.loading import filter_unprocessed_records
from slabledger.operators.keys import last_per_key
from slabledger.plans.deliveries import identified_hits
from slabledger.plans.pages import get_latest_totals, parse_pages
from slabledger.plans.searches import get_active_searches, with_stored_count
from slabledger.session import checkpoint_df
from slabledger.sources import feeds, live_sales
from slabledger.sources.tables import (
    FETCH_HEALTH,
    ITEM_SIGHTINGS,
    SEARCH_PROGRESS,
    SIGHTED_HITS,
    WATCHED_FETCHES,
)
from slabledger.sources.warehouse import Run, Table, Warehouse
from slabledger.streaming.runner import run_transactional_stream


def watch_items(
    spark: SparkSession,
    hits: str,
    output: str,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Track each item's delivery count, first and last seen times, first search and last price."""
    warehouse = Warehouse(spark, output)
    stream_df = feeds.FETCHED_HITS.stream(spark, hits, files_per_batch)
    run_transactional_stream(
        stream_df,
        warehouse,
        _upsert_item_sightings,
        [ITEM_SIGHTINGS, SIGHTED_HITS],
        every,
    )
    return warehouse.read(ITEM_SIGHTINGS).drop("first_hit_id", "last_hit_id")


def _upsert_item_sightings(run: Run, hits: DataFrame) -> None:
    deliveries_df = identified_hits(hits, "price").select(
        "hit_id",
        "item_id",
        "fetched_at",
        "price",
        search_key(col("query_text")).alias("search"),
    )
    new_sightings_df = _register_new_records(
        run, deliveries_df, SIGHTED_HITS
    ).selectExpr(
        "item_id",
        "1L AS sightings",
        "fetched_at AS first_seen",
        "fetched_at AS last_seen",
        "search AS first_search",
        "price AS last_price",
        "hit_id AS first_hit_id",
        "hit_id AS last_hit_id",
    )
    item_stats_df = (
        _union_existing_rows(run, new_sightings_df, ITEM_SIGHTINGS)
        .groupBy("item_id")
        .agg(
            F.sum("sightings").alias("sightings"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            min_by("first_search", "first_hit_id").alias("first_search"),
            max_by("last_price", "last_hit_id").alias("last_price"),
            F.min("first_hit_id").alias("first_hit_id"),
            F.max("last_hit_id").alias("last_hit_id"),
        )
    )
    run.upsert(ITEM_SIGHTINGS, item_stats_df)


def watch_fetches(
    spark: SparkSession,
    pages: str,
    output: str,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Track request outcomes and hit counts per 10-minute window of the crawl."""
    warehouse = Warehouse(spark, output)
    stream_df = feeds.SEARCH_PAGES.stream(spark, pages, files_per_batch)
    run_transactional_stream(
        stream_df,
        warehouse,
        _upsert_fetch_health,
        [FETCH_HEALTH, WATCHED_FETCHES],
        every,
    )
    return warehouse.read(FETCH_HEALTH)


def _upsert_fetch_health(run: Run, pages: DataFrame) -> None:
    status = col("http_status")
    result = (
        when(col("readable"), "readable")
        .when(status == 429, "throttled")
        .when(status.isNull(), "no_answer")
        .otherwise("other_failures")
    )
    fetches_df = parse_pages(pages).select(
        "fetch_id", "fetched_at", "hit_count", result.alias("result")
    )
    new_counts_df = checkpoint_df(
        _register_new_records(run, fetches_df, WATCHED_FETCHES)
        .groupBy(window("fetched_at", "10 minutes")["start"].alias("window_start"))
        .agg(
            count("*").alias("responses"),
            *count_by_value(
                "result", ["readable", "throttled", "no_answer", "other_failures"]
            ),
            total("hit_count").alias("hit_count"),
        )
    )
    by_window = _union_existing_rows(run, new_counts_df, FETCH_HEALTH).groupBy(
        "window_start"
    )
    run.upsert(FETCH_HEALTH, by_window.agg(*sum_columns(new_counts_df.columns[1:])))


def watch_backlog(
    spark: SparkSession,
    search_list: str,
    pages: str,
    output: str,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Track each search's latest daily total and stored count; return searches with a backlog."""
    warehouse = Warehouse(spark, output)
    live_sales.ensure_indexed(warehouse)
    order_by = ["run_date", "fetch_id"]

    def upsert_search_progress(run: Run, batch_df: DataFrame) -> None:
        new_totals_df = checkpoint_df(
            get_latest_totals(batch_df, ["query_seq"], order_by)
        )
        latest_df = last_per_key(
            _union_existing_rows(run, new_totals_df, SEARCH_PROGRESS),
            ["query_seq"],
            order_by,
        )
        searches_df = get_active_searches(feeds.SEARCH_LIST.read(spark, search_list))
        search_totals_df = latest_df.join(searches_df, "query_seq")
        progress_df = with_stored_count(
            search_totals_df, live_sales.search_counts(warehouse)
        )
        missing_count = col("source_total") - col("stored_count")
        run.upsert(SEARCH_PROGRESS, progress_df.withColumn("missing", missing_count))

    stream_df = feeds.DAILY_PAGES.stream(spark, pages, files_per_batch)
    run_transactional_stream(
        stream_df, warehouse, upsert_search_progress, [SEARCH_PROGRESS], every
    )
    return warehouse.read(SEARCH_PROGRESS).filter(col("missing") > 0).drop("fetch_id")


def _register_new_records(run: Run, df: DataFrame, ledger: Table) -> DataFrame:
    """Return one row per record id not yet in the ledger, and append those ids to the ledger."""
    new_df = checkpoint_df(
        filter_unprocessed_records(run.warehouse, checkpoint_df(df), ledger)
    )
    run.record(ledger, new_df)
    return new_df


def _union_existing_rows(run: Run, new_df: DataFrame, table: Table) -> DataFrame:
    """Union `new_df` with the table's rows for the same keys, plus any false positives."""
    return new_df.union(run.warehouse.matching(table, new_df).select(*new_df.columns))
