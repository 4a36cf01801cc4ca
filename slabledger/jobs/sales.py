"""Jobs that load and correct the sales table. Each job returns its run counters.

The jobs are idempotent: rerunning one on the same input leaves the sales unchanged. Reusing a
`run_id`, as a scheduler retry would, skips the work entirely.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit, localtimestamp, to_date

from slabledger.jobs import crawl_loads, loading
from slabledger.operators.keys import estimate_filter_size, prefilter_by_keys
from slabledger.plans import deliveries, inserts, withdrawals
from slabledger.plans.hits import with_search_columns
from slabledger.plans.pages import (
    get_all_candidates,
    normalize_daily_crawl_pages,
    normalize_full_crawl_pages,
    sales_on_pages,
)
from slabledger.plans.searches import get_active_searches
from slabledger.session import checkpoint_df, stage_as_parquet
from slabledger.sources import feeds, live_sales, tables
from slabledger.sources.warehouse import Run, Warehouse, new_run_id


def full_load(
    spark: SparkSession,
    search_list: str,
    pages: str,
    output: str,
    run_id: str | None = None,
) -> DataFrame:
    """Load new items from a full crawl for each search with fewer sales than its reported total."""
    warehouse = Warehouse(spark, output)
    run_id = warehouse.run_once(
        run_id or new_run_id("full-load"),
        crawl_loads.load_full_crawl,
        normalize_full_crawl_pages(feeds.SEARCH_PAGES.read(spark, pages)),
        feeds.SEARCH_LIST.read(spark, search_list),
    )
    return warehouse.written_by(tables.CRAWL_COUNTERS, run_id)


def daily_update(
    spark: SparkSession,
    search_list: str,
    pages: str,
    output: str,
    stop_at_own_items: bool = False,
) -> DataFrame:
    """Incrementally load daily crawls, taking each search's newest sales up to an existing item.

    Only unprocessed files are read. A late-arriving page, which lands after its run has finished,
    is loaded in full. Returns the counters of all daily runs.
    """
    warehouse = Warehouse(spark, output)
    processed_files_df = warehouse.read(tables.DAILY_FILES)
    new_files_df = feeds.list_landed_files(spark, pages).join(
        processed_files_df, processed_files_df.columns, "left_anti"
    )
    if paths := [path for (path,) in new_files_df.select("path").collect()]:
        pages_df = normalize_daily_crawl_pages(
            feeds.DAILY_PAGES.read_files(spark, pages, paths)
        )
        searches_df = feeds.SEARCH_LIST.read(spark, search_list)
        crawl_loads.load_daily_runs(
            warehouse, pages_df, searches_df, stop_at_own_items, new_files_df
        )
        warehouse.merge_small_writes(loading.APPEND_TABLES)
    return warehouse.read(tables.CRAWL_COUNTERS).filter(col("run_date").isNotNull())


def insert_hits(
    spark: SparkSession, hits: str, output: str, run_id: str | None = None
) -> DataFrame:
    """Insert new items from the fetched hits, skipping items that already exist."""
    warehouse = Warehouse(spark, output)
    run_id = warehouse.run_once(
        run_id or new_run_id("insert-hits"),
        loading.load_hits,
        feeds.FETCHED_HITS.read(spark, hits),
    )
    warehouse.merge_small_writes(loading.APPEND_TABLES)
    return warehouse.written_by(tables.INSERT_COUNTERS, run_id)


def insert_hits_by_day(spark: SparkSession, hits: str, output: str) -> DataFrame:
    """Insert hits in one load per `fetched_at` date, oldest first, and return per-search metrics.

    For each load and search, the result reports the candidate, existing and inserted items, and
    the search's count before and after. All metrics come from the item index and search counts.
    The hits are read once and staged partitioned by day, so each load scans only its own partition.
    """
    warehouse = Warehouse(spark, output)
    job_id = new_run_id("hits-by-day")
    hits_df = with_search_columns(feeds.FETCHED_HITS.read(spark, hits))
    hits_df = hits_df.withColumn("load_day", to_date("fetched_at"))
    passthrough_cols = [
        "load_day",
        "search_query",
        "hit_id",
        "query_text",
        "tier",
        "search_url",
        "hit",
    ]
    staged_df = stage_as_parquet(
        deliveries.offers_in_hits(hits_df, *passthrough_cols), partition_by="load_day"
    )
    row_counts = dict(staged_df.groupBy("load_day").count().collect())
    run_ids = []
    for day in sorted(row_counts, key=lambda day: (day is not None, day)):
        day_df = staged_df.filter(col("load_day").eqNullSafe(day))
        run_ids.append(
            warehouse.run_once(
                f"{job_id}-{day}", _load_day, day, day_df, row_counts[day]
            )
        )
        warehouse.merge_small_writes(loading.APPEND_TABLES)
    return warehouse.written_by(tables.LOAD_LOOKUPS, *run_ids).drop("run_id")


def _load_day(run: Run, day: date | None, rows: DataFrame, size: int) -> None:
    """Load one day's partition of `size` rows, each with a hit and its insert candidate."""
    candidates_df = rows.select("item_id", "origin", "raw", "search_query")
    hits_df = rows.drop(*candidates_df.columns)
    existing_df = checkpoint_df(
        live_sales.stored_items(run.warehouse, candidates_df, size)
    )
    accepted_df = checkpoint_df(
        inserts.get_accepted_candidates(candidates_df, existing_df)
    )
    counts_df = live_sales.search_counts(run.warehouse)
    lookups_df = deliveries.load_lookups(
        candidates_df, existing_df, accepted_df, counts_df
    )
    run.record(tables.LOAD_LOOKUPS, lookups_df.withColumn("load_day", lit(day)))
    new_sales_df = deliveries.sales_in_hits(
        hits_df, accepted_df, estimate_filter_size(accepted_df, at_most=size)
    )
    loading.write_new_sales(run, candidates_df, new_sales_df)


def rebuild_sales(
    spark: SparkSession,
    search_list: str,
    pages: str,
    daily_pages: str,
    output: str,
    run_id: str | None = None,
) -> DataFrame:
    """Rebuild the sales table from all landed pages, without applying skip or stop rules."""
    archive = _read_crawl_archive(spark, pages, daily_pages)
    searches = get_active_searches(feeds.SEARCH_LIST.read(spark, search_list))
    warehouse = Warehouse(spark, output)
    run_id = warehouse.run_once(
        run_id or new_run_id("rebuild"), _rebuild_sales, archive, searches
    )
    return warehouse.written_by(tables.INSERT_COUNTERS, run_id)


def _rebuild_sales(run: Run, archive: DataFrame, searches: DataFrame) -> None:
    candidates_df = checkpoint_df(
        get_all_candidates(loading.index_and_quarantine(run, archive), searches)
    )
    run.record(tables.HIT_QUARANTINE, inserts.get_rejected_candidates(candidates_df))
    sales_df = sales_on_pages(
        archive, checkpoint_df(inserts.deduplicate_candidates(candidates_df))
    )
    written_df = live_sales.replace(run, loading.with_created_timestamps(sales_df))
    loading.reconcile_counts(run, candidates_df, written_df, known=written_df.limit(0))


def sweep_withdrawn(
    spark: SparkSession,
    search_list: str,
    pages: str,
    daily_pages: str,
    output: str,
    run_id: str | None = None,
) -> DataFrame:
    """Archive and return the sales that fully crawled searches no longer list.

    Both tables are updated in one atomic commit, so each sale is always in exactly one of them.
    """
    archive = _read_crawl_archive(spark, pages, daily_pages)
    searches = feeds.SEARCH_LIST.read(spark, search_list)
    warehouse = Warehouse(spark, output)
    run_id = warehouse.run_once(
        run_id or new_run_id("sweep"), _remove_withdrawn_sales, archive, searches
    )
    return warehouse.written_by(tables.WITHDRAWN_SALES, run_id)


def _remove_withdrawn_sales(
    run: Run, archive: DataFrame, search_list: DataFrame
) -> None:
    sales_df = run.warehouse.read(tables.SALES)
    withdrawn_items_df = stage_as_parquet(
        withdrawals.find_withdrawn_items(search_list, archive, sales_df)
    )
    if not withdrawn_items_df.isEmpty():
        withdrawn_sales_df = prefilter_by_keys(
            sales_df, withdrawn_items_df, "item_id"
        ).join(withdrawn_items_df, "item_id")
        run.record(
            tables.WITHDRAWN_SALES,
            withdrawn_sales_df.withColumn("withdrawn_at", localtimestamp()),
        )
        live_sales.replace(
            run, sales_df.join(withdrawn_items_df, "item_id", "left_anti")
        )


def _read_crawl_archive(spark: SparkSession, pages: str, daily_pages: str) -> DataFrame:
    daily_df = normalize_daily_crawl_pages(feeds.DAILY_PAGES.read(spark, daily_pages))
    return normalize_full_crawl_pages(
        feeds.SEARCH_PAGES.read(spark, pages)
    ).unionByName(daily_df)


def apply_corrections(
    spark: SparkSession, hits: str, output: str, run_id: str | None = None
) -> DataFrame:
    """Upsert hits: insert new items and update existing ones with the latest price and card id."""
    warehouse = Warehouse(spark, output)
    run_id = warehouse.run_once(
        run_id or new_run_id("corrections"),
        _upsert_sales,
        feeds.FETCHED_HITS.read(spark, hits),
    )
    return warehouse.written_by(tables.SALES, run_id).agg(
        count_if(col("updated_at").isNull()).alias("inserted"),
        count("updated_at").alias("updated"),
    )


def _upsert_sales(run: Run, hits: DataFrame) -> None:
    """Write only new and changed rows, leaving the rest of the table untouched."""
    corrections_df = checkpoint_df(deliveries.corrections(hits))
    existing_df = prefilter_by_keys(
        run.warehouse.read(tables.SALES), corrections_df, "item_id"
    )
    updates_df = (
        deliveries.corrected(existing_df, corrections_df)
        .filter("changed")
        .withColumn("updated_at", localtimestamp())
    )
    new_sales_df = deliveries.sales_in_hits(
        hits, loading.select_new_offers(run.warehouse, corrections_df)
    )
    inserts_df = deliveries.corrected(
        new_sales_df.fillna("", ["card_id"]), corrections_df
    )
    live_sales.upsert(
        run,
        updates_df.unionByName(
            loading.with_created_timestamps(inserts_df.drop("batch_id"))
        ),
    )
