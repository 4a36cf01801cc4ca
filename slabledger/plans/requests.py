"""Build the crawler's request lists. The crawler only executes them and lands the responses."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    ceil,
    col,
    concat,
    concat_ws,
    count_distinct,
    explode,
    greatest,
    least,
    lit,
    max_by,
    sequence,
    when,
)

from slabledger.functions.searches import percent_encode
from slabledger.operators.keys import lookup_join
from slabledger.plans.crawls import filter_pages_before_stop, compute_stop_points
from slabledger.plans.pages import CRAWL_KEY, PAGE_SIZE, index_pages, parse_pages
from slabledger.plans.population import get_sold_cards, with_lookup_state
from slabledger.plans.searches import get_active_searches, with_stored_count
from slabledger.session import checkpoint_df, get_shuffle_partitions

_PAGES_PER_CHUNK = 10_000


def build_full_crawl_requests(search_list: DataFrame, pages: DataFrame) -> DataFrame:
    """Build a request for each required search page that has no readable response yet."""
    fetched_pages = checkpoint_df(
        parse_pages(pages)
        .groupBy("query_seq", "page_no")
        .agg(
            count_distinct("fetch_id").alias("attempts"),
            max_by("total", when(col("readable"), col("fetch_id"))).alias("total"),
        )
    )
    totals = fetched_pages.filter(col("page_no") == 0).select("query_seq", "total")
    required = _explode_required_pages(
        get_active_searches(search_list).join(totals, "query_seq", "left")
    )
    return (
        required.join(fetched_pages, ["query_seq", "page_no"], "left")
        .filter(col("total").isNull())
        .select("query_seq", "page_no", "attempts", _build_query_string())
        .fillna(0, ["attempts"])
    )


def daily_requests(
    search_list: DataFrame,
    pages: DataFrame,
    stored_counts: DataFrame,
    lookup_stored_items: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Build the next page request for each daily crawl interrupted before reaching a stored item.

    A daily crawl requests one page at a time, because any page may contain the item that stops it.
    Items stored by the same run or a later one do not stop it. A request is dropped once
    `stored_counts` reaches the search's latest total; a first-page request is superseded by any
    later crawl. `lookup_stored_items` takes a DataFrame of items and returns the `item_id` and
    load `run_date` of those already stored.
    """
    page_index = checkpoint_df(index_pages(pages).drop("raw", "raw_hits"))
    search_window = Window.partitionBy("query_seq")
    response_date = when(col("source_total").isNotNull(), col("run_date"))
    crawls = compute_stop_points(page_index).withColumns(
        {
            "is_newest": col("run_date") == F.max("run_date").over(search_window),
            "newest_total": max_by("source_total", response_date).over(search_window),
        }
    )
    needs_next_page = (
        f"source_total > pages_read * {PAGE_SIZE} AND newest_total > stored_count"
    )
    interrupted = checkpoint_df(
        with_stored_count(
            crawls.join(get_active_searches(search_list), "query_seq"), stored_counts
        )
        .filter(col("stop_reason").isin("missing_page", "failed_page"))
        .filter(f"if(source_total IS NULL, is_newest, {needs_next_page})")
    )
    item_id = explode(array_distinct(array_compact("item_ids"))).alias("item_id")
    seen = checkpoint_df(
        filter_pages_before_stop(page_index, interrupted).select(*CRAWL_KEY, item_id)
    )
    stored = lookup_stored_items(seen).select(
        "item_id", col("run_date").alias("stored_on")
    )
    existing = lookup_join(seen, stored, ["item_id"], "inner").filter(
        "(stored_on < run_date) IS NOT FALSE"
    )
    return (
        lookup_join(
            interrupted, existing.select(*CRAWL_KEY).distinct(), CRAWL_KEY, "left_anti"
        )
        .withColumn("page_no", col("pages_read").cast("int"))
        .select(*CRAWL_KEY, "page_no", "stop_reason", _build_query_string())
    )


def build_lookup_requests(
    sales: DataFrame, population: DataFrame, responses: DataFrame
) -> DataFrame:
    """Return the sold cards whose population lookup failed or was never requested."""
    cards = with_lookup_state(
        get_sold_cards(sales).drop("pairs"), population, responses
    )
    return cards.filter(col("state").isin("failed", "never_requested"))


def _explode_required_pages(searches: DataFrame) -> DataFrame:
    """Return one row per page needed to cover each search's `total`, always including page 0.

    A search can have millions of pages, so the range is chunked and repartitioned across tasks.
    """
    last_page = greatest(ceil(col("total") / PAGE_SIZE).cast("int") - 1, lit(0))
    chunk_starts = sequence(lit(0), last_page, lit(_PAGES_PER_CHUNK))
    chunk_pages = sequence(
        "span_start", least(col("span_start") + _PAGES_PER_CHUNK - 1, last_page)
    )
    return (
        searches.withColumn("span_start", explode(chunk_starts))
        .repartition(
            get_shuffle_partitions(searches.sparkSession), "query_seq", "span_start"
        )
        .select("query_seq", "query_text", explode(chunk_pages).alias("page_no"))
    )


def _build_query_string() -> Column:
    page_no = col("page_no")
    return concat_ws(
        "&",
        concat(lit("query="), percent_encode(col("query_text"))),
        when(page_no > 0, concat(lit("page="), page_no.cast("string"))),
        lit(f"limit={PAGE_SIZE}"),
    ).alias("parameters")
