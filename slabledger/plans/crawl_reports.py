"""Crawl reports: stop points, items missed by the early stop, sort order and daily totals."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    col,
    count,
    count_if,
    element_at,
    explode,
    get,
    lag,
    lit,
    posexplode,
    size,
    struct,
    transform,
    when,
)

from slabledger.functions.aggregates import total, sum_if, sum_columns
from slabledger.functions.dates import as_day
from slabledger.operators.keys import lookup_join
from slabledger.operators.ordering import with_previous_row
from slabledger.plans.crawls import (
    get_readable_crawls,
    get_first_readable_responses,
    ceil_div,
    is_before_stop,
    filter_pages_before_stop,
    compute_stop_points,
)
from slabledger.plans.pages import (
    CRAWL_KEY,
    PAGE_SIZE,
    explode_hits,
    index_pages,
    get_latest_totals,
    parse_pages,
)
from slabledger.session import checkpoint_df

# Response columns required by the stop rules.
_PAGE_METADATA_COLUMNS = [
    *CRAWL_KEY,
    "page_no",
    "fetch_id",
    "readable",
    "total",
    "hit_count",
]


def build_stop_report(pages_df: DataFrame) -> DataFrame:
    """Report each crawl's pages and hits read, stop reason and number of readable pages ignored."""
    index_df = checkpoint_df(parse_pages(pages_df).select(*_PAGE_METADATA_COLUMNS))
    stops_df = compute_stop_points(index_df)
    counts_df = (
        lookup_join(get_first_readable_responses(index_df), stops_df, CRAWL_KEY)
        .groupBy(*CRAWL_KEY)
        .agg(
            sum_if(is_before_stop(), "hit_count").alias("hits_read"),
            count_if(~is_before_stop()).alias("pages_ignored"),
        )
    )
    return (
        lookup_join(stops_df, counts_df, CRAWL_KEY)
        .select(*CRAWL_KEY, "pages_read", "hits_read", "stop_reason", "pages_ignored")
        .fillna(0)
    )


def build_early_stop_report(
    search_list_df: DataFrame, pages_df: DataFrame, sales_df: DataFrame
) -> DataFrame:
    """Count each crawl's hits before the first item stored by any search, and by the same search."""
    index_df = checkpoint_df(
        index_pages(pages_df).select(*_PAGE_METADATA_COLUMNS, "item_ids")
    )
    pages_df = checkpoint_df(
        filter_pages_before_stop(
            index_df, get_readable_crawls(search_list_df, index_df)
        )
    )
    hits_df = pages_df.select("*", posexplode("item_ids").alias("hit_pos", "item_id"))
    owners_df = sales_df.select("item_id", col("search_query").alias("owner"))
    position = struct("page_no", "hit_pos", "item_id")
    stops_df = (
        lookup_join(
            hits_df.filter(col("item_id").isNotNull()), owners_df, ["item_id"], "inner"
        )
        .groupBy(*CRAWL_KEY)
        .agg(
            F.min(position).alias("any"),
            F.min(when(col("owner") == col("search_query"), position)).alias("same"),
        )
    )

    def count_hits_before(stop: Column) -> Column:
        return total(
            when(col("page_no") == stop["page_no"], stop["hit_pos"])
            .when(col("page_no") > stop["page_no"], 0)
            .otherwise(col("hit_count"))
        )

    return (
        lookup_join(pages_df, stops_df, CRAWL_KEY)
        .groupBy(*CRAWL_KEY)
        .agg(
            total("hit_count").alias("hits_read"),
            F.min("any.item_id").alias("stop_item_id"),
            count_hits_before(col("any")).alias("taken_any"),
            count_hits_before(col("same")).alias("taken_same"),
        )
    )


def find_missed_items(pages_df: DataFrame, sales_df: DataFrame) -> DataFrame:
    """Return unstored items that appear after a stored item in every crawl that contains them."""
    columns = ["item_id", "price"]
    responses_df = parse_pages(pages_df, columns).select(
        *_PAGE_METADATA_COLUMNS, "hits", "item_ids"
    )
    hits_df = explode_hits(get_first_readable_responses(responses_df), columns).select(
        *CRAWL_KEY, struct("page_no", "hit_pos").alias("place"), *columns
    )
    stored_df = sales_df.select("item_id", lit(True).alias("is_stored"))
    hits_df = checkpoint_df(
        lookup_join(hits_df.filter(col("item_id").isNotNull()), stored_df, ["item_id"])
    )
    stops_df = (
        hits_df.filter("is_stored")
        .groupBy(*CRAWL_KEY)
        .agg(F.min("place").alias("stop"))
    )
    return (
        lookup_join(hits_df.filter(col("is_stored").isNull()), stops_df, CRAWL_KEY)
        .groupBy("item_id")
        .agg(
            F.min(struct(*CRAWL_KEY, "place", "price")).alias("first"),
            count("*").alias("sightings"),
            count_if(col("place") > col("stop")).alias("hidden"),
        )
        .filter(col("hidden") == col("sightings"))
        .select(
            "item_id", "first.run_date", "first.query_seq", "sightings", "first.price"
        )
    )


def build_sort_order_report(pages_df: DataFrame) -> DataFrame:
    """Count each crawl's total, duplicate, undated and out-of-order hits.

    A hit is out of order if it is newer than the previous dated hit. Dates are compared within each
    page's array, and then between consecutive pages that have dates.
    """
    responses_df = parse_pages(pages_df, ["item_id", "date_normal"]).select(
        *_PAGE_METADATA_COLUMNS,
        "item_ids",
        array_compact(transform("hits", lambda hit: as_day(hit["date"]))).alias("days"),
    )
    non_empty_pages_df = checkpoint_df(
        get_first_readable_responses(responses_df).filter(col("hit_count") > 0)
    )
    days = col("days")
    within_page_df = non_empty_pages_df.select(
        *CRAWL_KEY,
        "hit_count",
        (col("hit_count") - size(days)).alias("undated"),
        size(F.filter(days, lambda day, i: day > get(days, i - 1))).alias(
            "order_breaks"
        ),
    )
    page_bounds_df = non_empty_pages_df.filter(size(days) > 0).select(
        *CRAWL_KEY,
        "page_no",
        days[0].alias("first_day"),
        element_at(days, -1).alias("last_day"),
    )
    cross_page_df = with_previous_row(
        page_bounds_df, CRAWL_KEY, ["page_no"], ["last_day"]
    ).select(
        *CRAWL_KEY,
        (col("first_day") > col("previous.last_day")).cast("int").alias("order_breaks"),
    )
    duplicates_df = (
        non_empty_pages_df.select(
            *CRAWL_KEY, explode(array_compact("item_ids")).alias("item_id")
        )
        .groupBy(*CRAWL_KEY, "item_id")
        .agg((count("*") - 1).alias("repeats"))
    )
    return (
        within_page_df.unionByName(cross_page_df, allowMissingColumns=True)
        .unionByName(duplicates_df, allowMissingColumns=True)
        .groupBy(*CRAWL_KEY)
        .agg(*sum_columns(["hit_count", "repeats", "undated", "order_breaks"]))
    )


def compute_daily_totals(daily_pages_df: DataFrame) -> DataFrame:
    """Return each search's total and page count per run, and its growth since the previous run."""
    search_window = Window.partitionBy("query_seq").orderBy("run_date")
    return get_latest_totals(daily_pages_df, CRAWL_KEY, ["fetch_id"]).select(
        "query_seq",
        "run_date",
        "source_total",
        ceil_div("source_total", PAGE_SIZE).alias("page_count"),
        (col("source_total") - lag("source_total").over(search_window)).alias("growth"),
    )
