"""Detect stored sales that the source no longer lists.

Withdrawn sales inflate a search's stored count, so the count check can miss new sales. A missing
sale counts as withdrawn only if its search was crawled completely and the sale was stored before
that crawl started.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    col,
    count_distinct,
    explode,
    explode_outer,
)

from slabledger.operators.keys import lookup_join
from slabledger.plans.pages import parse_pages
from slabledger.plans.searches import get_active_searches
from slabledger.session import checkpoint_df


def find_withdrawn_items(
    search_list: DataFrame, archived_pages: DataFrame, sales: DataFrame
) -> DataFrame:
    """Find sales covered by a complete crawl but absent from every readable page.

    Returns each `item_id` with its lowest `query_seq`. `archived_pages` contains both full and
    daily crawl pages, but only the full crawl establishes coverage.
    """
    pages = checkpoint_df(
        parse_pages(archived_pages, ["item_id"])
        .filter("readable")
        .select("crawl", "query_seq", "fetched_at", "total", "item_ids")
    )
    seen_ids = pages.select(
        explode(array_compact("item_ids")).alias("item_id")
    ).distinct()
    complete_crawls = find_complete_crawls(
        search_list, pages.filter(col("crawl") == "full")
    )
    return (
        lookup_join(
            sales.join(seen_ids, "item_id", "left_anti"),
            complete_crawls,
            ["search_query"],
            "inner",
        )
        .filter(col("created_at") < col("started_at"))
        .groupBy("item_id")
        .agg(F.min("query_seq").alias("query_seq"))
    )


def find_complete_crawls(
    search_list: DataFrame, readable_pages: DataFrame
) -> DataFrame:
    """Find active searches whose distinct item count reaches their highest reported total."""
    return (
        readable_pages.withColumn("item_id", explode_outer("item_ids"))
        .groupBy("query_seq")
        .agg(
            F.max("total").alias("total"),
            count_distinct("item_id").alias("items"),
            F.min("fetched_at").alias("started_at"),
        )
        .filter("total > 0 AND items >= total")
        .join(get_active_searches(search_list), "query_seq")
        .select("query_seq", "search_query", "started_at")
    )
