"""Search list analysis: stored counts, result coverage and redundant searches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, struct, when

from slabledger.functions.aggregates import total, sum_if, sum_columns
from slabledger.functions.searches import search_in_url
from slabledger.operators.keys import counts_per_key, lookup_join
from slabledger.operators.parsing import with_columns_evaluated_once
from slabledger.operators.sets import compute_intersection_sizes, find_minimal_set_cover
from slabledger.plans.hits import with_search_columns
from slabledger.plans.pages import explode_hits, get_latest_totals, parse_pages
from slabledger.session import stage_as_parquet


def get_active_searches(search_list: DataFrame) -> DataFrame:
    """Return the non-blank searches with their `search_query` key and a non-null `tier`."""
    return with_search_columns(search_list).filter(col("search_query") != "")


def get_stored_counts(sales: DataFrame) -> DataFrame:
    """Map each sale to a partial `stored_count` of 1, to be summed per `search_query`."""
    return sales.selectExpr("search_query", "1L AS stored_count")


def with_stored_count(searches: DataFrame, stored_counts: DataFrame) -> DataFrame:
    """Add `stored_count`, the sum of `stored_counts` for each search key, defaulting to 0."""
    counts_by_search = stored_counts.groupBy("search_query").agg(
        *sum_columns(["stored_count"])
    )
    return lookup_join(searches, counts_by_search, ["search_query"]).fillna(
        0, ["stored_count"]
    )


def find_key_collisions(search_list: DataFrame) -> DataFrame:
    """Find search keys shared by multiple rows of the search list."""
    return (
        get_active_searches(search_list)
        .groupBy("search_query")
        .agg(
            count("*").alias("list_rows"),
            count_distinct("query_text").alias("spellings"),
            count_distinct("tier").alias("tiers"),
            F.min("query_seq").alias("first_seq"),
        )
        .filter(col("list_rows") > 1)
    )


def integrity_report(
    search_list: DataFrame, pages: DataFrame, stored_counts: DataFrame
) -> DataFrame:
    """Reconcile each search's stored count with the latest total reported by the source."""
    shortfall = col("source_total") - col("stored_count")
    state = (
        when(shortfall > 0, "behind")
        .when(shortfall <= 0, "complete")
        .otherwise("unknown")
    )
    return (
        with_stored_count(get_active_searches(search_list), stored_counts)
        .join(
            get_latest_totals(pages, ["query_seq"], ["fetch_id"]), "query_seq", "left"
        )
        .select(
            "query_seq",
            "search_query",
            "stored_count",
            "source_total",
            when(shortfall < 0, 0).otherwise(shortfall).alias("missing"),
            state.alias("state"),
        )
    )


def extract_searches_from_urls(**url_dfs: DataFrame) -> DataFrame:
    """Extract each distinct `query_text` from `search_url`, with a row count column named after each input.

    URLs are aggregated before decoding, since all hits on a page share the same URL.
    """
    url_counts = counts_per_key(["search_url"], **url_dfs)
    return (
        with_columns_evaluated_once(
            url_counts, query_text=search_in_url(col("search_url"))
        )
        .groupBy("query_text")
        .agg(*sum_columns(url_dfs))
        .filter(col("query_text").isNotNull())
    )


def pending_searches(search_list: DataFrame, urls: DataFrame) -> DataFrame:
    """Return the active searches whose exact text does not appear in any `search_url`."""
    processed = extract_searches_from_urls(rows=urls).select("query_text")
    pending = lookup_join(
        get_active_searches(search_list), processed, ["query_text"], "left_anti"
    )
    return pending.select("query_seq", "query_text", "tier")


def get_found_items(search_list: DataFrame, pages: DataFrame) -> DataFrame:
    """Return the distinct (`query_seq`, `item_id`) pairs on the active searches' readable pages."""
    found_items = (
        explode_hits(parse_pages(pages, ["item_id"]), ["item_id"])
        .select("query_seq", "item_id")
        .filter(col("item_id").isNotNull())
        .distinct()
    )
    active_searches = get_active_searches(search_list).select("query_seq")
    return lookup_join(found_items, active_searches, ["query_seq"], "left_semi")


def compute_ownership_gap(
    search_list: DataFrame, pages: DataFrame, sales: DataFrame
) -> DataFrame:
    """Count each search's results by where they are stored, and its stored sales absent from its results."""
    searches = with_stored_count(
        get_active_searches(search_list), get_stored_counts(sales)
    )
    owners = sales.select("item_id", struct("search_query").alias("owner"))
    counts_by_owner = (
        lookup_join(get_found_items(search_list, pages), owners, ["item_id"])
        .groupBy("query_seq", "owner")
        .agg(count("*").alias("items"))
    )
    is_same_search = col("owner.search_query") == col("search_query")
    counts = (
        lookup_join(counts_by_owner, get_active_searches(search_list), ["query_seq"])
        .groupBy("query_seq")
        .agg(
            total("items").alias("found"),
            sum_if(is_same_search, "items").alias("stored_here"),
            sum_if(col("owner").isNull(), "items").alias("not_stored"),
        )
    )
    stored_here = col("stored_here")
    return (
        searches.join(counts, "query_seq", "left")
        .fillna(0)
        .select(
            "query_seq",
            "found",
            stored_here,
            (col("found") - stored_here - col("not_stored")).alias("stored_elsewhere"),
            "not_stored",
            (col("stored_count") - stored_here).alias("stored_unseen"),
        )
    )


def find_overlapping_searches(search_list: DataFrame, pages: DataFrame) -> DataFrame:
    """Find all pairs of searches that share an item, with their Jaccard similarity."""
    found_items = stage_as_parquet(
        get_found_items(search_list, pages).toDF("set_id", "member")
    )
    set_sizes = found_items.groupBy("set_id").count()
    pairs = compute_intersection_sizes(found_items)
    for side in "ab":
        pairs = lookup_join(
            pairs, set_sizes.toDF(f"set_{side}", f"items_{side}"), [f"set_{side}"]
        )
    union_size = col("items_a") + col("items_b") - col("shared")
    return pairs.select(
        col("set_a").alias("query_seq_a"),
        col("set_b").alias("query_seq_b"),
        "items_a",
        "items_b",
        "shared",
        (col("shared") / union_size).alias("jaccard"),
    )


def compute_minimal_search_cover(search_list: DataFrame, pages: DataFrame) -> DataFrame:
    """Flag searches to `keep` so that every item is covered and no kept search is redundant."""
    found_items = stage_as_parquet(get_found_items(search_list, pages))
    exclusive_items = (
        found_items.groupBy("item_id")
        .agg(F.min("query_seq").alias("query_seq"), count("*").alias("finders"))
        .filter(col("finders") == 1)
    )
    cover = find_minimal_set_cover(found_items.toDF("set_id", "member")).toDF(
        "query_seq"
    )
    active = get_active_searches(search_list)
    counts = counts_per_key(
        ["query_seq"],
        listed=active,
        found=found_items,
        sole_items=exclusive_items,
        keep=cover,
    )
    return counts.drop("listed").withColumn("keep", col("keep") > 0)
