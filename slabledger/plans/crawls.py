"""Crawl pagination rules: read pages until a stop condition or, in daily runs, a known item.

The rules look sequential, but each one finds the first position where a condition holds. That is a
min aggregate, so even a skewed search with a third of all pages is processed in parallel.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    lit,
    min_by,
    struct,
    when,
)

from slabledger.functions.aggregates import sum_columns
from slabledger.operators.keys import first_per_key, lookup_join
from slabledger.plans.hits import with_search_columns
from slabledger.plans.inserts import (
    COUNTER_COLUMNS,
    build_counter_aggregates,
    build_counter_inputs,
)
from slabledger.plans.pages import CRAWL_KEY, PAGE_SIZE, pages_to_candidates
from slabledger.plans.searches import get_active_searches, with_stored_count

# Number of searches per batch in the run summaries.
FULL_LOAD_BATCH_SIZE = 50
DAILY_BATCH_SIZE = 20


def get_first_readable_responses(responses_df: DataFrame) -> DataFrame:
    """Return the readable response with the lowest fetch ID for each page of each crawl."""
    return first_per_key(
        responses_df.filter("readable"), [*CRAWL_KEY, "page_no"], ["fetch_id"]
    )


def compute_stop_points(index_df: DataFrame) -> DataFrame:
    """Compute each crawl's `pages_read`, `stop_reason` and first-page `source_total` (nullable).

    Reading stops before a page with no readable response, and after a page that is not full or
    reaches the total. Whether it stops at page n therefore depends only on pages n and n - 1, so
    each response is exploded to its own page and the next, and the earliest stop is selected.
    """
    page_no = col("page_no").cast("long")
    candidate_page = col("pages_read")
    last_page_reason = (
        when(col("hit_count") == 0, "empty_page")
        .when(col("hit_count") < PAGE_SIZE, "short_page")
        .when(col("total") <= PAGE_SIZE * page_no, "total_reached")
    )

    def get_first_readable_value(value: Column, page: Column) -> Column:
        return min_by(value, when(col("readable") & (page_no == page), col("fetch_id")))

    stop_reason = coalesce(
        get_first_readable_value(last_page_reason, candidate_page - 1),
        when(count_if(page_no == candidate_page) == 0, "missing_page"),
        when(
            count_if((page_no == candidate_page) & col("readable")) == 0, "failed_page"
        ),
    )
    stop_page = when(col("reason").isNotNull(), candidate_page)
    return (
        index_df.withColumn("pages_read", explode(array(lit(0), page_no, page_no + 1)))
        .filter(candidate_page >= 0)
        .withColumn("readable", col("readable") & (page_no >= 0))
        .groupBy(*CRAWL_KEY, "pages_read")
        .agg(
            stop_reason.alias("reason"),
            get_first_readable_value(col("total"), lit(0)).alias("total"),
        )
        .groupBy(*CRAWL_KEY)
        .agg(
            F.min(stop_page).alias("pages_read"),
            min_by("reason", stop_page).alias("stop_reason"),
            F.max("total").alias("source_total"),
        )
    )


def filter_pages_before_stop(index_df: DataFrame, crawls_df: DataFrame) -> DataFrame:
    """Return the responses before each crawl's stop point, joined to that crawl's columns."""
    return lookup_join(
        get_first_readable_responses(index_df), crawls_df, CRAWL_KEY, "inner"
    ).filter(is_before_stop())


def get_readable_crawls(search_list_df: DataFrame, index_df: DataFrame) -> DataFrame:
    """Return the crawls of active searches that have a readable first page, with their stop points.

    `missing` is initialized to the source total; `subtract_stored_counts` deducts stored sales.
    """
    stops_df = compute_stop_points(index_df).filter("source_total IS NOT NULL")
    return stops_df.join(get_active_searches(search_list_df), "query_seq").selectExpr(
        *CRAWL_KEY, "search_query", "tier", "pages_read", "source_total AS missing"
    )


def subtract_stored_counts(
    crawls_df: DataFrame, stored_counts_df: DataFrame
) -> DataFrame:
    """Apply the count check: subtract the search key's stored count from each crawl's `missing`."""
    missing = expr("missing - stored_count")
    return (
        with_stored_count(crawls_df, stored_counts_df)
        .withColumn("missing", missing)
        .drop("stored_count")
    )


def subtract_prior_inserts(crawls_df: DataFrame, accepted_df: DataFrame) -> DataFrame:
    """Subtract rows accepted on earlier days for the same search key from each crawl's `missing`."""
    daily_inserts_df = accepted_df.groupBy("search_query", "origin.run_date").count()
    # Crawl rows have a null count, so they sort before the same day's inserts.
    cumulative_window = Window.partitionBy("search_query").orderBy("run_date", "count")
    prior_inserts = coalesce(F.sum("count").over(cumulative_window), lit(0))
    return (
        crawls_df.unionByName(daily_inserts_df, allowMissingColumns=True)
        .withColumn("missing", col("missing") - prior_inserts)
        .filter(col("count").isNull())
        .drop("count")
    )


def get_crawl_candidates(index_df: DataFrame, crawls_df: DataFrame) -> DataFrame:
    """Return the hits before the stop point as insert candidates, for crawls with missing sales."""
    return pages_to_candidates(
        filter_pages_before_stop(index_df, crawls_df.filter("missing > 0"))
    )


def apply_early_stop(
    candidates_df: DataFrame,
    known_df: DataFrame,
    same_search_only: bool = False,
    skipped_df: DataFrame | None = None,
) -> DataFrame:
    """Keep each crawl's candidates that precede its first item found in `known_df`.

    With `same_search_only`, an item stored under another search key does not stop the crawl.
    Crawls in `skipped_df` stop before their first candidate.
    """
    positioned_df = _with_crawl_key(candidates_df).withColumn(
        "place", struct("origin.page_no", "origin.hit_pos")
    )
    join_keys = ["item_id", "search_query"] if same_search_only else ["item_id"]
    with_id_df = positioned_df.filter(col("item_id").isNotNull())
    stops_df = lookup_join(
        with_id_df, known_df.select(*join_keys), join_keys, "left_semi"
    ).select(*CRAWL_KEY, "place")
    if skipped_df is not None:
        stops_df = stops_df.union(
            skipped_df.selectExpr(*CRAWL_KEY, "struct(0 AS page_no, 0 AS hit_pos)")
        )
    first_stops_df = stops_df.groupBy(*CRAWL_KEY).agg(F.min("place").alias("stop"))
    before_stop_df = lookup_join(positioned_df, first_stops_df, CRAWL_KEY).filter(
        "stop IS NULL OR place < stop"
    )
    return before_stop_df.select(*candidates_df.columns)


def compute_search_counters(
    search_list_df: DataFrame,
    crawls_df: DataFrame,
    candidates_df: DataFrame,
    accepted_df: DataFrame,
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Compute each listed search's `outcome` and insert counters, for one run or per `group_by`.

    The outcome is 'blank', 'failed' (no readable first page), 'up_to_date' (the stored count for
    its key is at least the source total) or 'loaded'.
    """
    outcome = expr("""CASE WHEN max(blank) THEN 'blank'
                WHEN max(missing) IS NULL THEN 'failed'
                WHEN max(missing) <= 0 THEN 'up_to_date'
                ELSE 'loaded' END AS outcome""")
    keys = [*group_by, "query_seq"]
    searches_df = with_search_columns(search_list_df).selectExpr(
        *keys, "search_query = '' AS blank"
    )
    return (
        build_counter_inputs(
            candidates_df, accepted_df, [f"origin.{key}" for key in keys]
        )
        .unionByName(searches_df, allowMissingColumns=True)
        .unionByName(crawls_df.select(*keys, "missing"), allowMissingColumns=True)
        .groupBy(*keys)
        .agg(outcome, *build_counter_aggregates())
    )


def compute_batch_counters(
    search_counters_df: DataFrame, batch_size: int, group_by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate the output of `compute_search_counters` by `group_by` and batch of searches."""
    return (
        search_counters_df.filter("outcome != 'blank'")
        .groupBy(*group_by, ceil_div("query_seq", batch_size).alias("batch_no"))
        .agg(
            expr("count(*) AS searches"),
            expr("count_if(outcome = 'failed') AS not_fetched"),
            expr("count_if(outcome = 'up_to_date') AS up_to_date"),
            expr("count_if(fetched > 0) AS updated"),
            expr("count_if(outcome = 'loaded' AND fetched = 0) AS unchanged"),
            *sum_columns(COUNTER_COLUMNS),
        )
    )


def with_run_total(batches_df: DataFrame) -> DataFrame:
    """Append a total row with a null `batch_no` to one run's `compute_batch_counters` output."""
    return batches_df.unionByName(
        batches_df.agg(*sum_columns(batches_df.columns[1:])), allowMissingColumns=True
    )


def is_before_stop() -> Column:
    """Check whether a page precedes its crawl's stop point, which must already be joined in."""
    return col("page_no").between(0, col("pages_read") - 1)


def ceil_div(column_name: str, divisor: int) -> Column:
    """Divide a bigint column and round up. Uses decimals, as doubles lose precision on large IDs."""
    return ceil(col(column_name).cast("decimal(19,0)") / divisor).cast("long")


def _with_crawl_key(candidates_df: DataFrame) -> DataFrame:
    return candidates_df.selectExpr("*", *[f"origin.{name}" for name in CRAWL_KEY])
