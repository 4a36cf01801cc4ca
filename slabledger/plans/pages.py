"""Parse and validate landed search responses.

Response bodies are large, and most steps need only a page's total and item ids. `index_pages`
keeps just those, so joins and aggregations shuffle a small fraction of the data.
`sales_on_pages` then rereads the bodies for the hits that will be stored.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat_ws,
    exists,
    format_string,
    from_json,
    get,
    isnull,
    lit,
    posexplode,
    struct,
    substring_index,
    transform,
    when,
    xxhash64,
    zip_with,
)

from slabledger.functions.json_values import (
    as_identifier,
    as_integer,
    is_filled,
    is_string,
    escape_numbers,
    unescape_numbers,
    get_raw_json,
)
from slabledger.operators.keys import last_per_key, lookup_join, prefilter_by_keys
from slabledger.operators.parsing import json_object_schema, with_json_object
from slabledger.plans.hits import (
    HIT_COLUMNS,
    build_hit_schema,
    build_origin,
    typed,
    with_parsed_fields,
)
from slabledger.schemas import DATE

PAGE_SIZE = 50

# Composite key for one crawl of one search. `run_date` is null for the full crawl.
CRAWL_KEY = ["run_date", "query_seq"]


def normalize_full_crawl_pages(search_pages: DataFrame) -> DataFrame:
    """Convert full crawl pages to the schema shared by both crawl types."""
    return search_pages.withColumns(
        {"run_date": lit(None).cast(DATE), "crawl": lit("full")}
    )


def normalize_daily_crawl_pages(daily_pages: DataFrame) -> DataFrame:
    """Convert daily crawl pages to the schema shared by both crawl types."""
    return daily_pages.withColumn("crawl", lit("daily"))


def get_successful_body(record_id: str) -> Column:
    """Return the response body, or null unless the record is intact and has HTTP status 200."""
    return when(col(record_id).isNotNull() & (col("http_status") == 200), col("body"))


def classify_response_error(record_id: str, parsed_body: Column) -> Column:
    """Return the reason a response has no parsed body, as a `when` chain callers can extend."""
    return (
        when(col(record_id).isNull(), "damaged_line")
        .when(col("http_status").isNull(), "no_answer")
        .when(col("http_status") != 200, "http_error")
        .when(parsed_body.isNull(), "bad_body")
    )


def parse_pages(pages: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """Add `readable`, `total`, `hit_count`, `fault`, and `hits` with the fields for `columns`.

    Also adds an `item_ids` array if `columns` includes `item_id`.
    """
    schema = json_object_schema(
        ["totalHits"], hits=f"array<{build_hit_schema(columns)}>"
    )
    page = col("page")
    total_hits = as_integer(page["totalHits"])
    error_reason = (
        classify_response_error("fetch_id", page)
        .when(page["hits"].isNull(), "no_hits")
        .when(total_hits.isNull(), "no_total")
    )
    return with_json_object(
        pages, "page", get_successful_body("fetch_id"), schema
    ).withColumns(
        {
            "readable": page.isNotNull(),
            "total": coalesce(total_hits, lit(0)).cast("long"),
            "hit_count": coalesce(array_size(page["hits"]), lit(0)),
            "fault": error_reason,
            "hits": page["hits"],
            **(
                {"item_ids": transform(page["hits"], _extract_item_id)}
                if "item_id" in columns
                else {}
            ),
        }
    )


def _extract_item_id(hit: Column, place: Column) -> Column:
    path = format_string("$.hits[%d].itemId", place)
    return as_identifier(hit["itemId"], get_raw_json(col("body"), path))


def explode_hits(parsed_pages: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Explode `hits` into one row per hit, with `hit_pos` and the given non-text columns."""
    hits = parsed_pages.select("*", posexplode("hits").alias("hit_pos", "fields")).drop(
        "hits"
    )
    item_id = get("item_ids", "hit_pos").alias("item_id")
    return hits.select(
        "*", *(item_id if name == "item_id" else typed(name) for name in columns)
    )


def page_key() -> Column:
    """Build a page's deduplication key: `fetch_id`, or a body hash for a corrupt record."""
    return coalesce("fetch_id", xxhash64("body"))


def index_pages(pages: DataFrame) -> DataFrame:
    """Build an index of responses with `parse_pages` metadata and `item_ids`, but no bodies.

    Raw text is kept only for quarantine: `raw` is the body of an invalid response, and `raw_hits`
    holds the JSON of each hit without an item id, at that hit's position.
    """
    hit_texts = from_json("body", "hits array<string>")["hits"]
    raw_hits = when(
        exists("item_ids", isnull),
        zip_with(
            "item_ids", hit_texts, lambda item_id, text: when(item_id.isNull(), text)
        ),
    )
    return parse_pages(pages, ["item_id"]).select(
        "crawl",
        "fetch_id",
        *CRAWL_KEY,
        "page_no",
        "http_status",
        "readable",
        "total",
        "hit_count",
        "fault",
        "item_ids",
        when(col("fault").isNotNull(), col("body")).alias("raw"),
        raw_hits.alias("raw_hits"),
        page_key().alias("page_key"),
    )


def get_invalid_pages(page_index: DataFrame) -> DataFrame:
    """Return one quarantine row for each invalid response in the page index."""
    return (
        page_index.filter(col("fault").isNotNull())
        .withColumnRenamed("fault", "reason")
        .select(
            "crawl", "fetch_id", "query_seq", "page_no", "http_status", "reason", "raw"
        )
        .distinct()
    )


def pages_to_candidates(responses: DataFrame) -> DataFrame:
    """Return one insert candidate per hit of indexed `responses` with `search_query` and `tier`."""
    return responses.select(
        "*", posexplode("item_ids").alias("hit_pos", "item_id")
    ).select(
        "item_id",
        build_origin(col("crawl"), "fetch_id", *CRAWL_KEY, "page_no", "hit_pos"),
        "search_query",
        "tier",
        get("raw_hits", "hit_pos").alias("raw"),
    )


def get_all_candidates(page_index: DataFrame, searches: DataFrame) -> DataFrame:
    """Return candidates from all readable responses to `searches`, without skip or stop rules."""
    responses = page_index.filter("readable").dropDuplicates(["crawl", "fetch_id"])
    return pages_to_candidates(lookup_join(responses, searches, ["query_seq"], "inner"))


def sales_on_pages(
    pages: DataFrame, candidates: DataFrame, size: int | None = None
) -> DataFrame:
    """Join accepted `candidates` back to their pages and add all typed sales columns.

    Before the shuffle, pages are prefiltered to those containing a candidate, and their hits are
    prefiltered to the candidates. Triggers a count of `candidates` unless a `size` for
    `prefilter_by_keys` is given.
    """
    size = candidates.count() if size is None else size
    hit_key = concat_ws("/", "response", "hit_pos").alias("place")
    origin_exprs = ["origin.source || origin.record_id AS response", "origin.hit_pos"]
    keyed_candidates = (
        candidates.selectExpr("*", *origin_exprs)
        .select("*", hit_key)
        .drop("item_id", "hit_pos")
    )
    bodies = pages.selectExpr(
        "crawl || fetch_id AS response", "url AS search_url", "body"
    )
    hit_texts = from_json(escape_numbers(col("body")), "hits array<string>")["hits"]
    hits = (
        prefilter_by_keys(bodies, keyed_candidates, "response", size=size)
        .select("response", "search_url", posexplode(hit_texts).alias("hit_pos", "hit"))
        .select(hit_key, "search_url", "hit")
    )
    prefiltered_df = prefilter_by_keys(
        hits, keyed_candidates, "place", size=size
    ).dropDuplicates(["place"])
    # Force a sort-merge join: JSON compresses so well that it can look small enough to broadcast.
    joined_df = prefiltered_df.join(keyed_candidates.hint("merge"), "place")
    joined_df = joined_df.withColumn("hit", unescape_numbers(col("hit")))
    parsed_df = with_parsed_fields(joined_df, col("hit"), HIT_COLUMNS)
    return parsed_df.select(
        *candidates.drop("item_id").columns, "search_url", *map(typed, HIT_COLUMNS)
    )


def get_latest_totals(
    pages: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the `source_total` of each key's latest readable first page, by `order_cols`."""
    first_pages = parse_pages(pages.filter(col("page_no") == 0)).filter("readable")
    totals = first_pages.select(*keys, *order_cols, col("total").alias("source_total"))
    return last_per_key(totals, keys, order_cols)


def flatten_pages(pages: DataFrame, search_list: DataFrame) -> DataFrame:
    """Flatten readable responses into one row per hit, with its search and position.

    Deduplication and the search join run before the explode, while each page is one narrow row.
    """

    def project_hit(hit: Column, item_id: Column) -> Column:
        date_text = when(
            is_string(hit["date"]), substring_index(hit["date"].cast("string"), "T", 1)
        )
        verified = is_filled(hit["cardId"]).alias("verified")
        return struct(item_id.alias("item_id"), verified, date_text.alias("date_text"))

    responses = (
        parse_pages(pages, ["item_id", "verified", "date_normal"])
        .withColumn("hits", zip_with("hits", "item_ids", project_hit))
        .select("fetch_id", "query_seq", "page_no", "url", "hits")
        .dropDuplicates(["fetch_id"])
    )
    result_no = col("page_no").cast("long") * PAGE_SIZE + col("hit_pos")
    return (
        lookup_join(responses, search_list.fillna(""), ["query_seq"])
        .select("*", posexplode("hits").alias("hit_pos", "hit"))
        .select(
            *("fetch_id", "hit_pos", "query_seq", result_no.alias("result_no")),
            *("query_text", "tier", col("url").alias("search_url"), "hit.*"),
        )
    )
