"""Read and write the sales table along with its item ID index and per-search counts.

Loads need to check whether an item is already stored and how many sales a search has. Both lookups
use narrow summary tables that are committed together with every change to the sales table. The
index is sorted by item ID hash, so looking up a few IDs reads only a few pages. The counts are
stored as deltas and summed on read.

A table that has only been adopted (registered from existing files) has neither summary table, so
lookups fall back to scanning it until a load builds them.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from slabledger.functions.aggregates import total
from slabledger.operators.keys import prefilter_by_keys
from slabledger.plans.searches import get_stored_counts
from slabledger.session import get_shuffle_partitions
from slabledger.sources.tables import ITEM_INDEX, SALES, SEARCH_COUNTS
from slabledger.sources.warehouse import APPEND, REPLACE, Run, Warehouse, new_run_id

TABLES = (SALES, *SALES.summaries)


def is_indexed(warehouse: Warehouse) -> bool:
    """Return whether the sales table has its item index and search counts."""
    return ITEM_INDEX.name in warehouse.manifest().tables


def ensure_indexed(warehouse: Warehouse) -> None:
    """Build the item index and search counts if missing, without rewriting the sales files."""
    if not is_indexed(warehouse):
        with warehouse.run(new_run_id("take-over")) as run:
            _index(run, warehouse.read(SALES), REPLACE)


def stored_items(
    warehouse: Warehouse, batch: DataFrame, size: int | None = None
) -> DataFrame:
    """Return the index entries matching the batch's `item_id`s, possibly with false positives.

    The batch is counted first unless its row count is passed as `size`.
    """
    if is_indexed(warehouse):
        return warehouse.matching(ITEM_INDEX, batch, size)
    return prefilter_by_keys(
        build_index_entries(warehouse.read(SALES)), batch, "item_id", size=size
    )


def search_counts(warehouse: Warehouse) -> DataFrame:
    """Return partial counts; sum `stored_count` by `search_query` to get each search's total."""
    if is_indexed(warehouse):
        return warehouse.read(SEARCH_COUNTS)
    return get_stored_counts(warehouse.read(SALES))


def table_rows(warehouse: Warehouse) -> DataFrame:
    """Return the number of stored sales as a single-row, single-column DataFrame."""
    return search_counts(warehouse).agg(total("stored_count"))


def build_index_entries(sales_df: DataFrame) -> DataFrame:
    """Select each sale's `item_id`, `search_query` and, if loaded by a daily run, `run_date`."""
    return sales_df.select("item_id", "search_query", "origin.run_date")


def append(
    run: Run, new_sales_df: DataFrame, accepted_df: DataFrame | None = None
) -> DataFrame:
    """Append sales whose items are not yet stored, and return the written rows.

    Pass `accepted_df`, the accepted candidate rows (one per sale, with its `search_query`), to
    avoid rereading the sales to count them.
    """
    written_df = run.append(SALES, _sort_by_sale_date(new_sales_df))
    _index_new_sales(run, written_df, accepted_df)
    return written_df


def append_accepted(run: Run, new_sales_df: DataFrame, accepted_df: DataFrame) -> None:
    """Like `append`, but index and count from `accepted_df` so all writes can run concurrently."""
    run.record(SALES, _sort_by_sale_date(new_sales_df))
    _index_new_sales(run, accepted_df)


def upsert(run: Run, sales_df: DataFrame) -> DataFrame:
    """Insert new sales and update those with `updated_at` set, which keep their `search_query`."""
    written_df = run.upsert(SALES, _sort_by_sale_date(sales_df))
    _index_new_sales(run, written_df.filter(col("updated_at").isNull()))
    return written_df


def replace(run: Run, sales_df: DataFrame) -> DataFrame:
    """Overwrite the sales table with `sales_df` and return the written rows."""
    written_df = run.replace(SALES, _sort_by_sale_date(sales_df))
    _index(run, written_df, REPLACE)
    return written_df


def _sort_by_sale_date(sales_df: DataFrame) -> DataFrame:
    return sales_df.sortWithinPartitions(*SALES.order_by)


def _index_new_sales(
    run: Run, inserted_df: DataFrame, accepted_df: DataFrame | None = None
) -> None:
    if is_indexed(run.warehouse):
        _index(run, inserted_df, APPEND, accepted_df)
    else:
        existing_df = run.warehouse.read(SALES).select(
            "item_id", "search_query", "origin"
        )
        _index(
            run, existing_df.union(inserted_df.select(*existing_df.columns)), REPLACE
        )


def _index(
    run: Run, sales_df: DataFrame, mode: str, accepted_df: DataFrame | None = None
) -> None:
    count_source_df = sales_df if accepted_df is None else accepted_df
    counts_df = count_source_df.groupBy("search_query").agg(
        count("*").alias("stored_count")
    )
    index_df = build_index_entries(sales_df)
    if mode == REPLACE:
        # As in an append, write one index file per task that scans the sales.
        num_partitions = min(
            index_df.rdd.getNumPartitions(), get_shuffle_partitions(run.warehouse.spark)
        )
        index_df = ITEM_INDEX.clustered(index_df, num_partitions)
    run.record(ITEM_INDEX, index_df, mode)
    run.record(SEARCH_COUNTS, counts_df, mode)
