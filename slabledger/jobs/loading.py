"""Steps that write hits to the sales table, shared by batch and streaming jobs.

All writes go through an open run, so sales, quarantined records and counters are committed
atomically. An interrupted run commits nothing and is safe to retry.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, localtimestamp

from slabledger.operators.keys import estimate_filter_size
from slabledger.plans import inserts
from slabledger.plans.deliveries import offers_in_hits, sales_in_hits
from slabledger.plans.pages import (
    get_all_candidates,
    get_invalid_pages,
    index_pages,
    sales_on_pages,
)
from slabledger.plans.searches import get_active_searches
from slabledger.schemas import TIMESTAMP
from slabledger.session import checkpoint_df, checkpoint_and_count
from slabledger.sources import live_sales, tables
from slabledger.sources.warehouse import Run, Table, Warehouse

# Tables that incremental loads append to.
APPEND_TABLES = (
    *live_sales.TABLES,
    *(
        tables.DAILY_FILES,
        tables.DAILY_FETCHES,
        tables.PAGE_QUARANTINE,
        tables.HIT_QUARANTINE,
    ),
    *(tables.CRAWL_COUNTERS, tables.INSERT_COUNTERS, tables.LOAD_LOOKUPS),
)


class ReconciliationError(RuntimeError):
    """Raised when rows were lost or duplicated while writing a table; the run is not committed."""


def load_hits(run: Run, hits: DataFrame) -> None:
    """Insert delivered hits into the sales table, ignoring duplicates."""
    candidates, num_candidates = checkpoint_and_count(offers_in_hits(hits))
    accepted = select_new_offers(run.warehouse, candidates, num_candidates)
    inserted = write_new_sales(
        run,
        candidates,
        sales_in_hits(
            hits, accepted, estimate_filter_size(accepted, at_most=num_candidates)
        ),
    )
    record_counters(run, inserts.insert_counters(candidates, inserted))


def load_pages(run: Run, pages: DataFrame, search_list: DataFrame) -> None:
    """Insert the hits from all readable pages of active searches, ignoring duplicates."""
    page_index = index_and_quarantine(run, pages)
    candidates, num_candidates = checkpoint_and_count(
        get_all_candidates(page_index, get_active_searches(search_list))
    )
    accepted = select_new_offers(run.warehouse, candidates, num_candidates)
    new_sales = sales_on_pages(
        pages, accepted, estimate_filter_size(accepted, at_most=num_candidates)
    )
    write_new_sales(run, candidates, new_sales, accepted)
    record_counters(run, inserts.insert_counters(candidates, accepted))


def index_and_quarantine(run: Run, pages: DataFrame) -> DataFrame:
    """Index the pages in a single pass over their bodies and quarantine the invalid ones."""
    page_index = checkpoint_df(index_pages(pages))
    run.record(tables.PAGE_QUARANTINE, get_invalid_pages(page_index))
    return page_index


def select_new_offers(
    warehouse: Warehouse, candidates: DataFrame, num_candidates: int | None = None
) -> DataFrame:
    """Return the first candidate for each new item. Pass `num_candidates` to avoid a count."""
    stored_items = live_sales.stored_items(warehouse, candidates, num_candidates)
    return checkpoint_df(inserts.get_accepted_candidates(candidates, stored_items))


def write_new_sales(
    run: Run,
    candidates: DataFrame,
    new_sales: DataFrame,
    accepted: DataFrame | None = None,
) -> DataFrame:
    """Quarantine candidates with no item id, append the new sales, and return the written rows."""
    run.record(tables.HIT_QUARANTINE, inserts.get_rejected_candidates(candidates))
    return live_sales.append(run, with_created_timestamps(new_sales), accepted)


def with_created_timestamps(sales: DataFrame) -> DataFrame:
    """Set `created_at` to the current time and `updated_at` to null."""
    audit_columns = {
        "created_at": localtimestamp(),
        "updated_at": lit(None).cast(TIMESTAMP),
    }
    return sales.withColumns(audit_columns)


def filter_unprocessed_records(
    warehouse: Warehouse, df: DataFrame, ledger: Table
) -> DataFrame:
    """Return one row of the materialised `df` for each non-null key not yet in `ledger`."""
    key_columns = list(ledger.key)
    deduplicated = df.dropna(subset=key_columns).dropDuplicates(key_columns)
    return deduplicated.join(warehouse.matching(ledger, df), key_columns, "left_anti")


def record_counters(
    run: Run, counters: DataFrame, target: str = tables.SALES.name
) -> DataFrame:
    """Append the run's single row of insert counters for the `target` table."""
    return run.append(
        tables.INSERT_COUNTERS, counters.withColumn("target", lit(target))
    )


def reconcile_counts(
    run: Run, candidates: DataFrame, inserted: DataFrame, known: DataFrame
) -> None:
    """Record independently computed counters and fail the run if they do not reconcile."""
    counters = record_counters(
        run, inserts.reconcile_load_counts(candidates, inserted, known)
    ).first()
    if counters.fetched != counters.inserted + counters.duplicates + counters.errors:
        raise ReconciliationError(f"the counters do not add up: {counters}")
