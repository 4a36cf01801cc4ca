"""Queries over the search list and the uploaded sheets of proposed searches."""

from pyspark.sql import DataFrame, SparkSession

from slabledger.jobs import searches as jobs
from slabledger.plans import documents, searches, sheets
from slabledger.sources.dataset import Dataset
from slabledger.sources.feeds import (
    DAILY_PAGES,
    QUERY_SHEETS,
    SEARCH_LIST,
    SEARCH_PAGES,
)
from slabledger.sources.tables import DOCUMENTS, IMPORTED_SEARCHES, SALES


def query_sheet_import(spark: SparkSession, folder: str) -> DataFrame:
    """Import searches and tiers from uploaded sheets that have both a Queries and a Tier column."""
    dataset = Dataset(spark, folder)
    warehouse = dataset.trial_warehouse()
    jobs.import_sheets(spark, dataset.location(QUERY_SHEETS), warehouse.root)
    imported = warehouse.read(IMPORTED_SEARCHES)
    return imported.select(
        "sheet_id", "row_no", "list_no", "query_text", "tier", "search_query"
    )


def query_sheet_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per uploaded sheet cell with its column name, using '' for empty cells."""
    return sheets.explode_sheet_cells(Dataset(spark, folder).read(QUERY_SHEETS))


def search_key_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Find listed searches that share a search key, and therefore a stored count."""
    return searches.find_key_collisions(Dataset(spark, folder).read(SEARCH_LIST))


def sales_integrity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each search's stored count with the source total to find those needing an update."""
    dataset = Dataset(spark, folder)
    input_paths = map(dataset.location, (SEARCH_LIST, SEARCH_PAGES))
    return jobs.report_integrity(
        spark, *input_paths, dataset.trial_warehouse(SALES).root
    )


def search_request_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Return the page requests needed to complete the full crawl, with their encoded parameters."""
    dataset = Dataset(spark, folder)
    input_paths = map(dataset.location, (SEARCH_LIST, SEARCH_PAGES))
    return jobs.plan_page_requests(spark, *input_paths, dataset.trial_warehouse().root)


def daily_request_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Return the next page request for each daily crawl that ended before reaching a stored item."""
    dataset = Dataset(spark, folder)
    input_paths = map(dataset.location, (SEARCH_LIST, DAILY_PAGES))
    return jobs.plan_daily_requests(
        spark, *input_paths, dataset.trial_warehouse(SALES).root
    )


def processed_searches(spark: SparkSession, folder: str) -> DataFrame:
    """Extract search texts from the request URLs of stored sales and documents, with row counts."""
    dataset = Dataset(spark, folder)
    return searches.extract_searches_from_urls(
        sale_count=dataset.read(SALES),
        document_count=documents.extract_search_urls(dataset.read(DOCUMENTS)),
    )


def pending_searches(spark: SparkSession, folder: str) -> DataFrame:
    """Return listed searches that are still unprocessed, i.e. have no matching stored document."""
    dataset = Dataset(spark, folder)
    warehouse = dataset.trial_warehouse(DOCUMENTS)
    return jobs.list_pending_searches(
        spark, dataset.location(SEARCH_LIST), warehouse.root
    )


def search_ownership_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Split each search's stored-count gap into items stored under other searches or missing."""
    dataset = Dataset(spark, folder)
    return searches.compute_ownership_gap(
        dataset.read(SEARCH_LIST), dataset.read(SEARCH_PAGES), dataset.read(SALES)
    )


def search_overlap_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of searches with overlapping results; a shared item is stored under only one."""
    dataset = Dataset(spark, folder)
    return searches.find_overlapping_searches(
        dataset.read(SEARCH_LIST), dataset.read(SEARCH_PAGES)
    )


def minimal_search_list(spark: SparkSession, folder: str) -> DataFrame:
    """Return a minimal set cover: searches that together find every item, with none redundant."""
    dataset = Dataset(spark, folder)
    return searches.compute_minimal_search_cover(
        dataset.read(SEARCH_LIST), dataset.read(SEARCH_PAGES)
    )
