"""Jobs that plan what the crawler fetches. Each job overwrites its report table and returns it."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from slabledger.plans import documents, requests, searches, sheets
from slabledger.plans.pages import normalize_daily_crawl_pages
from slabledger.sources import feeds, live_sales, tables
from slabledger.sources.warehouse import Table, Warehouse, new_run_id


def import_sheets(spark: SparkSession, query_sheets: str, output: str) -> DataFrame:
    """Build a search list from uploaded sheets and report which sheets were rejected and why."""
    sheets_df = feeds.QUERY_SHEETS.read(spark, query_sheets)
    searches_df = sheets.extract_sheet_searches(sheets_df)
    with Warehouse(spark, output).run(new_run_id("import-sheets")) as run:
        run.replace(tables.IMPORTED_SEARCHES, sheets.search_list(searches_df))
        return run.replace(
            tables.SHEET_REPORT, sheets.sheet_report(sheets_df, searches_df)
        )


def report_integrity(
    spark: SparkSession, search_list: str, pages: str, output: str
) -> DataFrame:
    """Report which searches have fewer stored sales than the total reported by the source."""
    warehouse = Warehouse(spark, output)
    report_df = searches.integrity_report(
        feeds.SEARCH_LIST.read(spark, search_list),
        feeds.SEARCH_PAGES.read(spark, pages),
        live_sales.search_counts(warehouse),
    )
    return _publish_report(warehouse, tables.INTEGRITY_REPORT, report_df)


def list_pending_searches(
    spark: SparkSession, search_list: str, output: str
) -> DataFrame:
    """List the searches with no stored documents, so an interrupted crawl can be resumed."""
    warehouse = Warehouse(spark, output)
    urls_df = documents.extract_search_urls(warehouse.read(tables.DOCUMENTS))
    pending_df = searches.pending_searches(
        feeds.SEARCH_LIST.read(spark, search_list), urls_df
    )
    return _publish_report(warehouse, tables.PENDING_SEARCHES, pending_df)


def plan_page_requests(
    spark: SparkSession, search_list: str, pages: str, output: str
) -> DataFrame:
    """List the page requests needed to complete the full crawl."""
    requests_df = requests.build_full_crawl_requests(
        feeds.SEARCH_LIST.read(spark, search_list),
        feeds.SEARCH_PAGES.read(spark, pages),
    )
    return _publish_report(Warehouse(spark, output), tables.PAGE_REQUESTS, requests_df)


def plan_daily_requests(
    spark: SparkSession, search_list: str, pages: str, output: str
) -> DataFrame:
    """List the next page of each interrupted daily crawl that is still missing sales."""
    warehouse = Warehouse(spark, output)
    requests_df = requests.daily_requests(
        feeds.SEARCH_LIST.read(spark, search_list),
        normalize_daily_crawl_pages(feeds.DAILY_PAGES.read(spark, pages)),
        live_sales.search_counts(warehouse),
        partial(live_sales.stored_items, warehouse),
    )
    return _publish_report(warehouse, tables.DAILY_REQUESTS, requests_df)


def plan_population_requests(
    spark: SparkSession, responses: str, output: str
) -> DataFrame:
    """List the sold cards that still need a population lookup."""
    warehouse = Warehouse(spark, output)
    requests_df = requests.build_lookup_requests(
        warehouse.read(tables.SALES),
        warehouse.read(tables.POPULATION),
        feeds.POPULATION_RESPONSES.read(spark, responses),
    )
    return _publish_report(warehouse, tables.POPULATION_REQUESTS, requests_df)


def _publish_report(
    warehouse: Warehouse, table: Table, report_df: DataFrame
) -> DataFrame:
    with warehouse.run(new_run_id(table.name)) as run:
        return run.replace(table, report_df)
