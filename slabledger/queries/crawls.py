"""Queries on landed search pages: hits, validation failures and crawl stop points."""

from pyspark.sql import DataFrame, SparkSession

from slabledger.jobs.validation import validate_pages
from slabledger.plans import crawl_reports
from slabledger.plans.pages import (
    normalize_daily_crawl_pages,
    flatten_pages,
    normalize_full_crawl_pages,
)
from slabledger.sources.dataset import Dataset
from slabledger.sources.feeds import DAILY_PAGES, SEARCH_LIST, SEARCH_PAGES
from slabledger.sources.tables import SALES


def page_hits_flatten(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten the full crawl to one row per hit, with its search, position, verified flag and date."""
    dataset = Dataset(spark, folder)
    return flatten_pages(dataset.read(SEARCH_PAGES), dataset.read(SEARCH_LIST))


def page_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Return the failed or malformed responses of the full and daily crawls, with the reason."""
    dataset = Dataset(spark, folder)
    input_paths = map(dataset.location, (SEARCH_PAGES, DAILY_PAGES))
    return validate_pages(spark, *input_paths, dataset.trial_warehouse().root).drop(
        "run_id", "raw"
    )


def crawl_stop_points(spark: SparkSession, folder: str) -> DataFrame:
    """Report the pages read and the stop reason for each search in the full crawl."""
    pages = normalize_full_crawl_pages(Dataset(spark, folder).read(SEARCH_PAGES))
    return crawl_reports.build_stop_report(pages).drop("run_date")


def crawl_order_check(spark: SparkSession, folder: str) -> DataFrame:
    """Check that each search's results are unique and sorted newest first, as the early stop assumes."""
    pages = normalize_full_crawl_pages(Dataset(spark, folder).read(SEARCH_PAGES))
    return crawl_reports.build_sort_order_report(pages).drop("run_date")


def source_totals_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Track the source's total and page count for each search across daily runs."""
    return crawl_reports.compute_daily_totals(Dataset(spark, folder).read(DAILY_PAGES))


def daily_early_stop(spark: SparkSession, folder: str) -> DataFrame:
    """Report where each daily crawl first reaches an item stored under any search, and under its own."""
    dataset = Dataset(spark, folder)
    pages = normalize_daily_crawl_pages(dataset.read(DAILY_PAGES))
    return crawl_reports.build_early_stop_report(
        dataset.read(SEARCH_LIST), pages, dataset.read(SALES)
    )


def daily_missed_items(spark: SparkSession, folder: str) -> DataFrame:
    """Find sales that every daily run would miss because they only appear after a stored item."""
    dataset = Dataset(spark, folder)
    return crawl_reports.find_missed_items(
        dataset.read(DAILY_PAGES), dataset.read(SALES)
    )
