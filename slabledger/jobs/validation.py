"""Jobs that validate landed input without loading it. Each job returns its quarantined rows."""

from pyspark.sql import DataFrame, SparkSession

from slabledger.plans.hits import hit_problems
from slabledger.plans.lookups import validate_responses
from slabledger.plans.pages import (
    normalize_daily_crawl_pages,
    get_invalid_pages,
    normalize_full_crawl_pages,
    index_pages,
)
from slabledger.sources import feeds, tables
from slabledger.sources.warehouse import Table, Warehouse, new_run_id


def validate_pages(
    spark: SparkSession, pages: str, daily_pages: str, output: str
) -> DataFrame:
    """Quarantine failed or malformed search responses, with their response bodies."""
    pages_df = normalize_full_crawl_pages(
        feeds.SEARCH_PAGES.read(spark, pages)
    ).unionByName(
        normalize_daily_crawl_pages(feeds.DAILY_PAGES.read(spark, daily_pages))
    )
    return _write_quarantine(
        output, tables.PAGE_QUARANTINE, get_invalid_pages(index_pages(pages_df))
    )


def validate_hits(spark: SparkSession, hits: str, output: str) -> DataFrame:
    """Quarantine hits that cannot be stored or would lose a value when cast, with their text."""
    invalid_df = hit_problems(feeds.FETCHED_HITS.read(spark, hits))
    return _write_quarantine(output, tables.HIT_QUARANTINE, invalid_df)


def validate_population(spark: SparkSession, responses: str, output: str) -> DataFrame:
    """Quarantine invalid population responses, entries and counts, with their raw values."""
    invalid_df = validate_responses(feeds.POPULATION_RESPONSES.read(spark, responses))
    return _write_quarantine(output, tables.POPULATION_QUARANTINE, invalid_df)


def _write_quarantine(output: str, table: Table, invalid_df: DataFrame) -> DataFrame:
    with Warehouse(invalid_df.sparkSession, output).run(new_run_id("validate")) as run:
        return run.append(table, invalid_df)
