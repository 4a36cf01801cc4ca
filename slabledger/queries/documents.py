"""Queries on the document store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from slabledger.jobs import documents as jobs
from slabledger.plans.stores import get_loaded_sales
from slabledger.sources.dataset import Dataset
from slabledger.sources.feeds import FETCHED_HITS
from slabledger.sources.tables import DOCUMENTS, SALES


def document_store_load(spark: SparkSession, folder: str) -> DataFrame:
    """Return each hit's load outcome in the document store, which accepts any itemId value as a key."""
    dataset = Dataset(spark, folder)
    warehouse = dataset.trial_warehouse(DOCUMENTS)
    return jobs.load_documents(spark, dataset.location(FETCHED_HITS), warehouse.root)


def documents_to_sales_migration(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sales inserted by migrating the document store into the sales table."""
    warehouse = Dataset(spark, folder).trial_warehouse(DOCUMENTS, SALES)
    jobs.migrate_documents(spark, warehouse.root)
    return get_loaded_sales(warehouse.read(SALES)).select(
        "item_id",
        col("record_id").alias("document_id"),
        "search_query",
        "tier",
        "search_url",
        "title",
        "verified",
        "price",
        "date_normal",
    )


def hits_file_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export all documents and hits to CSV, read them back and count non-empty values per column."""
    dataset = Dataset(spark, folder)
    warehouse = dataset.trial_warehouse(DOCUMENTS)
    return jobs.export_hits(spark, dataset.location(FETCHED_HITS), warehouse.root)
