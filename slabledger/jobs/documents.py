"""Jobs that load the document store, migrate it to the sales table, and export it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from slabledger.jobs import loading
from slabledger.operators.keys import prefilter_by_keys
from slabledger.plans import documents
from slabledger.plans.inserts import get_accepted_candidates
from slabledger.session import checkpoint_df
from slabledger.sources import feeds, files, flat_files, live_sales, tables
from slabledger.sources.warehouse import REPLACE, Run, Table, Warehouse, new_run_id

# Committed like any other table, but stored as CSV files.
HITS_EXPORT = Table("hits_export")


def load_documents(
    spark: SparkSession, hits: str, output: str, run_id: str | None = None
) -> DataFrame:
    """Store each hit with a new itemId as a document, preserving unknown fields.

    Returns the load outcome of every hit, which is also recorded alongside the run's counters.
    """
    warehouse = Warehouse(spark, output)
    run_id = warehouse.run_once(
        run_id or new_run_id("load-documents"),
        _load,
        feeds.FETCHED_HITS.read(spark, hits),
    )
    return warehouse.written_by(tables.DOCUMENT_OUTCOMES, run_id).drop("run_id")


def _load(run: Run, hits: DataFrame) -> None:
    stored_docs = run.warehouse.read(tables.DOCUMENTS)
    outcomes = run.append(
        tables.DOCUMENT_OUTCOMES, documents.classify_load_outcomes(hits, stored_docs)
    )
    outcome = col("outcome")
    inserted = outcomes.filter(outcome == "inserted")
    run.append(
        tables.DOCUMENTS, documents.build_new_documents(hits, inserted, stored_docs)
    )
    counters = outcomes.agg(
        count("*").alias("fetched"),
        count_if(outcome == "inserted").alias("inserted"),
        count_if(outcome == "duplicate").alias("duplicates"),
        count_if(outcome == "error").alias("errors"),
    )
    loading.record_counters(run, counters, tables.DOCUMENTS.name)


def migrate_documents(
    spark: SparkSession, output: str, run_id: str | None = None
) -> DataFrame:
    """Insert the document store's items into the sales table, skipping existing items."""
    warehouse = Warehouse(spark, output)
    run_id = warehouse.run_once(
        run_id or new_run_id("migrate-documents"), _migrate_documents
    )
    return warehouse.written_by(tables.INSERT_COUNTERS, run_id)


def _migrate_documents(run: Run) -> None:
    stored_docs = run.warehouse.read(tables.DOCUMENTS)
    candidates = checkpoint_df(documents.documents_to_candidates(stored_docs))
    stored_items = live_sales.stored_items(run.warehouse, candidates)
    sales = documents.documents_to_sales(
        stored_docs, checkpoint_df(get_accepted_candidates(candidates, stored_items))
    )
    loading.reconcile_counts(
        run, candidates, loading.write_new_sales(run, candidates, sales), stored_items
    )


def export_hits(
    spark: SparkSession, hits: str, output: str, run_id: str | None = None
) -> DataFrame:
    """Export existing records and new hits as CSV files with one column per field.

    Existing records come from the latest export, or from the document store if there is none.
    Redelivered hits are exported only once. Returns the number of non-empty cells in each column
    of the new export.
    """
    warehouse = Warehouse(spark, output)
    fetched_hits = feeds.FETCHED_HITS.read(spark, hits)
    warehouse.run_once(run_id or new_run_id("export"), _export_hits, fetched_hits)
    return flat_files.count_filled_cells(spark, _find_latest_export(warehouse))


def _export_hits(run: Run, hits: DataFrame) -> None:
    warehouse = run.warehouse
    if latest_export := _find_latest_export(warehouse):
        existing_records = flat_files.read_records(warehouse.spark, latest_export)
    else:
        existing_records = documents.documents_to_records(
            warehouse.read(tables.DOCUMENTS)
        )
    unexported_ids = loading.filter_unprocessed_records(
        warehouse, checkpoint_df(hits.select("hit_id")), tables.EXPORTED_HITS
    )
    new_ids = run.append(tables.EXPORTED_HITS, unexported_ids)
    new_hits = prefilter_by_keys(hits, new_ids, "hit_id").dropDuplicates(["hit_id"])
    new_hits = new_hits.join(new_ids, "hit_id", "left_semi")
    records = existing_records.unionByName(documents.hits_to_records(new_hits))
    flat_files.write_records(records, run.claim(HITS_EXPORT, REPLACE))


def _find_latest_export(warehouse: Warehouse) -> str | None:
    """Return the latest existing export path, or None. A run with no records writes no files."""
    existing_paths = (
        path
        for path in warehouse.locations(HITS_EXPORT)
        if files.exists(warehouse.spark, path)
    )
    return max(existing_paths, default=None)
