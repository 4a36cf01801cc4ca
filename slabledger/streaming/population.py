"""Streaming job that updates each card's population from its latest lookup."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline

from slabledger.plans import lookups
from slabledger.session import checkpoint_df
from slabledger.sources import feeds, tables
from slabledger.sources.warehouse import Run, Warehouse
from slabledger.streaming.runner import run_transactional_stream


def stream_population(
    spark: SparkSession,
    responses: str,
    output: str,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Replace all of a card's grades on each newer parseable lookup; return the current grades."""
    warehouse = Warehouse(spark, output)
    stream_df = feeds.POPULATION_RESPONSES.stream(spark, responses, files_per_batch)
    output_tables = [tables.LIVE_POPULATION, tables.POPULATION_QUARANTINE]
    run_transactional_stream(stream_df, warehouse, _upsert_cards, output_tables, every)
    grades_df = warehouse.read(tables.LIVE_POPULATION).select("*", inline("grades"))
    return grades_df.select(
        "requested_id", "grading_company", "grade_key", "response_id", "grade_count"
    )


def _upsert_cards(run: Run, responses: DataFrame) -> None:
    run.record(tables.POPULATION_QUARANTINE, lookups.validate_responses(responses))
    latest_df = checkpoint_df(lookups.get_latest_responses(responses))
    existing_df = run.warehouse.matching(tables.LIVE_POPULATION, latest_df).select(
        "requested_id", col("response_id").alias("held_id")
    )
    is_newer = col("held_id").isNull() | (col("response_id") > col("held_id"))
    updates_df = latest_df.join(existing_df, "requested_id", "left").filter(is_newer)
    run.upsert(
        tables.LIVE_POPULATION,
        lookups.collect_grades_per_card(checkpoint_df(updates_df)),
    )
