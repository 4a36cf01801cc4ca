"""Jobs that load the population table for sold cards. Each job returns its run counters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lit

from slabledger.jobs.sales import full_load
from slabledger.operators.keys import prefilter_by_keys
from slabledger.plans import population
from slabledger.plans.lookups import validate_responses
from slabledger.session import checkpoint_df
from slabledger.sources import feeds, tables
from slabledger.sources.warehouse import Run, Warehouse, new_run_id


def refresh_population(
    spark: SparkSession,
    responses: str,
    output: str,
    run_id: str | None = None,
    all_grade_keys: bool = False,
) -> DataFrame:
    """Overwrite the population table with the grades from each sold card's latest lookup."""
    warehouse = Warehouse(spark, output)
    responses_df = feeds.POPULATION_RESPONSES.read(spark, responses)
    run_id = run_id or new_run_id("population-refresh")
    warehouse.run_once(run_id, _refresh_population, responses_df, all_grade_keys)
    return warehouse.written_by(tables.REFRESH_COUNTERS, run_id)


def resume_population(
    spark: SparkSession,
    responses: str,
    output: str,
    run_id: str | None = None,
    all_grade_keys: bool = False,
) -> DataFrame:
    """Append population rows only for sold cards that are not yet in the table."""
    warehouse = Warehouse(spark, output)
    responses_df = feeds.POPULATION_RESPONSES.read(spark, responses)
    run_id = run_id or new_run_id("population-resume")
    warehouse.run_once(run_id, _resume_population, responses_df, all_grade_keys)
    return warehouse.written_by(tables.RESUME_COUNTERS, run_id)


def load_sales_and_population(
    spark: SparkSession,
    search_list: str,
    pages: str,
    responses: str,
    output: str,
    run_id: str | None = None,
) -> DataFrame:
    """Run the full load, then refresh the population table from the resulting sales table.

    The stages commit separately, so a retry with the same `run_id` skips a completed full load.
    """
    run_id = run_id or new_run_id("chain")
    full_load(spark, search_list, pages, output, f"{run_id}-sales")
    return refresh_population(spark, responses, output, f"{run_id}-population")


def _refresh_population(run: Run, responses: DataFrame, all_keys: bool) -> None:
    run.record(tables.POPULATION_QUARANTINE, validate_responses(responses))
    cards_df = checkpoint_df(
        population.get_sold_cards(run.warehouse.read(tables.SALES))
    )
    written_df = run.replace(
        tables.POPULATION,
        population.build_population_rows(cards_df, responses, all_keys),
    )
    run.record(
        tables.REFRESH_COUNTERS,
        population.compute_refresh_counters(cards_df, written_df),
    )


def _resume_population(run: Run, responses: DataFrame, all_keys: bool) -> None:
    run.record(tables.POPULATION_QUARANTINE, validate_responses(responses))
    stored_ids_df = population.get_stored_card_ids(
        run.warehouse.read(tables.POPULATION)
    )
    sold_cards_df = population.get_sold_cards(run.warehouse.read(tables.SALES))
    cards_df = checkpoint_df(
        sold_cards_df.join(
            stored_ids_df.withColumn("held", lit(True)), "requested_id", "left"
        )
    )
    missing_cards_df = cards_df.filter(col("held").isNull())
    prefiltered_df = prefilter_by_keys(responses, missing_cards_df, "requested_id")
    written_df = run.append(
        tables.POPULATION,
        population.build_population_rows(missing_cards_df, prefiltered_df, all_keys),
    )
    counters_df = (
        cards_df.agg(count("*").alias("cards"), count("held").alias("skipped"))
        .withColumn("added", written_df.agg(count_distinct("requested_id")).scalar())
        .withColumn("failed", col("cards") - col("skipped") - col("added"))
    )
    run.record(tables.RESUME_COUNTERS, counters_df)
