"""Reports on population lookups and their reconciliation with the population table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    map_values,
)

from slabledger.functions.aggregates import count_by_value, total, sum_if
from slabledger.functions.grades import is_valid_card_id
from slabledger.functions.json_values import as_integer, as_integer_or_zero
from slabledger.operators.keys import lookup_join
from slabledger.plans.lookups import (
    CARD_COLUMNS,
    GRADE_UNIQUE_KEY,
    FULL_ENTRY_SCHEMA,
    get_nonzero_grades,
    explode_entries,
    explode_grades,
    get_latest_responses,
    flag_duplicate_grades,
    with_card_columns,
    with_normalized_grade,
)
from slabledger.plans.population import get_card_search_pairs, with_lookup_state
from slabledger.schemas import DATE
from slabledger.session import checkpoint_df


def parse_entries(responses: DataFrame) -> DataFrame:
    """Return one row per entry of each distinct readable response, with ids and card columns."""
    entries = explode_entries(
        responses.dropDuplicates(["response_id"]), FULL_ENTRY_SCHEMA
    )
    id_cols = [
        "response_id",
        "entry_pos",
        "requested_id",
        "gemrate_id",
        "grading_company",
    ]
    return with_card_columns(entries).select(*id_cols, *CARD_COLUMNS)


def build_grade_history(responses: DataFrame) -> DataFrame:
    """Return the nonzero grades of every readable response, with their raw grade keys."""
    return get_nonzero_grades(
        explode_entries(responses.dropDuplicates(["response_id"]))
    ).select(
        "response_id",
        "entry_pos",
        "grade_key",
        "requested_id",
        col("fetched_at").cast(DATE).alias("date_fetched"),
        "grading_company",
        "grade_count",
    )


def build_grade_key_catalog(responses: DataFrame) -> DataFrame:
    """List each observed grader and grade key with its normalized grade and occurrence counts."""
    key_counts = (
        explode_grades(explode_entries(responses.dropDuplicates(["response_id"])))
        .groupBy("grading_company", "grade_key")
        .agg(
            count("*").alias("occurrences"),
            count_if(col("grade_count") > 0).alias("positive"),
        )
    )
    return with_normalized_grade(key_counts).select(
        "grading_company",
        "grade_key",
        "grade_type",
        "grade_value",
        "occurrences",
        "positive",
    )


def compute_insert_stats(responses: DataFrame) -> DataFrame:
    """Count the grades and graded copies kept and dropped by deduplication, per latest response."""
    latest_responses = checkpoint_df(get_latest_responses(responses))
    is_kept = col("kept")
    counts = (
        flag_duplicate_grades(explode_entries(latest_responses))
        .groupBy("requested_id")
        .agg(
            count_if(is_kept).alias("inserted"),
            count_if(~is_kept).alias("duplicates"),
            sum_if(is_kept, "grade_count").alias("kept_copies"),
            sum_if(~is_kept, "grade_count").alias("lost_copies"),
        )
    )
    return (
        latest_responses.select("requested_id")
        .join(counts, "requested_id", "left")
        .fillna(0)
    )


def find_total_mismatches(responses: DataFrame) -> DataFrame:
    """Find entries in the latest responses whose reported total is not the sum of their counts."""

    def add_count(acc: Column, raw_count: Column) -> Column:
        return acc + greatest(as_integer(raw_count), lit(0))

    zero = lit(0).cast("long")
    counted_total = coalesce(
        aggregate(map_values("entry.grades"), zero, add_count), zero
    )
    reported_total = as_integer_or_zero(col("entry.card_total_grades")).cast("long")
    return (
        explode_entries(get_latest_responses(responses), FULL_ENTRY_SCHEMA)
        .select(
            "requested_id",
            "entry_pos",
            "grading_company",
            reported_total.alias("reported_total"),
            counted_total.alias("counted_total"),
        )
        .withColumn("difference", col("reported_total") - col("counted_total"))
        .filter(~col("difference").eqNullSafe(0))
    )


def find_count_changes(population: DataFrame, responses: DataFrame) -> DataFrame:
    """Find grades of stored cards whose count differs between the table and the latest response."""
    latest_responses = checkpoint_df(get_latest_responses(responses))
    stored_counts = population.select(
        coalesce("requested_id", "gemrate_id").alias("requested_id"),
        *GRADE_UNIQUE_KEY,
        col("grade_count").alias("old"),
    )
    old_counts = lookup_join(
        stored_counts,
        latest_responses.select("requested_id"),
        ["requested_id"],
        "left_semi",
    )
    matched_responses = latest_responses.join(
        stored_counts.select("requested_id").distinct(), "requested_id", "left_semi"
    )
    return (
        flag_duplicate_grades(explode_entries(matched_responses))
        .filter("kept")
        .select("requested_id", *GRADE_UNIQUE_KEY, col("grade_count").alias("new"))
        .unionByName(old_counts, allowMissingColumns=True)
        .groupBy(col("requested_id").alias("card"), *GRADE_UNIQUE_KEY)
        .agg(total("old").alias("old_count"), total("new").alias("new_count"))
        .withColumn("difference", col("new_count") - col("old_count"))
        .filter(col("difference") != 0)
    )


def compute_lookup_coverage(
    sales: DataFrame, population: DataFrame, responses: DataFrame
) -> DataFrame:
    """Count each search's sold cards by lookup state."""
    pairs = get_card_search_pairs(sales).withColumnRenamed("card", "requested_id")
    state_counts = count_by_value(
        "state", ["in_table", "loadable", "failed", "never_requested"]
    )
    return (
        with_lookup_state(pairs, population, responses)
        .groupBy("search_query")
        .agg(count("*").alias("cards"), *state_counts)
    )


def build_card_summary(sales: DataFrame, population: DataFrame) -> DataFrame:
    """Summarize each sold card's total sales, sales loaded by jobs, and population size."""
    card = col("universal_gem_rate_id")
    sales_summary = (
        sales.filter(is_valid_card_id(card))
        .groupBy(card.alias("card"))
        .agg(
            F.min("search_query").alias("search_query"),
            count("*").alias("sale_count"),
            count("origin.source").alias("new_sales"),
        )
    )
    population_summary = population.groupBy(col("requested_id").alias("card")).agg(
        count("*").alias("population_rows"), total("grade_count").alias("graded_total")
    )
    return sales_summary.join(population_summary, "card", "left").fillna(0)
