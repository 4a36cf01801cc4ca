"""Select the sold cards that the population table covers and build its rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    explode,
    lit,
    localtimestamp,
    when,
)

from slabledger.functions.aggregates import total, sum_if
from slabledger.functions.grades import is_valid_card_id
from slabledger.operators.keys import counts_per_key, lookup_join
from slabledger.plans.lookups import (
    FULL_ENTRY_SCHEMA,
    explode_entries,
    get_latest_responses,
    get_loadable_cards,
    flag_duplicate_grades,
    with_card_columns,
)
from slabledger.schemas import DATE
from slabledger.session import checkpoint_df


def get_card_search_pairs(sales: DataFrame) -> DataFrame:
    """Return each distinct (`card`, `search_query`) pair in `sales` with its `sale_count`."""
    card = col("universal_gem_rate_id")
    return (
        sales.filter(is_valid_card_id(card))
        .groupBy(card.alias("card"), "search_query")
        .agg(count("*").alias("sale_count"))
    )


def get_sold_cards(sales: DataFrame) -> DataFrame:
    """Return each sold card as `requested_id`, with pair and sale counts and min `search_query`."""
    return (
        get_card_search_pairs(sales)
        .groupBy(col("card").alias("requested_id"))
        .agg(
            F.min("search_query").alias("search_query"),
            count("*").alias("pairs"),
            total("sale_count").alias("sale_count"),
        )
    )


def get_stored_card_ids(population: DataFrame) -> DataFrame:
    """Return the table's distinct `requested_id` and `gemrate_id` values as `requested_id`."""
    ids = explode(array_compact(array("requested_id", "gemrate_id")))
    return population.select(ids.alias("requested_id")).distinct()


def build_population_rows(
    cards: DataFrame, responses: DataFrame, all_keys: bool = False
) -> DataFrame:
    """Build population rows for `cards` (see `get_sold_cards`) from their latest responses.

    If `all_keys` is set, grade keys that normalize to the same grade are not deduplicated.

    Rows are range-partitioned by grader and card so that Parquet statistics can prune lookups on
    either. Repartitioning happens before grades are exploded, on a tenth of the final row count.
    """
    requested_cards = cards.select("requested_id", "search_query").hint("merge")
    latest_responses = checkpoint_df(
        get_latest_responses(responses).join(requested_cards, "requested_id")
    )
    sort_cols = ["grading_company", "requested_id"]
    entries = explode_entries(latest_responses, FULL_ENTRY_SCHEMA).repartitionByRange(
        *sort_cols
    )
    return (
        flag_duplicate_grades(with_card_columns(entries))
        .filter(col("kept") | all_keys)
        .sortWithinPartitions(*sort_cols)
        .withColumn("date_fetched", col("fetched_at").cast(DATE))
        .withColumn("created_at", localtimestamp())
    )


def compute_refresh_counters(cards: DataFrame, loaded_ids: DataFrame) -> DataFrame:
    """Compute the final counters for a refresh of `cards` that loaded rows for `loaded_ids`.

    `cards` comes from `get_sold_cards`, and the unit of work is a (card, search) pair. A loaded
    card's first pair counts as successful and the rest as already existing. Every pair of a card
    without population data counts as an error.
    """
    succeeded_df = loaded_ids.select(
        "requested_id", lit(True).alias("succeeded")
    ).distinct()
    success_count = count("succeeded")
    error_count = sum_if(col("succeeded").isNull(), "pairs")
    return cards.join(succeeded_df, "requested_id", "left").agg(
        total("pairs").alias("total_found"),
        count("*").alias("unique_cards"),
        (success_count + error_count).alias("processed"),
        success_count.alias("successful"),
        (sum_if(col("succeeded"), "pairs") - success_count).alias("already_exists"),
        error_count.alias("errors"),
    )


def with_lookup_state(
    cards: DataFrame, population: DataFrame, responses: DataFrame
) -> DataFrame:
    """Add the lookup `state` and number of `attempts` for each `requested_id`.

    The state is 'in_table', 'loadable' (from a landed response), 'failed' or 'never_requested'.
    """
    lookup_counts = counts_per_key(
        ["requested_id"],
        in_table=get_stored_card_ids(population),
        loadable=get_loadable_cards(responses),
        attempts=responses.select("requested_id", "response_id").distinct(),
    )
    state = (
        when(col("in_table") > 0, "in_table")
        .when(col("loadable") > 0, "loadable")
        .when(col("attempts") > 0, "failed")
        .otherwise("never_requested")
    )
    return (
        lookup_join(cards, lookup_counts, ["requested_id"])
        .select(*cards.columns, state.alias("state"), "attempts")
        .fillna(0, ["attempts"])
    )
