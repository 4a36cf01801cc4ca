"""Insert-ignore logic: store the first hit for each item unless the item already exists.

A *candidate* is a hit projected to the columns needed for that decision: `item_id` and `origin`.
A candidate without an item id counts as an error and keeps its `raw` text for quarantine.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, when

from slabledger.functions.aggregates import total, sum_columns
from slabledger.operators.keys import first_per_key

COUNTER_COLUMNS = ["fetched", "inserted", "duplicates", "errors"]


def deduplicate_candidates(candidates: DataFrame) -> DataFrame:
    """Return the first candidate for each item id, ordered by `origin`."""
    valid_df = candidates.filter(col("item_id").isNotNull()).drop("raw")
    return first_per_key(valid_df, ["item_id"], ["origin"])


def get_accepted_candidates(candidates: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the first candidate for each item id that is not in `existing_df`."""
    return deduplicate_candidates(candidates).join(
        existing_df.select("item_id"), "item_id", "left_anti"
    )


def get_rejected_candidates(candidates: DataFrame) -> DataFrame:
    """Return one quarantine row for each distinct candidate without an item id."""
    return (
        candidates.filter(col("item_id").isNull())
        .select("origin", "item_id", lit("no_item_id").alias("reason"), "raw")
        .distinct()
    )


def build_counter_inputs(
    candidates: DataFrame, accepted_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Union all candidates with the accepted ones, labeled for `build_counter_aggregates`.

    Counting both in one aggregation avoids joining the outcome back to every hit.
    """
    labeled_df = candidates.selectExpr(
        *group_cols, "if(item_id IS NULL, 'error', 'valid') AS tally"
    )
    return labeled_df.unionByName(
        accepted_df.selectExpr(*group_cols, "'accepted' AS tally")
    )


def build_counter_aggregates() -> list[Column]:
    """Build the aggregates that compute `COUNTER_COLUMNS` from `build_counter_inputs` rows."""
    return [
        expr("count_if(tally != 'accepted') AS fetched"),
        expr("count_if(tally = 'accepted') AS inserted"),
        expr("count_if(tally = 'valid') - count_if(tally = 'accepted') AS duplicates"),
        expr("count_if(tally = 'error') AS errors"),
    ]


def insert_counters(
    candidates: DataFrame, accepted_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute `COUNTER_COLUMNS` grouped by `group_cols`, or overall if none are given."""
    return (
        build_counter_inputs(candidates, accepted_df, group_cols)
        .groupBy(*group_cols)
        .agg(*build_counter_aggregates())
    )


def compute_database_counters(
    candidates: DataFrame, insert_results: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute `COUNTER_COLUMNS` using the `inserted` counts reported by a database."""
    candidate_counts = candidates.selectExpr(
        *group_cols, "1 AS fetched", "int(item_id IS NULL) AS errors"
    )
    combined_df = candidate_counts.unionByName(
        insert_results.select(*group_cols, "inserted"), allowMissingColumns=True
    )
    return (
        combined_df.groupBy(*group_cols)
        .agg(*sum_columns(["fetched", "inserted", "errors"]))
        .withColumn("duplicates", expr("fetched - inserted - errors"))
    )


def reconcile_load_counts(
    candidates: DataFrame, written_df: DataFrame, existing_df: DataFrame
) -> DataFrame:
    """Compute a finished load's `COUNTER_COLUMNS` independently so that they can be reconciled.

    A hit counts as a duplicate only if another hit actually inserted its item into the table.
    """
    hit_counts = candidates.groupBy("item_id").agg(count("*").alias("hits"))
    table_df = written_df.select("item_id", lit(1).alias("new")).unionByName(
        existing_df.select("item_id", lit(0).alias("new"))
    )
    stored_counts = table_df.groupBy("item_id").agg(
        F.sum("new").alias("rows"), F.min("new").alias("new")
    )
    return hit_counts.join(stored_counts, "item_id", "full").agg(
        total("hits").alias("fetched"),
        total("rows").alias("inserted"),
        total(col("hits") - col("new")).alias("duplicates"),
        total(when(col("item_id").isNull(), col("hits"))).alias("errors"),
    )
