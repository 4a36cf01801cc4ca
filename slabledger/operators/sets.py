"""Operators on a collection of sets, given as distinct rows of a numeric `set_id` and a `member`."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    col,
    collect_list,
    count,
    explode,
    floor,
    lit,
    log2,
    size,
    struct,
    xxhash64,
)

from slabledger.operators.keys import lookup_join
from slabledger.session import get_shuffle_partitions, stage_as_parquet

_SETS_PER_BLOCK = 256


def find_minimal_set_cover(memberships_df: DataFrame) -> DataFrame:
    """Return the `set_id`s of a set cover that contains no redundant set.

    Each iteration selects the sets that are the only remaining candidate for some member, so no
    later selection can make them redundant. Every uncovered member then votes for its candidate
    with the most uncovered members, and sets with no votes are dropped. The lowest-ranked remaining
    set is the only candidate of its voter, which guarantees progress. Ties are broken by a hash
    reseeded on each iteration, so a long chain of similar sets splits in many places at once.
    """
    selected_dfs = []
    while True:
        selected_dfs.append(stage_as_parquet(_find_essential_sets(memberships_df)))
        covered_df = lookup_join(
            memberships_df, selected_dfs[-1], ["set_id"], "left_semi"
        ).select("member")
        memberships_df = stage_as_parquet(
            lookup_join(memberships_df, covered_df.distinct(), ["member"], "left_anti")
        )
        if memberships_df.isEmpty():
            return reduce(DataFrame.unionByName, selected_dfs)
        voted_sets_df = _select_sets_by_vote(memberships_df, seed=len(selected_dfs))
        memberships_df = stage_as_parquet(
            lookup_join(memberships_df, voted_sets_df, ["set_id"], "left_semi")
        )


def _find_essential_sets(memberships_df: DataFrame) -> DataFrame:
    return (
        memberships_df.groupBy("member")
        .agg(F.min("set_id").alias("set_id"), count("*").alias("candidates"))
        .filter(col("candidates") == 1)
        .select("set_id")
        .distinct()
    )


def _select_sets_by_vote(memberships_df: DataFrame, seed: int) -> DataFrame:
    # Bucket sizes by powers of two, or a chain of growing sets would lose only one set per iteration.
    sizes_df = memberships_df.groupBy("set_id").agg(
        floor(log2(count("*"))).alias("size_class")
    )
    priority = struct("size_class", xxhash64(lit(seed), "set_id"), "set_id")
    return (
        lookup_join(memberships_df, sizes_df, ["set_id"])
        .groupBy("member")
        .agg(F.max(priority)["set_id"].alias("set_id"))
        .select("set_id")
        .distinct()
    )


def compute_intersection_sizes(memberships_df: DataFrame) -> DataFrame:
    """Count the `shared` members of every overlapping pair of sets, with `set_a` < `set_b`.

    Avoids enumerating pairs per member. Each member's sets are collected into blocks of bounded
    size, members with the same pair of blocks are aggregated into one weighted row, and only those
    rows are repartitioned and exploded. A million members shared by the same sets cost as much to
    explode as one, and a member of very many sets is spread across tasks.
    """
    blocks_df = stage_as_parquet(
        memberships_df.groupBy(
            "member", floor(col("set_id") / _SETS_PER_BLOCK).alias("block")
        ).agg(array_sort(collect_list("set_id")).alias("sets"))
    )
    left_df, right_df = (
        blocks_df.toDF("member", f"block_{side}", f"sets_{side}") for side in "ab"
    )
    has_pairs = (col("block_a") < col("block_b")) | (
        (col("block_a") == col("block_b")) & (size("sets_a") > 1)
    )
    return (
        left_df.join(right_df, "member")
        .filter(has_pairs)
        .groupBy("sets_a", "sets_b")
        .count()
        .repartition(
            get_shuffle_partitions(blocks_df.sparkSession), "sets_b", "sets_a", "count"
        )
        .withColumn("set_a", explode("sets_a"))
        .withColumn("set_b", explode("sets_b"))
        .filter(col("set_a") < col("set_b"))
        .groupBy("set_a", "set_b")
        .agg(F.sum("count").alias("shared"))
    )
