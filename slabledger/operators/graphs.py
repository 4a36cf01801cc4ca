"""Graph algorithms built on iterative joins, taking O(log n) iterations for a path of length n."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from slabledger.operators.keys import lookup_join
from slabledger.session import stage_as_parquet


def connected_components(edges: DataFrame) -> DataFrame:
    """Find the connected components of the undirected `edges` (a, b).

    Returns each `node`, its `component` (the smallest node in it) and the component's `size`. A
    node with only a self-loop is a singleton component. Uses randomised contraction (Bögeholz,
    Brand and Todor, 2020): each iteration maps every node to the minimum of itself and its
    neighbours under a new hash, and merges nodes with the same target. The graph shrinks by a
    constant factor per iteration even if it is one long chain, and a high-degree node costs only a
    partial aggregate.
    """
    mappings = []
    edges = stage_as_parquet(edges.distinct())
    while not mappings or not edges.isEmpty():
        mappings.append(_select_contraction_targets(edges, seed=len(mappings)))
        edges = stage_as_parquet(_contract_edges(edges, mappings[-1]))

    labels_df = mappings.pop()
    for mapping_df in reversed(mappings):
        joined_df = lookup_join(
            mapping_df, labels_df.toDF("target", "later_target"), ["target"]
        )
        labels_df = joined_df.select(
            "node", coalesce("later_target", "target").alias("target")
        )
    labels_df = stage_as_parquet(labels_df)
    components_df = labels_df.groupBy("target").agg(
        F.min("node").alias("component"), count("*").alias("size")
    )
    return lookup_join(labels_df, components_df, ["target"]).drop("target")


def _select_contraction_targets(edges: DataFrame, seed: int) -> DataFrame:
    endpoints = [
        struct(xxhash64(lit(seed), endpoint), col(endpoint).alias("node"))
        for endpoint in "ab"
    ]
    return (
        edges.select(
            explode(array("a", "b")).alias("node"), least(*endpoints).alias("least")
        )
        .groupBy("node")
        .agg(F.min("least")["node"].alias("target"))
    )


def _contract_edges(edges: DataFrame, mapping_df: DataFrame) -> DataFrame:
    for endpoint in "ab":
        edges = lookup_join(
            edges, mapping_df.toDF(endpoint, f"moved_{endpoint}"), [endpoint]
        )
    endpoints = ["moved_a", "moved_b"]
    return (
        edges.filter(col("moved_a") != col("moved_b"))
        .select(least(*endpoints).alias("a"), greatest(*endpoints).alias("b"))
        .distinct()
    )


def resolve_pointer_chains(pointers: DataFrame) -> DataFrame:
    """Follow `pointers` (node, nullable target) to get each `node`'s `final` node and `hops`.

    Both are null if the path leads into a cycle. Each iteration doubles the distance covered and
    resolves at least one path while any finite path remains, so an iteration that resolves none
    means only cyclic paths are left.
    """
    paths_df = stage_as_parquet(
        pointers.select(
            "node",
            coalesce("target", "node").alias("final"),
            col("target").isNotNull().cast("long").alias("hops"),
            col("target").isNull().alias("ended"),
        )
    )
    terminal_df = paths_df.filter("ended")
    paths_df = paths_df.filter(~col("ended"))
    prev_unresolved = None
    num_unresolved = paths_df.count()
    while num_unresolved not in (0, prev_unresolved):
        paths_df = stage_as_parquet(_pointer_jump(paths_df))
        prev_unresolved = num_unresolved
        num_unresolved = paths_df.filter(~col("ended")).count()
    resolved_cols = [
        when(col("ended"), col(name)).alias(name) for name in ("final", "hops")
    ]
    return terminal_df.unionByName(paths_df).select("node", *resolved_cols)


def _pointer_jump(paths_df: DataFrame) -> DataFrame:
    successors_df = paths_df.toDF("final", "next_final", "next_hops", "next_ended")
    extended_df = lookup_join(
        paths_df.filter(~col("ended")), successors_df, ["final"]
    ).select(
        "node",
        coalesce("next_final", "final").alias("final"),
        (col("hops") + coalesce("next_hops", lit(0))).alias("hops"),
        coalesce("next_ended", lit(True)).alias("ended"),
    )
    return paths_df.filter("ended").unionByName(extended_df)
