"""Connected components of a graph of linked documents."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from slabledger.llm import parcels
from slabledger.llm.frames import written
from slabledger.operators.graphs import connected_components

EDGES_PER_TASK = 1_000_000


def components(links: DataFrame, edges_per_task: int = EDGES_PER_TASK) -> DataFrame:
    """Return each `node` with its `component`, the smallest node id in its connected component.

    `links` is a materialized edge list with bigint columns `a` and `b`. Each task reduces a bounded
    shard of the edges to star graphs. If there are multiple shards, their star graphs are merged
    by distributed contraction.
    """
    num_shards = max(1, math.ceil(links.count() / edges_per_task))
    sharded_df = links.select(
        "a", "b", pmod(F.hash("a", "b"), lit(num_shards)).alias("shard")
    )
    components_df = parcels.reduce_shards(
        sharded_df, num_shards, _union_find, "node long, component long"
    )
    if num_shards > 1:
        components_df = connected_components(components_df.toDF("a", "b")).drop("size")
    return written(components_df)


def _union_find(links: pa.Table) -> pa.Table:
    """Run vectorized union-find: link each root to its smallest neighbour, then compress paths."""
    endpoints = np.concatenate([links["a"].to_numpy(), links["b"].to_numpy()])
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    a, b = node_indices.reshape(2, -1)
    root = np.arange(len(nodes))
    while (roots_differ := root[a] != root[b]).any():
        a = root[a[roots_differ]]
        b = root[b[roots_differ]]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(root, grandparent := root[root]):
            root = grandparent
    return pa.table({"node": nodes, "component": nodes[root]})
