"""Uniformly shuffle rows into exact-size shards using a communication matrix (Gustedt, 2008).

1. Count the rows in each partition and sample how many go to each shard. The samples are
   hypergeometric, so the matrix has the same distribution as under a uniform permutation.
2. Permute each partition and split it at those counts. This step only processes ids.
3. Exchange the rows. This is the only shuffle that moves full rows.
4. Permute each shard again and number its rows.

Partitions and permutations are derived from seeded hashes of `doc_id`, never from a row's physical
location, so task retries are deterministic and the result is the same on any cluster. Each shard
is numbered in ranges of its second permutation, so it does not have to fit in a single task. Only
the partition counts are collected to the driver, and no Python runs on executors.
"""

import json
import math
import random
from bisect import bisect
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    broadcast,
    col,
    collect_list,
    from_json,
    lit,
    pmod,
    posexplode,
    row_number,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from slabledger.llm.frames import doc_key, row_as_struct, written

# Maximum number of cells in the matrix and in the range offset table. Bounds both broadcasts.
MAX_CELLS = 2**21
_MIN_PARTITIONS = 1024
_IDS_PER_PARTITION = 4_000_000
_ROWS_PER_RANGE = 20_000


def shuffle_into_shards(docs: DataFrame, num_shards: int, seed: int = 0) -> DataFrame:
    """Return `docs` with each row's `shard` and its consecutive, zero-based `slot` in that shard.

    Shard sizes differ by at most one row. A null id is treated like any other id. Rows with the
    same id go to the same shard, which can skew its size by the number of duplicates, but each
    still gets its own slot. Document text is not inspected. Existing `shard` and `slot` columns are
    replaced, and empty input produces an empty result.
    """
    if not 0 < num_shards <= MAX_CELLS:
        raise ValueError(f"shards must be between 1 and {MAX_CELLS}")
    docs = docs.drop("shard", "slot")
    num_rows = docs.count()
    max_cells_per_shard = MAX_CELLS // num_shards
    num_partitions = min(
        max_cells_per_shard, max(_MIN_PARTITIONS, num_rows // _IDS_PER_PARTITION)
    )
    num_ranges = min(
        max_cells_per_shard,
        math.ceil(max(_MIN_PARTITIONS, num_rows / _ROWS_PER_RANGE) / num_shards),
    )

    # Hashing a single bigint is injective, so distinct ids never tie in either permutation.
    partition_hash, first_hash, second_hash = (
        xxhash64(lit(f"{seed}/{step}"), doc_key()) for step in range(3)
    )
    hashed_df = docs.select(
        pmod(partition_hash, lit(num_partitions)).alias("partition"),
        first_hash.alias("first"),
        second_hash.alias("second"),
        shiftright(shiftrightunsigned(second_hash, 32) * num_ranges, 32).alias("range"),
        row_as_struct(docs).alias("row"),
    )
    counts = dict(hashed_df.groupBy("partition").count().collect())
    shard_sizes = [
        num_rows // num_shards + (shard < num_rows % num_shards)
        for shard in range(num_shards)
    ]
    matrix = sample_communication_matrix(
        [counts.get(p, 0) for p in range(num_partitions)], shard_sizes, seed
    )

    boundaries_df = written(
        _compute_shard_boundaries(
            hashed_df, _build_cell_offsets(docs.sparkSession, matrix)
        )
    )
    sharded_df = (
        hashed_df.join(broadcast(boundaries_df), "partition")
        .withColumn("shard", _assign_shard())
        .drop("cuts")
    )
    shard_window = Window.partitionBy("shard").orderBy("range")
    offsets_df = (
        sharded_df.groupBy("shard", "range")
        .count()
        .select(
            "shard",
            "range",
            (F.sum("count").over(shard_window) - col("count")).alias("offset"),
        )
    )
    index_in_range = (
        row_number().over(Window.partitionBy("shard", "range").orderBy("second")) - 1
    )
    return sharded_df.join(broadcast(offsets_df), ["shard", "range"]).select(
        "row.*", "shard", (col("offset") + index_in_range).alias("slot")
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write Parquet files to a new directory, partitioned by `shard` and each sorted by `slot`."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def sample_communication_matrix(
    row_sums: list[int], column_sums: list[int], seed: int
) -> list[list[int]]:
    """Sample a matrix with these row and column sums, as induced by a uniform permutation."""
    rng = random.Random(seed)
    capacities = list(column_sums)
    matrix = []
    for count in row_sums:
        row, remaining_capacity = [], sum(capacities)
        for shard, capacity in enumerate(capacities):
            remaining_capacity -= capacity
            row.append(sample_hypergeometric(capacity, remaining_capacity, count, rng))
            count -= row[-1]
            capacities[shard] -= row[-1]
        matrix.append(row)
    return matrix


def sample_hypergeometric(
    num_good: int, num_bad: int, num_draws: int, rng: random.Random
) -> int:
    """Sample the number of good items in `num_draws` draws without replacement.

    Supports populations (`num_good + num_bad`) of any size. Weights are computed by recurrence
    outward from the mode until they are negligible relative to the mode's weight.
    """

    def pmf_ratio(k: int) -> float:
        return (
            (num_good - k) * (num_draws - k) / ((k + 1) * (num_bad - num_draws + k + 1))
        )

    low = high = (num_draws + 1) * (num_good + 1) // (num_good + num_bad + 2)
    upper_weights, lower_weights = [1.0], [1.0]
    while high < min(num_good, num_draws) and upper_weights[-1] > 2**-60:
        upper_weights.append(upper_weights[-1] * pmf_ratio(high))
        high += 1
    while low > max(0, num_draws - num_bad) and lower_weights[-1] > 2**-60:
        low -= 1
        lower_weights.append(lower_weights[-1] / pmf_ratio(low))
    cum_weights = list(accumulate([*reversed(lower_weights), *upper_weights[1:]]))
    return low + bisect(
        cum_weights, rng.random() * cum_weights[-1], hi=len(cum_weights) - 1
    )


def _build_cell_offsets(spark: SparkSession, matrix: list[list[int]]) -> DataFrame:
    """Return the `partition`, `shard` and starting `rank` of each nonzero matrix cell."""
    matrix_rows = from_json(lit(json.dumps(matrix)), "array<array<bigint>>")
    cells_df = (
        spark.range(1)
        .select(posexplode(matrix_rows).alias("partition", "line"))
        .select("partition", posexplode("line").alias("shard", "count"))
    )
    running_total = F.sum("count").over(
        Window.partitionBy("partition").orderBy("shard")
    )
    return cells_df.filter(col("count") > 0).select(
        "partition", "shard", (running_total - col("count") + 1).alias("rank")
    )


def _compute_shard_boundaries(
    hashed_df: DataFrame, cell_offsets_df: DataFrame
) -> DataFrame:
    """For each partition, return the permutation hash at which each shard's rows start."""
    permutation_window = Window.partitionBy("partition").orderBy("first")
    return (
        hashed_df.select(
            "partition", "first", row_number().over(permutation_window).alias("rank")
        )
        .join(broadcast(cell_offsets_df), ["partition", "rank"])
        .groupBy("partition")
        .agg(collect_list(struct("shard", "first")).alias("cuts"))
    )


def _assign_shard() -> Column:
    return array_max(
        F.filter("cuts", lambda boundary: boundary["first"] <= col("first"))
    )["shard"]
