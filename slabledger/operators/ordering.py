"""`row_number` and `lag` for groups too large for one task.

A window function sends a whole group to one task. These operators first range-partition the rows
evenly by the group keys and sort order, then run the window within each partition. A group that
spans several partitions gets its offset or previous row from a broadcast table with at most one
row per partition.

`order_by` must be unique within a group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lag,
    lead,
    lit,
    max_by,
    spark_partition_id,
    struct,
)

from slabledger.operators.keys import lookup_join
from slabledger.session import checkpoint_df


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    output_column: str,
) -> DataFrame:
    """Add a 1-based bigint row number within each group, or across all rows if `keys` is empty."""
    partitioned_df = _range_partition(df, keys, order_by)
    partition_keys = ["_slice", *keys]
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Only the first group in a partition can have rows in earlier partitions.
    offsets_df = (
        partitioned_df.groupBy(*partition_keys)
        .count()
        .select(*partition_keys, F.sum("count").over(preceding_window).alias("_offset"))
        .filter(col("_offset").isNotNull())
    )
    local_row_number = F.row_number().over(
        Window.partitionBy(*partition_keys).orderBy(*order_by)
    )
    row_number = local_row_number + coalesce("_offset", lit(0))
    return lookup_join(partitioned_df, broadcast(offsets_df), partition_keys).select(
        *df.columns, row_number.alias(output_column)
    )


def with_previous_row(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_columns: Sequence[str],
) -> DataFrame:
    """Add a `previous` struct with the prior row's `value_columns`, null for a group's first row."""
    partitioned_df = _range_partition(df, keys, order_by)
    partition_keys = ["_slice", *keys]
    last_row = struct(*keys, struct(*value_columns).alias("_carried"))
    boundary_df = (
        partitioned_df.groupBy("_slice")
        .agg(max_by(last_row, struct(*keys, *order_by)).alias("_last"))
        .select("_slice", "_last.*")
    )
    non_empty_partitions = Window.orderBy("_slice")
    boundary_df = boundary_df.withColumn(
        "_slice", lead("_slice").over(non_empty_partitions)
    )
    local_lag = lag(struct(*value_columns)).over(
        Window.partitionBy(*partition_keys).orderBy(*order_by)
    )
    previous = coalesce(local_lag, "_carried").alias("previous")
    return lookup_join(partitioned_df, broadcast(boundary_df), partition_keys).select(
        *df.columns, previous
    )


def _range_partition(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Range-partition `df` and add the partition ID as `_slice`.

    Range boundaries are sampled, so the result is checkpointed to keep the IDs stable.
    """
    partitioned_df = df.repartitionByRange(*keys, *order_by)
    return checkpoint_df(partitioned_df.withColumn("_slice", spark_partition_id()))
