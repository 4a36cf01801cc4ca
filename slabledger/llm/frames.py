"""DataFrame helpers shared by the corpus operators."""

import operator
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, nullif, struct

from slabledger.llm.blocks import BLOCK_BYTES
from slabledger.operators.keys import lookup_join, prefilter_by_keys
from slabledger.session import overridden, shared_folder, stage_as_parquet
from slabledger.sources import files

Writer = Callable[[DataFrame], DataFrame]

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"

# Replaces a null `doc_id` in join keys and NumPy arrays.
_NULL_ID_SENTINEL = -(2**63)
# Maximum number of ids to broadcast (about 50 MB).
_BROADCAST_IDS = 1_000_000
_STEP_SPARK_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Each Arrow batch has several off-heap copies, in both the JVM and the Python worker.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(BLOCK_BYTES * 7 // 4),
}


def written(rows: DataFrame) -> DataFrame:
    """Stage `rows` as Parquet in shared storage, clean up its shuffle files, and read it back."""
    with overridden(rows.sparkSession, _STEP_SPARK_CONF):
        return stage_as_parquet(rows)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Writer]:
    """Yield a writer like `written` whose tables are deleted when the context exits."""
    with files.temporary_folder(spark, shared_folder(spark)) as temp_dir:

        def write(rows: DataFrame) -> DataFrame:
            path = f"{temp_dir}/{uuid.uuid4().hex}"
            with overridden(spark, _STEP_SPARK_CONF):
                rows.write.parquet(path)
            return spark.read.schema(rows.schema).parquet(path)

        yield write


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by the empty string."""
    return coalesce(col("text"), lit(""))


def doc_key() -> Column:
    """Return `doc_id` as a null-safe bigint join key, with null mapped to a sentinel."""
    return coalesce(col("doc_id").cast("long"), lit(_NULL_ID_SENTINEL))


def doc_key_to_id(key: str | Column) -> Column:
    """Convert a `doc_key` back to its nullable `doc_id`."""
    return nullif(key, lit(_NULL_ID_SENTINEL))


def select_doc_texts(docs: DataFrame) -> DataFrame:
    """Project `docs` to non-null `doc` and `text` columns."""
    return docs.select(doc_key().alias("doc"), text_or_empty().alias("text"))


def row_as_struct(rows: DataFrame) -> Column:
    """Pack all columns into a struct to avoid name collisions with intermediate columns."""
    return struct(rows["*"])


def filter_by_doc_ids(
    docs: DataFrame, ids_df: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Keep the rows of `docs` whose `doc_id` is in `ids_df`, or drop them with `left_anti`.

    Counts the ids and broadcasts them if there are few enough, to avoid shuffling the text.
    """
    keys_df = ids_df.select(doc_key().alias("doc"))
    keyed_docs = docs.select(doc_key().alias("doc"), row_as_struct(docs).alias("row"))
    if keys_df.count() <= _BROADCAST_IDS:
        keys_df = broadcast(keys_df)
    elif how == "left_semi":
        keyed_docs = prefilter_by_keys(keyed_docs, keys_df, "doc")
    return keyed_docs.join(keys_df, "doc", how).select("row.*")


def with_running_aggregate(
    rows: DataFrame,
    keys: Sequence[str],
    bucket_col: str,
    order_cols: Sequence[str],
    values: Mapping[str, Column],
    agg_func: Callable[[Column], Column] = F.sum,
    merge_func: Callable[[Column, Column], Column] = operator.add,
) -> DataFrame:
    """Add a per-group running aggregate of the integer `values`, including the current row.

    Each group is ordered by `bucket_col`, then `order_cols`. One window runs within each bucket and
    another over the bucket totals, so no task processes an entire group. `merge_func` combines two
    partial results of `agg_func`.
    """
    start = Window.unboundedPreceding
    prior_buckets = Window.partitionBy(*keys).orderBy(bucket_col).rowsBetween(start, -1)
    within_bucket = (
        Window.partitionBy(*keys, bucket_col)
        .orderBy(*order_cols)
        .rowsBetween(start, Window.currentRow)
    )
    bucket_totals = rows.groupBy(*keys, bucket_col).agg(
        *(agg_func(value).alias(name) for name, value in values.items())
    )
    bucket_offsets = bucket_totals.withColumns(
        {
            name: coalesce(agg_func(col(name)).over(prior_buckets), lit(0))
            for name in values
        }
    )
    return lookup_join(rows, bucket_offsets, [*keys, bucket_col], "inner").withColumns(
        {
            name: merge_func(col(name), agg_func(value).over(within_bucket))
            for name, value in values.items()
        }
    )
