"""Skew-resistant deduplication, lookup joins and filtering by key."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit, struct, when, xxhash64

from slabledger.functions.aggregates import count_by_value

# About 100 MB when broadcast. At full capacity, the false positive rate is 15%.
BLOOM_FILTER_WORDS = 2**21
_KEYS_PER_WORD = 16

# Sort column for the files of a hashed table. Holds Spark's `hash` of the key.
KEY_HASH_COLUMN = "_key_hash"
# Up to this many keys are pushed down, in IN lists of ten so that Parquet compares each value.
_MAX_PUSHDOWN_KEYS = 1000
_KEYS_PER_IN_LIST = 10


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row for each key, sorted by `order_by` with nulls first.

    Uses an aggregate, so each task shuffles at most one row per key.
    """
    return _deduplicate_by_key(df, keys, order_by, "min_by")


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row for each key, sorted by `order_by` with nulls first."""
    return _deduplicate_by_key(df, keys, order_by, "max_by")


def _deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], agg_func: str
) -> DataFrame:
    value_columns = ", ".join(name for name in df.columns if name not in keys)
    selected_row = expr(
        f"{agg_func}(struct({value_columns}), struct({', '.join(order_by)})) AS _row"
    )
    return df.groupBy(*keys).agg(selected_row).selectExpr(*keys, "_row.*")


def counts_per_key(keys: Sequence[str], **inputs: DataFrame) -> DataFrame:
    """Count rows per key across all inputs, with one count column named after each input."""
    labelled_dfs = [
        df.select(*keys, lit(name).alias("_input")) for name, df in inputs.items()
    ]
    return (
        reduce(DataFrame.unionByName, labelled_dfs)
        .groupBy(*keys)
        .agg(*count_by_value("_input", inputs))
    )


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Null-safe join of a possibly skewed `df` to `lookup_df`, which has one row per key.

    Adaptive query execution splits a skewed partition only if both join sides come directly from a
    shuffle, which is not the case for a table just grouped by the same keys. Null-safe join keys are
    partitioned differently from any groupBy before or after the join, so Spark can still split.
    """
    key_aliases = {key: f"_table_{key}" for key in keys}
    join_condition = expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    )
    return df.join(lookup_df.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def lookup_join_non_null(
    df: DataFrame, lookup_df: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Left `lookup_join` where null keys never match and are salted by `spread_by` to avoid skew."""
    salt = when(col(key).isNull(), xxhash64(spread_by))
    df = df.withColumn("_key", struct(key, salt.alias("spread")))
    lookup_df = lookup_df.withColumn(
        "_key", struct(key, lit(None).cast("long").alias("spread"))
    )
    return lookup_join(df, lookup_df.drop(key), ["_key"]).drop("_key")


def prefilter_by_keys(
    table_df: DataFrame,
    batch_df: DataFrame,
    key: str,
    num_words: int = BLOOM_FILTER_WORDS,
    size: int | None = None,
) -> DataFrame:
    """Filter a large `table_df` to rows whose `key` is in `batch_df`, allowing false positives.

    A daily run or micro-batch is much smaller than the table, so most of the table need not be
    shuffled for the join. The batch's keys are added to a Bloom filter (three bits per key in one
    64-bit word), which is broadcast to the scan and has at most `num_words` rows. The batch is
    counted first unless `size` is given. If it exceeds the filter's capacity, all rows are passed
    on to the downstream exact join.
    """
    if (batch_df.count() if size is None else size) > num_words * _KEYS_PER_WORD:
        return table_df
    key_hash = f"xxhash64({key})"
    word_index = f"pmod({key_hash} >> 18, {num_words})"
    bitmask = " | ".join(
        f"shiftleft(1L, int(({key_hash} >> {shift}) & 63))" for shift in (0, 6, 12)
    )
    bloom_df = batch_df.groupBy(expr(f"{word_index} AS _word")).agg(
        expr(f"bit_or({bitmask}) AS _bits")
    )
    might_contain = expr(f"{word_index} = _word AND (({bitmask}) & ~_bits) = 0")
    return table_df.join(broadcast(bloom_df), might_contain, "left_semi")


def estimate_filter_size(batch_df: DataFrame, at_most: int | None = None) -> int:
    """Return a `size` for `prefilter_by_keys`, skipping the count if `at_most` rows fit the filter."""
    within_capacity = (
        at_most is not None and at_most <= BLOOM_FILTER_WORDS * _KEYS_PER_WORD
    )
    return at_most if within_capacity else batch_df.count()


def build_key_filter(
    batch_df: DataFrame, key: str, size: int | None = None
) -> Callable[[DataFrame], DataFrame]:
    """Build a filter like `prefilter_by_keys` for scans sorted by `KEY_HASH_COLUMN`.

    Small batches use predicate pushdown, so only a few Parquet pages are read.
    """
    size = batch_df.count() if size is None else size
    if size > _MAX_PUSHDOWN_KEYS:
        return lambda scan_df: prefilter_by_keys(scan_df, batch_df, key, size=size)
    hashes = [str(value) for (value,) in set(batch_df.select(F.hash(key)).collect())]
    in_lists = (
        hashes[i : i + _KEYS_PER_IN_LIST]
        for i in range(0, len(hashes), _KEYS_PER_IN_LIST)
    )
    condition = " OR ".join(
        f"{KEY_HASH_COLUMN} IN ({', '.join(values)})" for values in in_lists
    )
    return lambda scan_df: scan_df.filter(condition or "false")
