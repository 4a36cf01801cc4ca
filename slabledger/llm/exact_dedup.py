"""Exact deduplication using an extendible hash index (Fagin et al., 1979) on shared storage.

Texts are duplicates if they are identical after removing ASCII whitespace; null is treated as
empty. Each duplicate group keeps the text with the most code points, with ties broken by the
smallest `doc_id`.

A text's key is the leading bits of its SHA-256. The directory maps the first `depth` bits of a key
to a bucket, which covers one key range, and doubles whenever an overflowing bucket has only one
slot. A single task processes each bucket: it compares the rows' bytes, chains distinct texts that
collide on a key, and writes the bucket in key order. Rows with a unique key need no comparison, so
only texts that share a key are shuffled or stored. Each row then looks up its entry through the
directory.

Every row is counted, so repeated rows are duplicates of each other. Null is a valid id and sorts
first. Other columns are ignored, and empty input produces an empty result. No Python code runs on
the executors.
"""

import math
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    ceil,
    coalesce,
    col,
    concat_ws,
    conv,
    count,
    explode,
    expr,
    least,
    length,
    lit,
    min_by,
    pmod,
    regexp_replace,
    row_number,
    sequence,
    sha2,
    shiftright,
    struct,
    substring,
    xxhash64,
)

from slabledger.llm.frames import (
    WHITESPACE_PATTERN,
    doc_key_to_id,
    doc_key,
    select_doc_texts,
    text_or_empty,
    row_as_struct,
    written,
)
from slabledger.operators.keys import lookup_join, prefilter_by_keys

KEY_BITS = 60
BUCKET_BYTES = 4 << 20
# The directory is broadcast at one byte per slot. Buckets at this depth grow instead of splitting.
MAX_DEPTH = 20
_ENTRY_BYTES = 64
# Rows that share a key are salted to probe the index in groups of about this many bytes.
_PROBE_BYTES = 128 << 10
_TEXT_KEY_COLUMNS = ("key", "bytes", "text_sha256", "portions")


@dataclass(frozen=True)
class HashDirectory:
    """Extendible hash directory.

    Slot i covers the keys with bit prefix i and points to a bucket of depth `local_depths[i]`.
    """

    local_depths: bytes

    @property
    def depth(self) -> int:
        """Global depth: the number of leading key bits used to select a slot."""
        return len(self.local_depths).bit_length() - 1

    def bucket(self, key: Column) -> Column:
        """Return the first slot of the bucket that contains `key`."""
        slot = shiftright(key, KEY_BITS - self.depth).cast("int")
        local_depth = F.ascii(
            substring(lit(self.local_depths), slot + 1, 1).cast("string")
        )
        return slot - slot % call_function(
            "shiftleft", lit(1), self.depth - local_depth
        )


def build_directory(range_sizes: list[int], capacity: int) -> HashDirectory:
    """Split buckets until each fits within `capacity` or covers a single key range.

    `range_sizes` holds the size in bytes of each equal-width key range. Its length must be a power
    of two.
    """
    prefix_sums = [0, *accumulate(range_sizes)]
    depths, slot = bytearray(1), 0
    while slot < len(depths):
        num_slots = len(depths) >> depths[slot]
        ranges_per_slot = len(range_sizes) // len(depths)
        bucket_size = (
            prefix_sums[(slot + num_slots) * ranges_per_slot]
            - prefix_sums[slot * ranges_per_slot]
        )
        if bucket_size <= capacity or num_slots * ranges_per_slot == 1:
            slot += num_slots
        elif num_slots == 1:
            depths, slot = (
                bytearray(depth for depth in depths for _ in range(2)),
                2 * slot,
            )
        else:
            depths[slot : slot + num_slots] = [depths[slot] + 1] * num_slots
    return HashDirectory(bytes(depths))


@dataclass(frozen=True)
class HashIndex:
    """Hash index over a corpus. Both DataFrames are materialized on shared storage.

    `entries` has one row per distinct text: `bucket`, `key`, `link` (its position in the key's
    collision chain), `keeper` (the retained document), `group_size` and, if several rows share the
    key, `bytes`. `rival_rows` holds the rows that share a key with another row.
    """

    directory: HashDirectory
    entries: DataFrame
    rival_rows: DataFrame


def build_index(
    docs_df: DataFrame, bucket_bytes: int = BUCKET_BYTES, key_bits: int = KEY_BITS
) -> HashIndex:
    """Index all texts. Fewer `key_bits` lengthen the collision chains but do not affect results."""
    if not 0 < key_bits <= KEY_BITS:
        raise ValueError(f"key_bits must be between 1 and {KEY_BITS}")
    texts_df = select_doc_texts(docs_df)
    keys_df = written(_with_hash_key(texts_df, key_bits).drop("bytes"))
    duplicate_keys_df = (
        keys_df.groupBy("key")
        .agg(count("*").alias("rows"), F.sum(col("size") + _ENTRY_BYTES).alias("load"))
        .filter(col("rows") > 1)
    )
    keys_df = written(lookup_join(keys_df, duplicate_keys_df, ["key"]))
    unique_rows_df = keys_df.filter(col("rows").isNull())

    num_salts = least("rows", ceil(col("load") / _PROBE_BYTES)).alias("portions")
    colliding_docs_df = keys_df.filter(col("rows").isNotNull()).select(
        "doc", "key", num_salts
    )
    prefiltered_df = _with_hash_key(
        prefilter_by_keys(texts_df, colliding_docs_df, "doc"), key_bits
    )
    colliding_rows_df = written(
        lookup_join(
            prefiltered_df, colliding_docs_df.distinct(), ["doc", "key"], "inner"
        )
    )

    directory = _build_directory_from_keys(keys_df, bucket_bytes)
    candidates_df = _build_candidate_entries(
        unique_rows_df, colliding_rows_df
    ).withColumn("bucket", directory.bucket(col("key")))
    chain_window = Window.partitionBy("bucket", "key").orderBy("keeper", "bytes")
    entries_df = _merged(candidates_df.repartition("bucket"), "bucket")
    entries_df = entries_df.withColumn("link", row_number().over(chain_window) - 1)
    return HashIndex(directory, written(entries_df), colliding_rows_df)


def find_duplicate_groups(index: HashIndex) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept`, `text_sha256` and `n_chars` for each row.

    The digest is computed on the normalized text. All repeats of the retained row are marked
    `kept`.
    """
    salted_entries_df = index.entries.filter(col("bytes").isNotNull()).select(
        explode(sequence(lit(0), col("portions") - 1)).alias("portion"),
        *("bucket", "key", "bytes", "keeper", "keeper_chars", "group_size"),
    )
    probe_cols = {
        "bucket": index.directory.bucket(col("key")),
        "portion": pmod(xxhash64("doc"), col("portions")),
    }
    colliding_rows_df = index.rival_rows.withColumns(probe_cols).join(
        salted_entries_df, ["bucket", "key", "portion", "bytes"]
    )
    unique_rows_df = index.entries.filter(col("bytes").isNull())
    unique_rows_df = unique_rows_df.withColumns(
        {"doc": col("keeper"), "n_chars": col("keeper_chars")}
    )
    rows_df = colliding_rows_df.unionByName(unique_rows_df, allowMissingColumns=True)
    return rows_df.select(
        doc_key_to_id("doc").alias("doc_id"),
        doc_key_to_id("keeper").alias("keep_id"),
        "group_size",
        expr("doc = keeper AND n_chars = keeper_chars").alias("kept"),
        "text_sha256",
        "n_chars",
    )


def drop_exact_duplicates(docs_df: DataFrame) -> DataFrame:
    """Return exactly one row per distinct text, preserving all input columns."""
    text = text_or_empty()
    row_key = concat_ws(":", doc_key(), length(text), sha2(_normalize_text(text), 256))
    keyed_df = docs_df.select(
        row_key.alias("identity"), row_as_struct(docs_df).alias("row")
    )
    retained_df = find_duplicate_groups(build_index(docs_df)).filter("kept")
    retained_df = retained_df.select(
        concat_ws(":", doc_key(), "n_chars", "text_sha256").alias("identity")
    )
    return (
        keyed_df.dropDuplicates(["identity"])
        .join(retained_df, "identity", "left_semi")
        .select("row.*")
    )


def _normalize_text(text: Column) -> Column:
    return regexp_replace(text, WHITESPACE_PATTERN, "").cast("binary")


def _with_hash_key(texts_df: DataFrame, key_bits: int) -> DataFrame:
    hash_prefix = conv(substring("text_sha256", 1, KEY_BITS // 4), 16, 10).cast("long")
    return (
        texts_df.select(
            "doc",
            length("text").cast("long").alias("n_chars"),
            _normalize_text(col("text")).alias("bytes"),
        )
        .withColumns(
            {"size": length("bytes").cast("long"), "text_sha256": sha2("bytes", 256)}
        )
        .withColumn("key", hash_prefix.bitwiseAND(-1 << KEY_BITS - key_bits))
    )


def _build_directory_from_keys(keys_df: DataFrame, bucket_bytes: int) -> HashDirectory:
    """Build the directory from the estimated size of each key range.

    Duplicates take no extra space in the index, so each row counts as its fraction of one entry.
    """
    bytes_per_row = (col("size") + _ENTRY_BYTES) / col("rows")
    estimated_bytes = ceil(F.sum(coalesce(bytes_per_row, lit(_ENTRY_BYTES))))
    num_buckets = math.ceil(
        (keys_df.agg(estimated_bytes).first()[0] or 0) / bucket_bytes
    )
    depth = min(MAX_DEPTH, num_buckets.bit_length() + 3)
    range_sizes = [0] * 2**depth
    for slot, size in (
        keys_df.groupBy(shiftright("key", KEY_BITS - depth))
        .agg(estimated_bytes)
        .collect()
    ):
        range_sizes[slot] = size
    return build_directory(range_sizes, bucket_bytes)


def _build_candidate_entries(
    unique_rows_df: DataFrame, colliding_rows_df: DataFrame
) -> DataFrame:
    """Convert each row to an index entry, pre-aggregating hot keys to avoid skewed bucket tasks."""
    entries_df = colliding_rows_df.unionByName(
        unique_rows_df, allowMissingColumns=True
    ).selectExpr(
        *_TEXT_KEY_COLUMNS,
        "doc AS keeper",
        "n_chars AS keeper_chars",
        "1L AS group_size",
    )
    is_hot_key = coalesce(col("portions") > 1, lit(False))
    return _merged(entries_df.filter(is_hot_key)).union(entries_df.filter(~is_hot_key))


def _merged(entries_df: DataFrame, *group_cols: str) -> DataFrame:
    """Merge entries with identical normalized text into a single entry."""
    return entries_df.groupBy(*group_cols, *_TEXT_KEY_COLUMNS).agg(
        min_by("keeper", struct(-col("keeper_chars"), "keeper")).alias("keeper"),
        F.max("keeper_chars").alias("keeper_chars"),
        F.sum("group_size").alias("group_size"),
    )
