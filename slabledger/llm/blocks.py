"""Vectorized helpers for tokenizing blocks of text and counting tokens in Spark tasks."""

import ctypes
import os
import string
import sys
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

BLOCK_BYTES = 4 << 20
# Overhead added to each row's size, which keeps a block under 2**15 rows.
_ROW_BYTES = 256

Batches = Iterator[pa.RecordBatch]

SPACE_BYTES = b" \t\n\v\f\r"
LETTER_BYTES = string.ascii_letters.encode() + bytes(range(128, 256))
DIGIT_BYTES = string.digits.encode()


def build_byte_class_table(*classes: bytes) -> bytes:
    """Build the byte-to-class lookup table for `split`.

    Each class forms its own tokens. Bytes that belong to no class are delimiters.
    """
    table = bytearray(256)
    for class_id, members in enumerate(classes, start=1):
        for byte in members:
            table[byte] = class_id
    return bytes(table)


def all_bytes_except(excluded: bytes) -> bytes:
    """Return all byte values that are not in `excluded`."""
    return bytes(range(256)).translate(None, excluded)


class TokenizedBlock(NamedTuple):
    """Dictionary-encoded tokens of a block.

    The tokens of text i are `distinct[codes[bounds[i]:bounds[i + 1]]]`.
    """

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray


def add_package_to_worker_path(spark: SparkSession) -> None:
    """Add this package to the PYTHONPATH of Python workers that share the driver's filesystem.

    Other workers need the package installed or shipped with `--py-files`.
    """
    environment = spark.sparkContext.environment
    paths = [
        *environment.get("PYTHONPATH", "").split(os.pathsep),
        str(Path(__file__).parents[2]),
    ]
    environment["PYTHONPATH"] = os.pathsep.join(filter(None, dict.fromkeys(paths)))


def release_memory() -> None:
    """Release memory freed by Arrow and NumPy back to the operating system.

    Spark reuses Python workers, so each allocator would otherwise retain memory from earlier
    tasks that the other allocator cannot use.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(ctypes.c_size_t(0))


def map_batches(
    rows: DataFrame, function: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply a function from this package with `mapInArrow`, then release unused worker memory."""

    def map_and_release(batches: Batches) -> Batches:
        yield from function(batches)
        release_memory()

    add_package_to_worker_path(rows.sparkSession)
    return rows.mapInArrow(map_and_release, schema)


def split_block_ranges(row_sizes: pa.Array) -> Iterator[slice]:
    """Group whole rows into evenly sized slices of up to about `BLOCK_BYTES`."""
    end_offsets = np.cumsum(
        row_sizes.fill_null(0).to_numpy().astype(np.int64) + _ROW_BYTES
    )
    total_bytes = end_offsets.max(initial=0)
    target_bytes = total_bytes // (total_bytes // BLOCK_BYTES + 1) + 1
    boundaries = np.flatnonzero(np.diff(end_offsets // target_bytes)) + 1
    return (
        slice(start, end)
        for start, end in pairwise([0, *boundaries.tolist(), len(row_sizes)])
        if start < end
    )


def iter_text_blocks(batches: Iterable[pa.RecordBatch]) -> Batches:
    """Split record batches into blocks whose `text` column has a bounded size."""
    for batch in batches:
        for row_slice in split_block_ranges(pc.binary_length(batch["text"])):
            yield batch[row_slice]


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of `texts` and their offsets, treating nulls as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_utf8_buffers(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy string array from UTF-8 `data` and its `offsets`."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, buffers)


def split(texts: pa.Array, class_table: bytes) -> TokenizedBlock:
    """Tokenize texts into maximal runs of same-class bytes; see `build_byte_class_table`."""
    data, offsets = to_utf8_buffers(texts)
    class_ids = np.frombuffer(data.tobytes().translate(class_table), np.uint8)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = class_ids[1:] != class_ids[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    is_token = class_ids[boundaries[:-1]] != 0
    tokens = from_utf8_buffers(data, boundaries).filter(is_token).dictionary_encode()
    token_offsets = np.searchsorted(boundaries[:-1][is_token], offsets)
    return TokenizedBlock(tokens.dictionary, tokens.indices.to_numpy(), token_offsets)


def count_tokens(texts_df: DataFrame, class_table: bytes) -> DataFrame:
    """Return each distinct `token` in the `text` column with its `count`."""

    def count_block_tokens(batches: Batches) -> Batches:
        for block in iter_text_blocks(batches):
            tokens = split(block["text"], class_table)
            counts = np.bincount(tokens.codes, minlength=len(tokens.distinct))
            yield pa.record_batch(
                {"token": tokens.distinct.cast(pa.string()), "count": counts}
            )

    partial_counts_df = map_batches(
        texts_df.select("text"), count_block_tokens, "token string, count long"
    )
    return partial_counts_df.groupBy("token").agg(F.sum("count").alias("count"))


def collect_top_tokens(counts: DataFrame, limit: int) -> dict[str, int]:
    """Collect the top `limit` tokens from the output of `count_tokens`, most frequent first."""
    top_tokens = counts.orderBy(desc("count"), "token").limit(limit).toArrow()
    return dict(
        zip(
            top_tokens["token"].to_pylist(),
            top_tokens["count"].to_pylist(),
            strict=True,
        )
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(sorted_values), bool)
    is_start[1:] = sorted_values[1:] != sorted_values[:-1]
    return np.flatnonzero(is_start)


def count_by_key(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and the count for each key."""
    keys = np.sort(keys)
    starts = find_run_starts(keys)
    return keys[starts], np.diff(starts, append=len(keys))


def sum_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and the sum of the values for each key."""
    order = np.argsort(keys)
    starts = find_run_starts(keys[order])
    return keys[order[starts]], np.add.reduceat(values[order], starts)
