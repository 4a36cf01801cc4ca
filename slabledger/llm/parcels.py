"""Shuffle integer columns as batched binary payloads instead of row by row.

Shuffling one row per n-gram costs about twenty bytes and a microsecond per row. A payload (the
`parcel` column) holds everything that one block of texts sends to one shard. Large payloads are
compressed to little more than the entropy of their values. Small payloads, which occur with very
many shards, stay uncompressed and are split and concatenated in bulk, so the cost per n-gram never
exceeds that of a row-wise shuffle.
"""

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from slabledger.llm import blocks
from slabledger.llm.blocks import Batches
from slabledger.session import get_shuffle_partitions

SCHEMA = "shard int, kind int, packed boolean, parcel binary"
MIN_SHARDS = 32

_MIN_ROWS_TO_COMPRESS = 256
# Use one task per shard up to this many shards, even if the session has fewer shuffle partitions.
_OWN_TASKS = 256


def encode_by_shard(
    shards: np.ndarray, kind: int, *columns: np.ndarray
) -> pa.RecordBatch:
    """Encode the columns as one `SCHEMA` row per distinct shard, sorted by shard."""
    order = np.argsort(
        shards.astype(np.min_scalar_type(shards.max(initial=0))), kind="stable"
    )
    starts = blocks.find_run_starts(shards[order])
    lengths = np.diff(starts, append=len(order))
    is_compressed = lengths >= _MIN_ROWS_TO_COMPRESS

    raw_indices = order[blocks.concat_ranges(starts, lengths * ~is_compressed)]
    raw_bytes = (
        np.stack([column[raw_indices] for column in columns], axis=1)
        .astype("<i8")
        .tobytes()
    )
    raw_payloads = blocks.from_utf8_buffers(
        raw_bytes,
        blocks.lengths_to_offsets(lengths * ~is_compressed) * 8 * len(columns),
    )
    shard_indices = (
        order[start : start + n]
        for start, n in np.stack([starts, lengths]).T[is_compressed]
    )
    compressed_payloads = pa.array(
        [
            _compress([column[indices] for column in columns])
            for indices in shard_indices
        ],
        pa.binary(),
    )
    return pa.record_batch(
        {
            "shard": shards[order[starts]].astype(np.int32),
            "kind": np.full(len(starts), kind, np.int32),
            "packed": is_compressed,
            "parcel": pc.replace_with_mask(
                raw_payloads.cast(pa.binary()),
                pa.array(is_compressed),
                compressed_payloads,
            ),
        }
    )


def decode_payloads(
    batches: Iterable[pa.RecordBatch], kind: int, num_columns: int
) -> np.ndarray:
    """Decode all payloads of `kind`, in any order, into an int64 matrix with one row per column."""
    chunks = [np.empty((num_columns, 0), np.int64)]
    for batch in batches:
        batch = batch.filter(pc.equal(batch["kind"], kind))
        raw_bytes, _ = blocks.to_utf8_buffers(
            batch["parcel"].filter(pc.invert(batch["packed"]))
        )
        chunks.append(np.frombuffer(raw_bytes, "<i8").reshape(-1, num_columns).T)
        chunks += map(_decompress, batch["parcel"].filter(batch["packed"]).to_pylist())
    return np.concatenate(chunks, axis=1)


def repartition_by_shard(rows: DataFrame, shards: int) -> DataFrame:
    """Repartition by a new `task` column. Unlike hash partitioning, this spreads shards evenly."""
    num_tasks = min(shards, max(get_shuffle_partitions(rows.sparkSession), _OWN_TASKS))
    return rows.withColumn("task", col("shard") % num_tasks).repartitionById(
        num_tasks, "task"
    )


def reduce_shards(
    rows: DataFrame, shards: int, function: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply `function` to all rows of each shard. The caller must bound the shard size."""

    def reduce_and_release(shard: pa.Table) -> pa.Table:
        reduced = function(shard)
        blocks.release_memory()
        return reduced

    blocks.add_package_to_worker_path(rows.sparkSession)
    return (
        repartition_by_shard(rows, shards)
        .groupBy("task", "shard")
        .applyInArrow(reduce_and_release, schema)
    )


def group_by_shard_and_kind(
    batches: Batches,
) -> Iterable[tuple[int, int, pa.RecordBatch]]:
    """Split sorted payloads into runs of one shard and kind, each small enough to decode.

    A compressed payload counts as a full block, since repetitive text can expand enormously.
    """
    for batch in batches:
        shards = batch["shard"].to_numpy()
        kinds = batch["kind"].to_numpy()
        starts = blocks.find_run_starts(shards.astype(np.int64) << 32 | kinds).tolist()
        for start, end in zip(starts, [*starts[1:], len(batch)], strict=False):
            run = batch[start:end]
            sizes = pc.if_else(
                run["packed"], blocks.BLOCK_BYTES, pc.binary_length(run["parcel"])
            )
            for rows in blocks.split_block_ranges(sizes):
                yield shards[start], kinds[start], run[rows]


def _compress(columns: list[np.ndarray]) -> bytes:
    """Compress each column one byte plane at a time, omitting leading zero bytes."""
    uint_columns = [
        np.ascontiguousarray(column, "<i8").view("<u8") for column in columns
    ]
    widths = [
        max(1, (int(column.max(initial=0)).bit_length() + 7) // 8)
        for column in uint_columns
    ]
    compressor = zstandard.ZstdCompressor(level=1).compressobj(
        size=sum(widths) * len(uint_columns[0])
    )
    chunks = [bytes([len(widths), *widths])]
    for column, width in zip(uint_columns, widths, strict=True):
        for plane in range(width):
            chunks.append(
                compressor.compress(column.view(np.uint8)[plane::8].copy().data)
            )
            chunks.append(compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
    return b"".join([*chunks, compressor.flush()])


def _decompress(parcel: bytes) -> np.ndarray:
    widths = list(parcel[1 : 1 + parcel[0]])
    data = np.frombuffer(zstandard.decompress(parcel[1 + parcel[0] :]), np.uint8)
    planes = iter(data.reshape(sum(widths), len(data) // sum(widths)))
    columns = np.zeros((len(widths), len(data) // sum(widths)), "<i8")
    for column, width in zip(columns, widths, strict=True):
        for plane in range(width):
            column.view(np.uint8)[plane::8] = next(planes)
    return columns
