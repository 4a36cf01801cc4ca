"""Build sets of hashed word shingles and count the shingles shared with other documents."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by, octet_length, struct, xxhash64

from slabledger.llm import blocks, parcels
from slabledger.llm.blocks import Batches
from slabledger.llm.frames import text_or_empty

# About three million shingles of prose.
TEXT_BYTES_PER_SHARD = 20 << 20

_WORD_BYTE_CLASSES = blocks.build_byte_class_table(
    blocks.all_bytes_except(blocks.SPACE_BYTES)
)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Payload types: set metadata, shingles found in only one document of a block, shingles found in
# several, and per-document counts of those repeated shingles.
_SETS, _ALONE, _REPEATED, _TALLIES = range(4)
_SET_METADATA_COLUMNS = ["doc", "rank", "size", "low", "high"]


def hash_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of each text's sorted, distinct 64-bit shingle hashes, and offsets."""
    tokens = blocks.split(pc.ascii_lower(texts), _WORD_BYTE_CLASSES)
    words = tokens.distinct.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
    )
    lengths = np.diff(tokens.bounds)
    # Zero-pad each text so that one with fewer than `width` words still yields a single shingle.
    starts = blocks.lengths_to_offsets(lengths + width)
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[blocks.concat_ranges(starts[:-1], lengths)] = word_hashes[tokens.codes]
    window_hashes = np.zeros(starts[-1], np.uint64)
    for i in range(width):
        window_hashes ^= window_hashes >> np.uint64(29)
        window_hashes *= _HASH_MULTIPLIER
        window_hashes += padded[i : i + len(window_hashes)]

    counts = np.maximum(lengths - width + 1, lengths > 0)
    hashes = window_hashes[blocks.concat_ranges(starts[:-1], counts)].view(np.int64)
    offsets = blocks.lengths_to_offsets(counts)
    for text_hashes in np.split(hashes, offsets[1:-1]):
        text_hashes.sort()
    is_new = np.ones(len(hashes) + 1, bool)
    is_new[1:-1] = hashes[1:] != hashes[:-1]
    is_new[offsets] = True
    distinct_indices = np.flatnonzero(is_new[:-1])
    return hashes[distinct_indices], np.searchsorted(distinct_indices, offsets)


def build_shingle_sets(texts: DataFrame, width: int) -> DataFrame:
    """Convert (`doc`, `text`) rows to (`doc`, `shingles`) rows."""

    def shingle_batches(batches: Batches) -> Batches:
        for block in blocks.iter_text_blocks(batches):
            hashes, offsets = hash_shingle_sets(block["text"], width)
            shingle_sets = pa.ListArray.from_arrays(offsets.astype(np.int32), hashes)
            yield pa.record_batch({"doc": block["doc"], "shingles": shingle_sets})

    return blocks.map_batches(texts, shingle_batches, "doc long, shingles array<long>")


def text_rank() -> Column:
    """Return a tiebreaker for texts with the same id; the highest rank represents the document."""
    return xxhash64(text_or_empty())


def summarize_shingle_sets(texts: DataFrame, width: int) -> DataFrame:
    """Return each `doc` with its shingle set's `size`, `digest` and `shared` shingle count.

    The input has `doc` and `text` columns. A shingle is shared if it also occurs in another row.
    Each block emits each of its shingles once, so even one found in a third of all texts causes no
    skew. Within a shard, shingles are identified by only 32 bits, so collisions can overcount
    `shared` by about 0.1% but never undercount it.
    """
    text_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    num_shards = max(parcels.MIN_SHARDS, math.ceil(text_bytes / TEXT_BYTES_PER_SHARD))

    def emit_payloads(batches: Batches) -> Batches:
        for block in blocks.iter_text_blocks(batches):
            hashes, offsets = hash_shingle_sets(block["text"], width)
            doc_ids = block["doc"].to_numpy()
            sizes = np.diff(offsets)
            digests = b"".join(
                map(xxhash.xxh3_128_digest, np.split(hashes, offsets[1:-1]))
            )
            digest_halves = np.frombuffer(digests, np.int64).reshape(-1, 2).T
            rank = block["rank"].to_numpy()
            yield parcels.encode_by_shard(
                doc_ids % num_shards, _SETS, doc_ids, rank, sizes, *digest_halves
            )
            yield from _build_shingle_payloads(doc_ids, sizes, hashes, num_shards)

    payloads_df = blocks.map_batches(
        texts.withColumn("rank", text_rank()), emit_payloads, parcels.SCHEMA
    )
    schema = ", ".join(f"{name} long" for name in [*_SET_METADATA_COLUMNS, "shared"])
    metadata_aggs = (
        max_by(name, "rank").alias(name) for name in ("size", "low", "high")
    )
    return (
        parcels.reduce_shards(payloads_df, num_shards, _count_shared_shingles, schema)
        .groupBy("doc")
        .agg(*metadata_aggs, F.sum("shared").alias("shared"))
        .select("doc", "size", struct("low", "high").alias("digest"), "shared")
    )


def _build_shingle_payloads(
    doc_ids: np.ndarray, sizes: np.ndarray, hashes: np.ndarray, num_shards: int
) -> Batches:
    """Route all data for a shingle to its shard, so task retries can use other block boundaries."""
    row_indices = np.repeat(np.arange(len(doc_ids)), sizes)
    is_repeated = _duplicate_mask(hashes)
    singletons = hashes[~is_repeated]
    singleton_docs = doc_ids[row_indices[~is_repeated]]
    repeated = hashes[is_repeated]
    yield parcels.encode_by_shard(
        (singletons >> 32) % num_shards, _ALONE, singletons & 0xFFFFFFFF, singleton_docs
    )
    shard_row_keys, counts = blocks.count_by_key(
        (repeated >> 32) % num_shards * len(doc_ids) + row_indices[is_repeated]
    )
    yield parcels.encode_by_shard(
        shard_row_keys // len(doc_ids),
        _TALLIES,
        doc_ids[shard_row_keys % len(doc_ids)],
        counts,
    )
    repeated, _ = blocks.count_by_key(repeated)
    yield parcels.encode_by_shard(
        (repeated >> 32) % num_shards, _REPEATED, repeated & 0xFFFFFFFF
    )


def _count_shared_shingles(table: pa.Table) -> pa.Table:
    """Count each document's shared shingles in this shard and pass the set metadata through."""
    batches = table.to_batches()
    metadata = parcels.decode_payloads(batches, _SETS, len(_SET_METADATA_COLUMNS))
    singletons, singleton_docs = parcels.decode_payloads(batches, _ALONE, 2)
    (repeated,) = parcels.decode_payloads(batches, _REPEATED, 1)
    hashes = np.concatenate([singletons, repeated], dtype=np.uint32, casting="unsafe")
    matched_docs = singleton_docs[_duplicate_mask(hashes)[: len(singletons)]]
    partial_counts = parcels.decode_payloads(batches, _TALLIES, 2)
    shared_counts = pa.table(
        blocks.sum_by_key(
            *np.hstack([partial_counts, blocks.count_by_key(matched_docs)])
        ),
        ["doc", "shared"],
    )
    return pa.concat_tables(
        [pa.table([*metadata], names=_SET_METADATA_COLUMNS), shared_counts],
        promote_options="default",
    )


def _duplicate_mask(values: np.ndarray) -> np.ndarray:
    order = np.argsort(values)
    sorted_values = values[order]
    tie_indices = np.flatnonzero(sorted_values[1:] == sorted_values[:-1])
    is_duplicate = np.zeros(len(values), bool)
    is_duplicate[order[tie_indices]] = is_duplicate[order[tie_indices + 1]] = True
    return is_duplicate
