"""Mix sources to target weights using Sainte-Laguë apportionment of fixed-size word blocks.

Blocks are allocated to sources by highest quotient. Increasing the total never reduces a source's
allocation, so allocating one more shard's worth at a time gives every shard integer quotas, an
equal size and very nearly the target mix. A source too small to be rounded to whole blocks gets its
target to the word, and its last block may be partial.

Each source's documents are shuffled by seed and concatenated. Blocks are cut sequentially from that
sequence, wrapping around for at most `max_repeats` epochs, so no word repeats before all have been
used. A seeded permutation then selects the blocks that fill each shard's quota.

Sizes count words separated by ASCII whitespace; a null text has size zero. Null is a valid source
and sorts last. Every row counts as a document, including duplicates. Other columns are ignored, and
an empty input gives an empty result. Only one row per source is collected to the driver.
"""

import math
import random
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import cycle

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    col,
    explode,
    expr,
    flatten,
    greatest,
    least,
    lit,
    regexp_count,
    sequence,
    shiftright,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from slabledger.llm.apportionment import allocate_capped_shares, allocate_sainte_lague
from slabledger.llm.frames import (
    WORD_PATTERN,
    doc_key,
    text_or_empty,
    row_as_struct,
    with_running_aggregate,
    written,
)
from slabledger.operators.keys import lookup_join
from slabledger.session import get_shuffle_partitions

# Maps the sources, sorted by code point, to their weights.
WeightFunction = Callable[[Sequence[str | None]], Sequence[float]]

# The block size is reduced if the average source would get fewer blocks than this.
_BLOCKS_PER_SOURCE = 1000
# A target is rounded to whole blocks only if one block is at most this fraction of it.
_ROUNDING_TOLERANCE = Fraction(1, 200)

_SHUFFLE_KEY_COLUMNS = ["lot", "doc"]
_QUOTA_SCHEMA = pa.schema(
    {
        "source": pa.string(),
        "source_size": pa.int64(),
        "target": pa.float64(),
        "block_words": pa.int64(),
        "blocks": pa.int64(),
        "quota": pa.int64(),
        "shard_ends": pa.list_(pa.int64()),
        "stride": pa.int64(),
        "shift": pa.int64(),
    }
)


def named_weights(weights: Mapping[str | None, float]) -> WeightFunction:
    """Return a weight function that looks up each source by name, defaulting to zero."""
    return lambda sources: [weights.get(source, 0) for source in sources]


def cyclic_weights(*weights: float) -> WeightFunction:
    """Return a weight function that cycles through `weights` in source order."""
    return lambda sources: [
        weight for weight, _ in zip(cycle(weights), sources, strict=False)
    ]


@dataclass(frozen=True)
class MixConfig:
    """Settings for sampling `share` of the corpus's words, each at most `max_repeats` times."""

    weights: WeightFunction
    share: float = 1.0
    max_repeats: int = 3
    shards: int = 8
    block_words: int = 2048
    seed: int = 0

    def __post_init__(self) -> None:
        if self.share < 0 or min(self.max_repeats, self.shards, self.block_words) < 1:
            raise ValueError(
                "share must not be negative, and the counts must be positive"
            )


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return each row's `doc_id`, `source`, `size`, sampled `spans` and their word count, `taken`.

    A span is the word range [`first_word`, `end_word`) in one epoch (`lap`). It belongs to a
    `block` of its source, which is assigned to `shard`. Every block is full, except the last block
    of a small source. Each row also carries its source's `source_size`, `target` word count and
    number of `blocks` of `block_words` words, of which shards 0 to i get `shard_ends[i]`.
    """
    word_count = regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long")
    doc_sizes = written(
        docs.select("doc_id", "source", word_count.alias("size"), *_shuffle_key(config))
    )
    source_sizes = dict(doc_sizes.groupBy("source").agg(F.sum("size")).collect())
    quotas = docs.sparkSession.createDataFrame(_build_quota_table(source_sizes, config))

    range_bucket = shiftright(
        "lot", 64 - get_shuffle_partitions(docs.sparkSession).bit_length()
    )
    doc_offsets = with_running_aggregate(
        doc_sizes.withColumn("arc", range_bucket),
        ["source"],
        "arc",
        _SHUFFLE_KEY_COLUMNS,
        {"end": col("size")},
    )
    return (
        lookup_join(doc_offsets, quotas, ["source"], "inner")
        .withColumn(
            "spans",
            flatten(transform(lit([*range(config.max_repeats)]), _selected_spans)),
        )
        .withColumn("taken", _count_span_words(col("spans")))
        .drop("arc", "end", "quota", "stride", "shift")
    )


def mix_documents(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return the rows of `docs`, with all columns, repeated as many times as they are sampled.

    Texts are never truncated. The document in which a source's last block ends is included if at
    least half of it is sampled. Documents without words are never included.
    """
    num_repeats = expr("(2 * taken + size) DIV (2 * size)")
    repeat_counts = (
        plan_mix(docs, config)
        .filter("size > 0")
        .groupBy(*_SHUFFLE_KEY_COLUMNS)
        .agg(F.sum(num_repeats).alias("times"))
    )
    keyed_docs = docs.select(*_shuffle_key(config), row_as_struct(docs).alias("row"))
    sampled_docs = keyed_docs.join(
        repeat_counts.filter("times > 0"), _SHUFFLE_KEY_COLUMNS
    ).dropDuplicates(_SHUFFLE_KEY_COLUMNS)
    return sampled_docs.select("row", explode(sequence(lit(1), "times"))).select(
        "row.*"
    )


def _selected_spans(lap: Column) -> Column:
    """Return the spans where a document overlaps the selected blocks in epoch `lap`."""
    block_words = col("block_words")
    num_blocks = col("blocks")
    doc_end = lap * col("source_size") + col("end")
    start = doc_end - col("size")
    end = least(doc_end, col("quota"))
    first_block, last_block = (
        call_function("div", offset, block_words) for offset in (start, end - 1)
    )

    def build_span(block: Column) -> Column:
        permuted_index = (block * col("stride") + col("shift")) % num_blocks
        return struct(
            size(
                F.filter("shard_ends", lambda shard_end: shard_end <= permuted_index)
            ).alias("shard"),
            block.alias("block"),
            lap.alias("lap"),
            (greatest(start, block * block_words) - start).alias("first_word"),
            (least(end, (block + 1) * block_words) - start).alias("end_word"),
        )

    overlapping_blocks = when(start < end, sequence(first_block, last_block))
    return transform(overlapping_blocks.otherwise(array()), build_span)


def _count_span_words(spans: Column) -> Column:
    zero = lit(0).cast("long")
    return aggregate(
        spans, zero, lambda acc, span: acc + span["end_word"] - span["first_word"]
    )


def _shuffle_key(config: MixConfig) -> list[Column]:
    """Return the sort key columns for the seeded shuffle. Only duplicate rows share a key."""
    row_hash = xxhash64(lit(config.seed), doc_key(), "source", text_or_empty())
    return [row_hash.alias("lot"), doc_key().alias("doc")]


def _build_quota_table(
    source_sizes: Mapping[str | None, int], config: MixConfig
) -> pa.Table:
    sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = [Fraction(weight) for weight in config.weights(sources)]
    if len(weights) != len(sources) or min(weights, default=0) < 0:
        raise ValueError("every source needs a weight of zero or more")
    total_words = Fraction(config.share) * sum(source_sizes.values())
    caps = [config.max_repeats * source_sizes[source] for source in sources]
    targets = allocate_capped_shares(total_words, weights, caps)

    max_block_words = total_words // (_BLOCKS_PER_SOURCE * max(1, len(sources)))
    block_words = max(1, min(config.block_words, max_block_words))
    quotas = _allocate_word_quotas(targets, weights, caps, block_words)
    block_counts = [-(-quota // block_words) for quota in quotas]
    total_blocks = sum(block_counts)
    # Apportion by block count, not weight, so small sources are not exhausted in early shards.
    cumulative_allocations = [
        allocate_sainte_lague(
            total_blocks * (shard + 1) // config.shards, block_counts, block_counts
        )
        for shard in range(config.shards)
    ]
    rows = [
        {
            "source": source,
            "source_size": source_sizes[source],
            "target": float(target),
            "block_words": block_words,
            "blocks": shard_ends[-1],
            "quota": quota,
            "shard_ends": shard_ends,
            **_random_affine_permutation(shard_ends[-1], f"{config.seed}/{source}"),
        }
        for source, target, quota, *shard_ends in zip(
            sources, targets, quotas, *cumulative_allocations, strict=True
        )
    ]
    return pa.Table.from_pylist(rows, _QUOTA_SCHEMA)


def _allocate_word_quotas(
    targets: Sequence[Fraction],
    weights: Sequence[Fraction],
    caps: Sequence[int],
    block_words: int,
) -> list[int]:
    """Return word quotas: small sources get their target, the others share the rest in blocks."""
    small_targets = {
        i: target
        for i, target in enumerate(targets)
        if target * _ROUNDING_TOLERANCE < block_words
    }
    block_caps = [
        0 if i in small_targets else cap // block_words for i, cap in enumerate(caps)
    ]
    remaining_blocks = Fraction(sum(targets) - sum(small_targets.values()), block_words)
    block_counts = allocate_sainte_lague(
        round(sum(allocate_capped_shares(remaining_blocks, weights, block_caps))),
        weights,
        block_caps,
    )
    return [
        math.ceil(small_targets.get(i, num_blocks * block_words))
        for i, num_blocks in enumerate(block_counts)
    ]


def _random_affine_permutation(num_blocks: int, seed: str) -> dict[str, int]:
    """Pick a random bijection i -> (i * stride + shift) % num_blocks that fits in 64 bits."""
    rng = random.Random(seed)
    num_blocks = max(1, num_blocks)
    stride = rng.randint(1, min(num_blocks, 2**62 // num_blocks))
    while math.gcd(stride, num_blocks) != 1:
        stride -= 1
    return {"stride": stride, "shift": rng.randrange(num_blocks)}
