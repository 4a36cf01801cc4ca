"""An interpolated modified Kneser-Ney trigram model (Chen and Goodman, 1998) with sharded counts.

    P(w | u v) = (c(u v w) - D(c)) / c(u v .) + gamma(u v) * P(w | v)

The lower orders have the same form but use continuation counts, the number of distinct words that
precede an n-gram. Each order has its own discounts for counts of one, two, and three or more.
Tokens are case-sensitive words, runs of punctuation and interior line breaks.

The vocabulary and counts grow with the training data, so they are stored in tables. Bigram and
trigram counts are sharded by word pair. The log probability of a text is

    sum of log (gamma(v) P(w))  +  sum of log (P(w | v) / (gamma(v) P(w)))
                                +  sum of log (P(w | u v) / P(w | v))

The first sum needs one value per word, which is looked up along with the word id. The bigram `v w`
of one trigram is the context of the next, so each trigram in a document is shuffled only to the
shard for its context. That shard holds the terms of the other two sums, keyed by 64-bit hashes of
word ids.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    exp,
    least,
    lit,
    log,
    monotonically_increasing_id,
    octet_length,
    pmod,
    try_divide,
    when,
)

from slabledger.llm import blocks, parcels
from slabledger.llm.blocks import Batches
from slabledger.llm.frames import (
    Writer,
    doc_key_to_id,
    select_doc_texts,
    temporary_tables,
    written,
)
from slabledger.operators.keys import lookup_join
from slabledger.session import get_shuffle_partitions

START, END, UNKNOWN_WORD, UNKNOWN_SIGN = _RESERVED = range(4)

TOKENS_PER_SHARD = 2_000_000
# Broadcast limit (about 30 MB). A larger vocabulary is joined to bucketed texts instead.
_BROADCAST_WORDS = 1_000_000
_BROADCAST_TOKEN_BYTES = 16 << 20
_BUCKET_BYTES = 32 << 20
# Used when an order has too few n-grams to estimate its discounts.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

_FIBONACCI_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_WORD_BYTES = blocks.LETTER_BYTES + blocks.DIGIT_BYTES
_TOKEN_CLASSES = blocks.build_byte_class_table(
    _WORD_BYTES, blocks.all_bytes_except(_WORD_BYTES + blocks.SPACE_BYTES), b"\n"
)
# Payload kinds, in the order a scoring task must read them.
_SUMMARY, _SPECTRUM, _WANTED, _WORDS, _BIGRAMS, _TRIGRAMS, _PROBES, _TEXTS = range(8)
# Per-word aggregates: `contexts` covers bigrams ending in the word, the rest those starting with it.
_COUNT_STAT_COLUMNS = ("total", "once", "twice", "more", "contexts")
# One partition's contribution to a document's score.
_PARTIAL_SCORE_COLUMNS = ["doc", "tokens", "trigrams", "log_p"]


class Discounts(NamedTuple):
    """The bigram and trigram discounts, as estimated by `discounts`."""

    bigram: np.ndarray
    trigram: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. `shard_tokens` is the number of training tokens assigned to each shard.

    `vocabulary` maps each `token` to its id, `word`, and its context-independent contribution to a
    text's `log_p`. `reserved_log_p` holds that contribution for the reserved ids. `broadcast` is a
    broadcast copy of the vocabulary, or None if it is too large.
    """

    vocabulary: DataFrame
    reserved_log_p: np.ndarray
    discounts: Discounts
    counts: DataFrame
    shard_tokens: np.ndarray
    broadcast: Broadcast | None = None

    def release(self) -> None:
        """Destroy the broadcast. Materialize scores first, as they cannot be computed afterwards."""
        if self.broadcast:
            self.broadcast.destroy()


def train(trusted: DataFrame, write: Writer = written) -> LanguageModel:
    """Train a model on every trigram in the `trusted` documents, without sampling or pruning.

    The vocabulary contains all tokens that occur at least twice. Other tokens map to `UNKNOWN_WORD`
    or, for punctuation, to `UNKNOWN_SIGN`, which is much rarer in prose. The probability of each is
    divided by the number of singleton tokens. Null text is treated as empty, duplicate rows are
    counted each time, and empty input produces the uniform model. `write` persists the model's
    tables; intermediate tables are deleted.
    """
    with temporary_tables(trusted.sparkSession) as write_temp:
        return _train(trusted, write, write_temp)


def _train(trusted: DataFrame, write: Writer, write_temp: Writer) -> LanguageModel:
    token_counts = write_temp(blocks.count_tokens(trusted, _TOKEN_CLASSES))
    num_singletons, total_tokens = token_counts.agg(
        count_if(col("count") == 1), F.sum("count")
    ).first()
    # Frequent words get small ids, which compress well. Materialize the ids to keep them stable.
    ranked_tokens = token_counts.where(col("count") > 1).orderBy(desc("count"), "token")
    word_id = monotonically_increasing_id() + len(_RESERVED)
    token_ids = write_temp(ranked_tokens.select("token", word_id.alias("word")))
    shards = max(parcels.MIN_SHARDS, math.ceil((total_tokens or 0) / TOKENS_PER_SHARD))

    counts = _count_ngrams(trusted, token_ids, shards, write_temp)
    shard_tokens = np.zeros(shards, np.int64)
    for shard, num_tokens in counts.groupBy("shard").agg(F.sum("tokens")).collect():
        shard_tokens[shard] = num_tokens
    histogram_batches = counts.where(col("kind") == _SPECTRUM).toArrow().to_batches()
    count_bins, *histograms = parcels.decode_payloads(histogram_batches, _SPECTRUM, 3)
    ngram_discounts = Discounts(
        *(discounts(np.bincount(count_bins, n, 5)) for n in histograms)
    )

    word_stats = _compute_word_statistics(
        write_temp(_aggregate_word_counts(counts)),
        ngram_discounts.bigram,
        max(1, num_singletons),
    )
    reserved_log_p = dict(
        word_stats.where(col("word") < len(_RESERVED)).select("word", "log_p").collect()
    )
    ngrams = write(_pack_shard_counts(counts, shards))
    # Materialize first, or a broadcast join would start a second, long-lived Python worker per task.
    shard_words = write_temp(_list_shard_words(ngrams))
    vocabulary = write(
        token_ids.join(word_stats, "word").select("token", "word", "log_p")
    )
    return LanguageModel(
        vocabulary=vocabulary,
        reserved_log_p=np.array([reserved_log_p[word_id] for word_id in _RESERVED]),
        discounts=ngram_discounts,
        counts=ngrams.where(col("kind") != _WANTED).union(
            write(_build_word_payloads(shard_words, word_stats))
        ),
        shard_tokens=shard_tokens,
        broadcast=_broadcast_if_small(vocabulary),
    )


def compute_perplexities(
    docs: DataFrame, model: LanguageModel, write: Writer = written
) -> DataFrame:
    """Compute `n_tokens` (including the end token), `n_trigrams` and `perplexity` per `doc_id`.

    `n_trigrams` counts distinct trigrams of the original tokens, including out-of-vocabulary ones.
    Null text is treated as empty. Rows with the same id, including null, are scored together: their
    counts are summed, and duplicates do not change the perplexity. `write` materializes the
    vocabulary entries the texts need when the vocabulary is too large to broadcast.
    """
    spark = docs.sparkSession
    num_tasks = max(get_shuffle_partitions(spark), len(model.shard_tokens))
    # Handle skew by replicating hot shards across partitions and hashing documents to the replicas.
    shard_weights = model.shard_tokens / max(1, model.shard_tokens.sum())
    num_replicas = np.maximum(1, shard_weights * num_tasks).astype(np.int64)
    partition_offsets = blocks.lengths_to_offsets(num_replicas)
    reserved_log_p = model.reserved_log_p
    ngram_discounts = model.discounts

    def build_probes(block: pa.RecordBatch, vocabulary: pa.Table) -> Batches:
        doc_keys = block["doc"].to_numpy()
        tokens = _tokenize(block["text"])
        vocab_indices = _lookup_vocabulary_indices(tokens, vocabulary)
        row_indices, trigrams = _extract_trigrams(
            tokens, np.append(_RESERVED, vocabulary["word"])[vocab_indices]
        )
        token_log_p = np.append(reserved_log_p, vocabulary["log_p"])[vocab_indices][
            tokens.codes
        ]
        token_rows = np.repeat(np.arange(len(doc_keys)), np.diff(tokens.bounds))
        log_p = (
            np.bincount(token_rows, token_log_p, len(doc_keys))
            + reserved_log_p[START]
            + reserved_log_p[END]
        )
        doc_stats = doc_keys, _count_distinct_trigrams(tokens), log_p.view(np.int64)
        yield parcels.encode_by_shard(
            _hash_to_bucket(doc_keys, partition_offsets[-1]), _TEXTS, *doc_stats
        )

        first_indices, group = _factorize(_key(*trigrams, row_indices))
        doc, trigrams = doc_keys[row_indices[first_indices]], [
            column[first_indices] for column in trigrams
        ]
        shard = _hash_to_bucket(_key(*trigrams[:2]), len(num_replicas))
        partition = partition_offsets[shard] + _hash_to_bucket(doc, num_replicas[shard])
        yield parcels.encode_by_shard(
            partition, _PROBES, doc, *trigrams, np.bincount(group)
        )

    def replicate_shards(batches: Batches) -> Batches:
        for batch in batches:
            shard = batch["shard"].to_numpy()
            for replica in range(num_replicas[shard].max(initial=0)):
                partition = pa.array(partition_offsets[shard] + replica, pa.int32())
                yield batch.set_column(0, "shard", partition).filter(
                    replica < num_replicas[shard]
                )

    def score_batches(batches: Batches) -> Batches:
        for _, partition_runs in groupby(
            parcels.group_by_shard_and_kind(batches), lambda run: run[0]
        ):
            yield from _score_partition(partition_runs, ngram_discounts)

    counts = blocks.map_batches(model.counts, replicate_shards, parcels.SCHEMA)
    probes = _map_text_blocks(
        docs, model.vocabulary, model.broadcast, build_probes, write
    )
    partitioned = parcels.repartition_by_shard(
        counts.union(probes), int(partition_offsets[-1])
    )
    sorted_payloads = partitioned.sortWithinPartitions("shard", "kind")
    partial_scores = blocks.map_batches(
        sorted_payloads,
        score_batches,
        "doc long, tokens long, trigrams long, log_p double",
    )
    return (
        partial_scores.groupBy("doc")
        .agg(
            F.sum("tokens").alias("n_tokens"),
            F.sum("trigrams").alias("n_trigrams"),
            exp(-F.sum("log_p") / F.sum("tokens")).alias("perplexity"),
        )
        .select(
            doc_key_to_id("doc").alias("doc_id"), "n_tokens", "n_trigrams", "perplexity"
        )
    )


def _tokenize(texts: pa.Array) -> blocks.TokenizedBlock:
    return blocks.split(pc.ascii_trim_whitespace(texts), _TOKEN_CLASSES)


def _broadcast_if_small(vocabulary: DataFrame) -> Broadcast | None:
    """Broadcast the vocabulary as an Arrow IPC stream, or return None if it is too large.

    The stream is compressed because every executor stores a copy on disk.
    """
    num_words, token_bytes = vocabulary.agg(
        F.count("*"), F.sum(octet_length("token"))
    ).first()
    if num_words > _BROADCAST_WORDS or (token_bytes or 0) > _BROADCAST_TOKEN_BYTES:
        return None
    table = vocabulary.toArrow().sort_by("word").combine_chunks()
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd")
    with pa.ipc.new_stream(sink, table.schema, options=options) as stream:
        stream.write_table(table)
    return vocabulary.sparkSession.sparkContext.broadcast(sink.getvalue().to_pybytes())


def _map_text_blocks(
    docs: DataFrame,
    vocabulary: DataFrame,
    broadcast: Broadcast | None,
    func: Callable[[pa.RecordBatch, pa.Table], Batches],
    write: Writer,
) -> DataFrame:
    """Map each text block to payloads with `func`, passing at least the vocabulary rows it needs.

    If `broadcast` is set, the texts are not shuffled.
    """
    texts = select_doc_texts(docs)
    if broadcast:

        def map_with_broadcast_vocab(batches: Batches) -> Batches:
            options = pa.ipc.IpcReadOptions(use_threads=False)
            vocab_table = pa.ipc.open_stream(
                broadcast.value, options=options
            ).read_all()
            for block in blocks.iter_text_blocks(batches):
                yield from func(block, vocab_table)

        return blocks.map_batches(texts, map_with_broadcast_vocab, parcels.SCHEMA)

    def map_with_partition_vocab(batches: Batches) -> Batches:
        vocab_batches = []
        for batch in batches:
            num_vocab_rows = len(batch) - batch["word"].null_count
            if num_vocab_rows:
                vocab_batches.append(batch[:num_vocab_rows])
            for block in blocks.iter_text_blocks([batch[num_vocab_rows:]]):
                yield from func(
                    block, pa.Table.from_batches(vocab_batches, batch.schema)
                )

    return blocks.map_batches(
        _partition_texts_with_vocabulary(texts, vocabulary, write),
        map_with_partition_vocab,
        parcels.SCHEMA,
    )


def _partition_texts_with_vocabulary(
    texts: DataFrame, vocabulary: DataFrame, write: Writer
) -> DataFrame:
    """Co-partition each bucket of texts with the vocabulary rows for its tokens, which sort first."""
    text_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    num_buckets = max(
        get_shuffle_partitions(texts.sparkSession),
        math.ceil(text_bytes / _BUCKET_BYTES),
    )
    texts = texts.withColumn("bucket", pmod(F.hash("doc", "text"), lit(num_buckets)))

    def list_tokens(batches: Batches) -> Batches:
        for block in blocks.iter_text_blocks(batches):
            tokens = _tokenize(block["text"]).distinct.cast(pa.string())
            bucket = pa.repeat(block["bucket"][0], len(tokens))
            yield pa.record_batch({"bucket": bucket, "token": tokens})

    partitioned = texts.repartitionById(num_buckets, "bucket")
    bucket_tokens = blocks.map_batches(
        partitioned, list_tokens, "bucket int, token string"
    ).distinct()
    bucket_vocab = write(lookup_join(bucket_tokens, vocabulary, ["token"], "inner"))
    combined = bucket_vocab.unionByName(texts, allowMissingColumns=True)
    return combined.repartitionById(num_buckets, "bucket").sortWithinPartitions(
        col("word").isNull()
    )


def _lookup_vocabulary_indices(
    tokens: blocks.TokenizedBlock, vocabulary: pa.Table
) -> np.ndarray:
    """Return each distinct token's index into the reserved ids followed by the vocabulary."""
    data, offsets = blocks.to_utf8_buffers(tokens.distinct)
    indices = np.where(
        np.isin(data[offsets[:-1]], list(_WORD_BYTES)), UNKNOWN_WORD, UNKNOWN_SIGN
    )
    vocab_tokens = vocabulary["token"].cast(pa.large_string())
    codes = pc.index_in(vocab_tokens, tokens.distinct).fill_null(-1).to_numpy()
    matched_rows = np.flatnonzero(codes >= 0)
    indices[codes[matched_rows]] = matched_rows + len(_RESERVED)
    return indices


def _count_distinct_trigrams(tokens: blocks.TokenizedBlock) -> np.ndarray:
    """Count the distinct trigrams in each text, before rare tokens are mapped to the unknown ids."""
    row_indices, trigrams = _extract_trigrams(
        tokens, np.arange(len(tokens.distinct)) + len(_RESERVED)
    )
    distinct_keys, _ = blocks.count_by_key(
        row_indices << 48 | _key(*trigrams) & (1 << 48) - 1
    )
    return np.bincount(distinct_keys >> 48) - 1


def _extract_trigrams(
    tokens: blocks.TokenizedBlock, code_to_id: np.ndarray
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the row index and three word ids of every trigram in `START START text END END`.

    A text's last trigram is not a prediction. It exists only to route the final bigram to its shard.
    """
    lengths = np.diff(tokens.bounds)
    starts = blocks.lengths_to_offsets(lengths + 4)
    padded_ids = np.full(starts[-1], END, np.int64)
    padded_ids[starts[:-1]] = padded_ids[starts[:-1] + 1] = START
    padded_ids[blocks.concat_ranges(starts[:-1] + 2, lengths)] = code_to_id[
        tokens.codes
    ]
    row_indices = np.repeat(np.arange(len(lengths)), lengths + 2)
    positions = blocks.concat_ranges(starts[:-1], lengths + 2)
    return row_indices, [padded_ids[offset:][positions] for offset in range(3)]


def _key(*columns: np.ndarray) -> np.ndarray:
    """Hash each row of `columns` to a 64-bit key."""
    key = np.zeros(len(columns[0]), np.uint64)
    for column in columns:
        key += column.view(np.uint64)
        for shift in (32, 29):
            key *= _FIBONACCI_MULTIPLIER
            key ^= key >> np.uint64(shift)
    return key.view(np.int64)


def _factorize(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each distinct key's first occurrence, and the group code of every key."""
    group, _ = pd.factorize(keys)
    return blocks.find_run_starts(np.maximum.accumulate(group)), group


def _sum_by_group(
    group: np.ndarray, values: np.ndarray, num_groups: int = 0
) -> np.ndarray:
    return np.bincount(group, values, num_groups).astype(np.int64)


def _hash_to_bucket(keys: np.ndarray, num_buckets: int | np.ndarray) -> np.ndarray:
    """Map keys to buckets in [0, `num_buckets`) using Fibonacci hashing."""
    hashed = keys.view(np.uint64) * _FIBONACCI_MULTIPLIER >> np.uint64(33)
    return hashed.view(np.int64) * num_buckets >> 31


def _delta_encode(
    first: np.ndarray, second: np.ndarray, *others: np.ndarray
) -> list[np.ndarray]:
    """Sort rows by their first two ids and delta-encode those ids for better compression.

    The second id's deltas restart from zero whenever the first id changes.
    """
    order = np.lexsort([second, first])
    first_deltas, second_deltas = (
        np.diff(column[order], prepend=0) for column in (first, second)
    )
    return [
        first_deltas,
        np.where(first_deltas, second[order], second_deltas),
        *(column[order] for column in others),
    ]


def _delta_decode(
    first_deltas: np.ndarray, second_deltas: np.ndarray, *others: np.ndarray
) -> list[np.ndarray]:
    """Decode the output of `_delta_encode` into sorted rows."""
    cumulative = np.cumsum(second_deltas)
    run_start = np.maximum.accumulate(
        np.where(first_deltas, np.arange(len(first_deltas)), 0)
    )
    return [
        np.cumsum(first_deltas),
        cumulative - (cumulative - second_deltas)[run_start],
        *others,
    ]


def _count_ngrams(
    trusted: DataFrame, vocabulary: DataFrame, shards: int, write: Writer
) -> DataFrame:
    """Count trigrams, sharded by their last two words so continuation counts need no extra shuffle."""

    def count_block(block: pa.RecordBatch, vocab_table: pa.Table) -> Batches:
        tokens = _tokenize(block["text"])
        _, trigrams = _extract_trigrams(
            tokens,
            np.append(_RESERVED, vocab_table["word"])[
                _lookup_vocabulary_indices(tokens, vocab_table)
            ],
        )
        first_indices, group = _factorize(_key(*trigrams))
        is_prediction = trigrams[1][first_indices] != END
        u, v, w = (column[first_indices[is_prediction]] for column in trigrams)
        counts = np.bincount(group)[is_prediction]
        yield parcels.encode_by_shard(
            _hash_to_bucket(_key(v, w), shards), _TRIGRAMS, u, v, w, counts
        )

    def merge_counts(table: pa.Table) -> pa.Table:
        *trigrams, counts = parcels.decode_payloads(table.to_batches(), _TRIGRAMS, 4)
        first_indices, group = _factorize(_key(*trigrams))
        u, v, w = (column[first_indices] for column in trigrams)
        counts = _sum_by_group(group, counts)
        first_indices, suffix_group = _factorize(_key(v, w))
        # No word can precede START, so its bigrams use raw counts instead of continuation counts.
        adjusted_counts = _sum_by_group(suffix_group, np.where(v == START, counts, 1))
        bigrams = v[first_indices], w[first_indices], adjusted_counts
        histograms = (
            np.bincount(np.minimum(values, 5), minlength=6)
            for values in (adjusted_counts, counts)
        )
        columns_by_kind = {
            _SUMMARY: _aggregate_bigram_counts(*bigrams),
            _SPECTRUM: (np.arange(6), *histograms),
            _BIGRAMS: bigrams,
        }
        payloads = _build_shard_payloads(table, columns_by_kind)
        context_shards = _hash_to_bucket(_key(u, v), shards)
        payloads.append(
            parcels.encode_by_shard(
                context_shards,
                _TRIGRAMS,
                u,
                v,
                w,
                counts,
                adjusted_counts[suffix_group],
            )
        )
        token_counts = np.concatenate(
            [[0] * len(columns_by_kind), blocks.sum_by_key(context_shards, counts)[1]]
        )
        return pa.Table.from_batches(payloads).append_column(
            "tokens", pa.array(token_counts)
        )

    broadcast = _broadcast_if_small(vocabulary)
    partial_counts = _map_text_blocks(
        trusted, vocabulary, broadcast, count_block, write
    )
    merged_counts = write(
        parcels.reduce_shards(
            partial_counts, shards, merge_counts, f"{parcels.SCHEMA}, tokens long"
        )
    )
    if broadcast:
        broadcast.destroy()
    return merged_counts


def _pack_shard_counts(counts: DataFrame, shards: int) -> DataFrame:
    """Compact each shard into three delta-encoded payloads: word ids used, bigrams and trigrams."""

    def compact_shard(table: pa.Table) -> pa.Table:
        bigrams = parcels.decode_payloads(table.to_batches(), _BIGRAMS, 3)
        trigrams = parcels.decode_payloads(table.to_batches(), _TRIGRAMS, 5)
        word_ids = np.sort(pd.unique(np.append(bigrams[:2], trigrams[1:3])))
        columns_by_kind = {
            _WANTED: [np.diff(word_ids, prepend=0)],
            _BIGRAMS: _delta_encode(*bigrams),
            _TRIGRAMS: _delta_encode(*trigrams),
        }
        return pa.Table.from_batches(_build_shard_payloads(table, columns_by_kind))

    ngrams = counts.where(col("kind").isin(_BIGRAMS, _TRIGRAMS)).drop("tokens")
    return parcels.reduce_shards(ngrams, shards, compact_shard, parcels.SCHEMA)


def _build_shard_payloads(
    table: pa.Table, columns_by_kind: dict[int, Sequence[np.ndarray]]
) -> list[pa.RecordBatch]:
    """Encode one payload per kind for the shard that `table` belongs to."""
    return [
        parcels.encode_by_shard(
            np.full(len(columns[0]), table["shard"][0].as_py()), kind, *columns
        )
        for kind, columns in columns_by_kind.items()
    ]


def _aggregate_bigram_counts(
    v: np.ndarray, w: np.ndarray, adjusted_counts: np.ndarray
) -> list[np.ndarray]:
    """Return the distinct word ids in the bigrams `v w` and their `_COUNT_STAT_COLUMNS` values."""
    word_ids, inverse = np.unique(np.concatenate([v, w]), return_inverse=True)
    v_indices, w_indices = np.split(inverse, 2)
    stat_inputs = (
        adjusted_counts,
        adjusted_counts == 1,
        adjusted_counts == 2,
        adjusted_counts > 2,
    )
    num_contexts = np.bincount(w_indices, minlength=len(word_ids))
    return [
        word_ids,
        *(_sum_by_group(v_indices, values, len(word_ids)) for values in stat_inputs),
        num_contexts,
    ]


def _aggregate_word_counts(counts: DataFrame) -> DataFrame:
    """Sum `_COUNT_STAT_COLUMNS` per `word` across shards. Reserved ids are always included."""
    column_names = ["word", *_COUNT_STAT_COLUMNS]

    def decode_summaries(batches: Batches) -> Batches:
        for _, kind, batch in parcels.group_by_shard_and_kind(batches):
            yield pa.record_batch(
                list(parcels.decode_payloads([batch], kind, len(column_names))),
                column_names,
            )

    summaries = counts.where(col("kind") == _SUMMARY)
    partial_sums = blocks.map_batches(
        summaries, decode_summaries, ", ".join(f"{name} long" for name in column_names)
    )
    reserved_ids = counts.sparkSession.range(len(_RESERVED), numPartitions=1).toDF(
        "word"
    )
    by_word = (
        partial_sums.unionByName(reserved_ids, allowMissingColumns=True)
        .fillna(0)
        .groupBy("word")
    )
    return by_word.agg(*(F.sum(name).alias(name) for name in _COUNT_STAT_COLUMNS))


def _compute_word_statistics(
    word_counts: DataFrame, bigram_discounts: np.ndarray, num_singletons: int
) -> DataFrame:
    """Compute each `word`'s `unigram` probability, `total` and `gamma` as a context, and `log_p`."""

    def is_word(*word_ids: int) -> Column:
        return col("word").isin(*word_ids)

    contexts = col("contexts")
    count_of_counts, total_contexts = np.zeros(6), 0
    histogram = word_counts.groupBy(least(contexts, lit(5))).agg(
        F.count("*"), F.sum(contexts)
    )
    for count, num_words, num_contexts in histogram.collect():
        count_of_counts[count] = num_words
        total_contexts += num_contexts
    unigram_discounts = discounts(count_of_counts)
    uniform_weight = (
        count_of_counts @ unigram_discounts[[0, 1, 2, 3, 3, 3]] / total_contexts
        if total_contexts
        else 1
    )
    discounted_count = (
        contexts - lit(unigram_discounts.tolist())[least(contexts, lit(3)).cast("int")]
    )
    # The uniform distribution excludes START, which is never predicted.
    unigram = discounted_count / max(1, total_contexts) + float(
        uniform_weight / (count_of_counts.sum() - 1)
    )
    discount_mass = sum(
        col(_COUNT_STAT_COLUMNS[count]) * float(bigram_discounts[count])
        for count in (1, 2, 3)
    )
    gamma = coalesce(try_divide(discount_mass, "total"), lit(1.0))
    token_prob = (
        when(is_word(START), 1.0)
        .when(is_word(UNKNOWN_WORD, UNKNOWN_SIGN), unigram / num_singletons)
        .otherwise(unigram)
    )
    derived_columns = {
        "unigram": unigram,
        "gamma": gamma,
        "log_p": log(token_prob * gamma),
    }
    return word_counts.withColumns(derived_columns).select(
        "word", "total", *derived_columns
    )


def _list_shard_words(ngrams: DataFrame) -> DataFrame:
    """Return one (`shard`, `word`) row for each word needed to score the shard's n-grams."""

    def decode_word_ids(batches: Batches) -> Batches:
        for shard, kind, batch in parcels.group_by_shard_and_kind(batches):
            word_ids = np.cumsum(parcels.decode_payloads([batch], kind, 1))
            yield pa.record_batch(
                {"shard": np.full(len(word_ids), shard), "word": word_ids}
            )

    word_id_payloads = ngrams.where(col("kind") == _WANTED)
    return blocks.map_batches(word_id_payloads, decode_word_ids, "shard int, word long")


def _build_word_payloads(shard_words: DataFrame, word_stats: DataFrame) -> DataFrame:
    """Join `shard_words` to `word_stats` and encode the result as per-shard payloads."""

    def encode_batches(batches: Batches) -> Batches:
        for batch in batches:
            shard, *columns = (column.to_numpy() for column in batch.columns)
            yield parcels.encode_by_shard(
                shard, _WORDS, *(values.view(np.int64) for values in columns)
            )

    # Sort so that each batch produces a few large payloads, which compress well.
    joined = lookup_join(
        shard_words, word_stats, ["word"], "inner"
    ).sortWithinPartitions("shard", "word")
    shard_stats = joined.select("shard", "word", "total", "unigram", "gamma")
    return blocks.map_batches(shard_stats, encode_batches, parcels.SCHEMA)


def discounts(n: np.ndarray) -> np.ndarray:
    """Estimate discounts for counts 0, 1, 2 and 3+, where `n[k]` n-grams have count k."""
    if n[1:5].all():
        y = n[1] / (n[1] + 2 * n[2])
        estimated = [k - (k + 1) * y * n[k + 1] / n[k] for k in (1, 2, 3)]
        if min(estimated) > 0:
            return np.array([0, *estimated])
    return np.array([0, *FALLBACK_DISCOUNTS])


class _SparseLookup:
    """A vectorized lookup by integer key that returns zero for missing keys."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self._keys = pd.Index(keys)
        self._values = np.append(values, 0)

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        return self._values[self._keys.get_indexer(keys)]


class _ShardScorer:
    """Additive log-probability terms precomputed from one shard's counts."""

    def __init__(self, batches: list[pa.RecordBatch], discounts: Discounts):
        word_ids, totals, *float_bits = parcels.decode_payloads(batches, _WORDS, 4)
        unigram, gamma = (column.view(np.float64) for column in float_bits)
        get_word_index = pd.Index(word_ids).get_indexer

        def compute_bigram_terms(
            v: np.ndarray, w: np.ndarray, counts: np.ndarray
        ) -> list[np.ndarray]:
            """Return the discounted and backoff terms of P(w | v), given continuation counts."""
            context = get_word_index(v)
            discounted_counts = counts - discounts.bigram[np.minimum(counts, 3)]
            return [
                discounted_counts / totals[context],
                gamma[context] * unigram[get_word_index(w)],
            ]

        v, w, counts = _delta_decode(*parcels.decode_payloads(batches, _BIGRAMS, 3))
        self._log_pair_gain = _SparseLookup(
            _key(v, w), np.log1p(np.divide(*compute_bigram_terms(v, w, counts)))
        )

        u, v, w, counts, suffix_counts = _delta_decode(
            *parcels.decode_payloads(batches, _TRIGRAMS, 5)
        )
        context, context_keys = pd.factorize(_key(u, v))
        trigram_discounts = discounts.trigram[np.minimum(counts, 3)]
        discount_mass = np.bincount(context, trigram_discounts)
        context_totals = np.bincount(context, counts)
        gain = (counts - trigram_discounts) / (
            discount_mass[context] * sum(compute_bigram_terms(v, w, suffix_counts))
        )
        self._log_gamma = _SparseLookup(
            context_keys, np.log(discount_mass / context_totals)
        )
        self._log_gain = _SparseLookup(_key(u, v, w), np.log1p(gain))

    def terms(self, u: np.ndarray, v: np.ndarray, w: np.ndarray) -> np.ndarray:
        """Return log (P(v | u) / (gamma(u) P(v))) + log (P(w | u v) / P(w | v)) per `u v w`."""
        context_keys = _key(u, v)
        return (
            self._log_pair_gain[context_keys]
            + self._log_gamma[context_keys]
            + self._log_gain[_key(u, v, w)]
        )


def _score_partition(
    runs: Iterator[tuple[int, int, pa.RecordBatch]], ngram_discounts: Discounts
) -> Batches:
    """Buffer a shard's counts, which sort first, then score the document trigrams as a stream."""
    count_batches, scorer = [], None
    for _, kind, batch in runs:
        if kind == _PROBES:
            scorer = scorer or _ShardScorer(count_batches, ngram_discounts)
            doc, u, v, w, occurrences = parcels.decode_payloads([batch], kind, 5)
            doc_starts = blocks.find_run_starts(doc)
            num_tokens = np.add.reduceat(occurrences * (v != END), doc_starts)
            log_p = np.add.reduceat(occurrences * scorer.terms(u, v, w), doc_starts)
            yield pa.record_batch(
                [doc[doc_starts], num_tokens, np.zeros_like(num_tokens), log_p],
                _PARTIAL_SCORE_COLUMNS,
            )
        elif kind == _TEXTS:
            doc, num_trigrams, log_p = parcels.decode_payloads([batch], kind, 3)
            columns = [doc, np.zeros_like(doc), num_trigrams, log_p.view(np.float64)]
            yield pa.record_batch(columns, _PARTIAL_SCORE_COLUMNS)
        else:
            count_batches.append(batch)
