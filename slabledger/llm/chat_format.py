"""Deduplicate cumulative chat logs to their longest conversations and render them for training.

A service that logs each request with its history stores one snapshot of a conversation per turn.
Each turn is assigned a rolling 128-bit hash of the conversation up to that turn. A conversation is
a snapshot if its final hash matches a proper prefix of another conversation, which an anti-join
detects without pairwise comparison.

The input has `conv_id`, `turn`, `role` and `text`; other columns are ignored. Turns are ordered by
`turn`, nulls first, with ties broken by content digest. Only turn order is compared, not turn
numbers. Duplicate rows count once, a null text is treated as empty, a null role becomes `unknown`,
and null is a valid `conv_id`. Empty input produces an empty result.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    bit_xor,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    expr,
    length,
    lit,
    max_by,
    replace,
    sha2,
    sort_array,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
)

from slabledger.llm.frames import text_or_empty, with_running_aggregate, written
from slabledger.operators.keys import lookup_join, prefilter_by_keys

# Conversations are processed and rendered in parts that each span this many turn numbers.
TURNS_PER_PART = 1024

_DIGEST_FIELDS = ("low", "high")


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as `opening`, role, `after_role`, text and `closing`.

    Any of the `markers` found in a role or text is escaped by inserting a space after its first
    character, so logged text cannot inject a fake turn.
    """

    opening: str = "<|im_start|>"
    after_role: str = "\n"
    closing: str = "<|im_end|>\n"
    markers: tuple[str, ...] = ("<|im_start|>", "<|im_end|>")
    learned_role: str = "assistant"


def drop_prefix_conversations(
    turns_df: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Return `conv_id`, `n_turns` and `copies` of conversations that are not a prefix of another.

    Identical conversations are deduplicated to the smallest id, nulls last, and `copies` is the
    size of the duplicate group.
    """
    digest = _hash_turn(col("role"), col("text"))
    digests_df = _normalize_turns(turns_df, turns_per_part).select(
        "conv_id", "part", "turn", digest
    )
    digests_df = written(digests_df.distinct())
    window_args = (["conv_id"], "part", ["turn", "digest"])
    numbered_df = written(
        with_running_aggregate(digests_df, *window_args, {"place": lit(1)})
    )
    hash_terms = {
        field: xxhash64(lit(field), "place", "digest") for field in _DIGEST_FIELDS
    }
    rolling_hashes_df = with_running_aggregate(
        numbered_df, *window_args, hash_terms, bit_xor, lambda a, b: a.bitwiseXOR(b)
    )
    prev_hash_cols = (
        col(field).bitwiseXOR(term).alias(field) for field, term in hash_terms.items()
    )
    prefixes_df = written(
        rolling_hashes_df.select(
            "conv_id",
            "place",
            struct(*_DIGEST_FIELDS).alias("hash"),
            struct(*prev_hash_cols).alias("before"),
        )
    )
    conversations_df = (
        prefixes_df.groupBy("conv_id")
        .agg(max_by("hash", "place").alias("hash"), F.max("place").alias("n_turns"))
        .groupBy("hash")
        .agg(F.min("conv_id"), F.min("n_turns"), count("*"))
        .toDF("hash", "conv_id", "n_turns", "copies")
    )
    proper_prefixes_df = prefixes_df.select(col("before").alias("hash")).distinct()
    return conversations_df.join(proper_prefixes_df, "hash", "left_anti").drop("hash")


def format_chats(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render the conversations kept by `drop_prefix_conversations`, one row per `part`.

    Each row has the rendered `text` and its `learned_spans`. A span covers the text and closing of
    one `learned_role` turn, as the code point range [`start`, `end`). Only conversations spanning
    more than `turns_per_part` turn numbers have multiple parts; concatenating the parts in order
    gives the full text. Texts are shuffled once, after a Bloom filter prunes the snapshots, which
    account for most of the text in a cumulative log.
    """
    conversations_df = written(drop_prefix_conversations(turns_df, turns_per_part))
    join_key = concat_ws("/", "part", "conv_id")
    prefiltered_df = prefilter_by_keys(
        _normalize_turns(turns_df, turns_per_part), conversations_df, "conv_id"
    ).withColumn("key", join_key)
    part_keys_df = lookup_join(
        prefiltered_df.select("conv_id", "part", "key").distinct(),
        conversations_df,
        ["conv_id"],
        "inner",
    )
    sorted_turns = _sort_turns(collect_set(struct("turn", "role", "text")))
    parts_df = (
        prefiltered_df.groupBy("key")
        .agg(sorted_turns.alias("turns"))
        .join(part_keys_df, "key")
    )
    rendered_df = parts_df.withColumn(
        "turns", transform("turns", lambda t: _render_turn(t, template))
    )
    return rendered_df.select(
        "conv_id",
        "part",
        array_join(transform("turns", lambda t: concat(t.head, t.body)), "").alias(
            "text"
        ),
        _compute_loss_spans(col("turns")).alias("learned_spans"),
        "n_turns",
        "copies",
    )


def _normalize_turns(turns_df: DataFrame, turns_per_part: int) -> DataFrame:
    return turns_df.select(
        "conv_id",
        "turn",
        expr(f"greatest(turn, 0) DIV {turns_per_part:d}").alias("part"),
        coalesce("role", lit("unknown")).alias("role"),
        text_or_empty().alias("text"),
    )


def _hash_turn(role: Column, text: Column) -> Column:
    """Return the first 128 bits of a turn's SHA-256 digest."""
    hex_digest = sha2(concat_ws(":", length(role), role, text), 256)
    return unhex(substring(hex_digest, 1, 32)).alias("digest")


def _sort_turns(turns: Column) -> Column:
    """Sort turns by turn number, then by digest.

    Digests do not compress, so they are recomputed rather than shuffled with the texts.
    """

    def with_sort_key(turn: Column) -> Column:
        turn_number, role, text = (
            turn[name].alias(name) for name in ("turn", "role", "text")
        )
        return struct(turn_number, _hash_turn(turn["role"], turn["text"]), role, text)

    return sort_array(transform(turns, with_sort_key))


def _render_turn(turn: Column, template: ChatTemplate) -> Column:
    role, text = (
        _escape_markers(turn[name], template.markers) for name in ("role", "text")
    )
    return struct(
        concat(lit(template.opening), role, lit(template.after_role)).alias("head"),
        concat(text, lit(template.closing)).alias("body"),
        (turn["role"] == template.learned_role).alias("learned"),
    )


def _escape_markers(text: Column, markers: tuple[str, ...]) -> Column:
    for marker in markers:
        text = replace(text, lit(marker), lit(f"{marker[0]} {marker[1:]}"))
    return text


def _compute_loss_spans(turns: Column) -> Column:
    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc["length"] + length(turn["head"])
        end = start + length(turn["body"])
        appended_spans = array_append(
            acc["spans"], struct(start.alias("start"), end.alias("end"))
        )
        spans = when(turn["learned"], appended_spans).otherwise(acc["spans"])
        return struct(end.alias("length"), spans.alias("spans"))

    empty_spans = array().cast("array<struct<start: bigint, end: bigint>>")
    initial = struct(lit(0).cast("long").alias("length"), empty_spans.alias("spans"))
    return aggregate(turns, initial, accumulate_spans, lambda acc: acc["spans"])
