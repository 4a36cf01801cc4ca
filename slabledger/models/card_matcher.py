"""Match sale titles to catalogue cards, using the titles of verified sales as training data.

A title mixes words that describe the card (player, set, number) with words about the individual
copy or listing ('PSA 9', 'low pop'). Only the former recur in the card's other titles, which is how
they are identified. A title's *signatures* are hashes of its set of descriptive words: the full
set, each leave-one-out subset, and the subset of words without digits. Each signature seen in
training votes for the card it co-occurred with most often.

A title with n words has at most n + 2 signatures, and each signature maps to one card. Titles are
therefore never compared against a candidate list, and a word that appears in every title costs no
more than a rare one.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    array_union,
    bit_xor,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    greatest,
    lit,
    lower,
    max_by,
    regexp_extract_all,
    struct,
    transform,
    trim,
    try_divide,
    upper,
    when,
    xxhash64,
)

from slabledger.operators.keys import lookup_join
from slabledger.schemas import DATE
from slabledger.session import checkpoint_df, stage_as_parquet

_WORD_PATTERN = r"[\p{L}\p{N}][\p{L}\p{M}\p{N}-]*"

# A word is descriptive if it recurs in at least this fraction of the card's other titles.
_MIN_RECURRENCE = 0.5
# Prior for a word's recurrence rate, weighted as one title.
_PRIOR_RECURRENCE = 0.7


def prepare_titled_sales(sales: DataFrame, cutoff: str) -> DataFrame:
    """Return the sales that have a title, flagging verified sales before `cutoff` as `training`."""
    is_training = (col("date_normal") < lit(cutoff).cast(DATE)) & (
        trim("card_id") != ""
    )
    return sales.filter(col("title") != "").select(
        "item_id",
        "card_id",
        "title",
        coalesce(is_training, lit(False)).alias("training"),
    )


def suggest_card_ids(titles: DataFrame) -> DataFrame:
    """Return the `suggested_card_id` with the most votes for each non-training sale, or null."""
    signatures_df = checkpoint_df(_compute_signatures(titles))
    signatures_df = signatures_df.withColumn("signature", explode("signatures"))
    # Use decimal votes so sums are order-independent and identical titles get the same suggestion.
    votes_df = (
        signatures_df.filter("training")
        .groupBy("signature", "card_id")
        .count()
        .groupBy("signature")
        .agg(
            max_by("card_id", struct("count", "card_id")).alias("suggested_card_id"),
            (F.max("count") / (F.sum("count") + 2)).cast("decimal(7,6)").alias("vote"),
        )
    )
    best_matches_df = (
        lookup_join(
            signatures_df.filter(~col("training")), votes_df, ["signature"], "inner"
        )
        .groupBy("item_id", "suggested_card_id")
        .agg(F.sum("vote").alias("votes"))
        .groupBy("item_id")
        .agg(F.max(struct("votes", "suggested_card_id")).alias("winner"))
    )
    suggestions_df = titles.filter(~col("training")).join(
        best_matches_df, "item_id", "left"
    )
    return suggestions_df.select("item_id", "card_id", "winner.suggested_card_id")


def accuracy(suggestions: DataFrame, titles: DataFrame) -> DataFrame:
    """Compute suggestion accuracy over the sales whose actual card appears in the training set."""
    training_cards_df = titles.filter("training").select("card_id").distinct()
    correct_count = count_if(col("suggested_card_id") == col("card_id"))
    return lookup_join(suggestions, training_cards_df, ["card_id"], "left_semi").agg(
        count("*").alias("checked"),
        count("suggested_card_id").alias("suggested"),
        correct_count.alias("correct"),
        try_divide(correct_count, count("*")).alias("accuracy"),
    )


def _tokenize_titles(titles: DataFrame) -> DataFrame:
    """Return one row per distinct word in each title, with its hash (`word`) and `has_digit`."""
    tokens = regexp_extract_all(upper(lower("title")), lit(_WORD_PATTERN), 0)
    return titles.withColumn("text", explode(array_distinct(tokens))).select(
        "item_id",
        "card_id",
        "training",
        xxhash64("text").alias("word"),
        col("text").rlike(r"\d").alias("has_digit"),
    )


def _select_descriptive_words(training_df: DataFrame) -> DataFrame:
    title_counts_df = training_df.groupBy("card_id").agg(count("*").alias("titles"))
    word_counts_df = (
        _tokenize_titles(training_df)
        .groupBy("card_id", "word")
        .agg(count("*").alias("uses"))
    )
    other_title_count = col("titles") - 1
    weight = when(other_title_count > 0, col("uses")).otherwise(0)
    recurrence = (col("uses") - 1) / greatest(other_title_count, lit(1))
    smoothed_mean = (F.sum(weight * recurrence) + _PRIOR_RECURRENCE) / (
        F.sum(weight) + 1
    )
    return (
        lookup_join(word_counts_df, title_counts_df, ["card_id"])
        .groupBy("word")
        .agg(F.round(smoothed_mean, 6).alias("recurrence"))
        .filter(col("recurrence") >= _MIN_RECURRENCE)
    )


def _compute_signatures(titles: DataFrame) -> DataFrame:
    """Compute signatures by XORing word hashes, so each leave-one-out hash takes one more XOR."""
    descriptive_words_df = stage_as_parquet(
        _select_descriptive_words(titles.filter("training"))
    )
    full_hash = col("whole")
    leave_one_out = transform("words", lambda word: full_hash.bitwiseXOR(word))
    signatures = array_remove(
        array_union(array(full_hash, "without_digits"), leave_one_out), 0
    )
    return (
        lookup_join(
            _tokenize_titles(titles), descriptive_words_df, ["word"], "left_semi"
        )
        .groupBy("item_id", "card_id", "training")
        .agg(
            collect_list("word").alias("words"),
            bit_xor("word").alias("whole"),
            expr("bit_xor(if(has_digit, 0, word))").alias("without_digits"),
        )
        .select("item_id", "card_id", "training", signatures.alias("signatures"))
    )
