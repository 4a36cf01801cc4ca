"""Filter documents by their perplexity under a language model trained on trusted text."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    exp,
    lit,
    log,
    percentile,
    pmod,
    sqrt,
    when,
    xxhash64,
)

from slabledger.llm import kneser_ney
from slabledger.llm.frames import (
    filter_by_doc_ids,
    temporary_tables,
    text_or_empty,
    written,
)
from slabledger.operators.keys import lookup_join

# Quantiles are computed from a histogram with this many bins per unit of log perplexity. The
# range of a double bounds the number of bins, regardless of how many texts a language has.
_QUANTILE_BINS = 1000
# Each fold is scored in this many parts, so only one part's trigrams are on disk at a time.
_PARTS_PER_FOLD = 2


@dataclass(frozen=True)
class Thresholds:
    """Thresholds for rejecting a document.

    The perplexity limit is `tolerance` times the `quantile` of the perplexities of the distinct
    trusted texts in the document's language. Using the quantile itself would reject a fixed
    fraction of even a clean corpus. The log perplexity of n tokens is a noisy mean, so the log of
    the limit is increased by `noise` / sqrt(n).

    Text that repeats common words has a normal perplexity. It is detected from the same counts, by
    a distinct trigram ratio below `least_variety`.
    """

    quantile: float = 0.75
    tolerance: float = 3.0
    noise: float = 8.0
    least_variety: float = 0.4


def compute_held_out_perplexities(
    docs: DataFrame, trusted_ids: DataFrame, num_folds: int = 2
) -> DataFrame:
    """Compute out-of-fold perplexities, training on the documents listed in `trusted_ids`.

    A model memorises its training data, so each fold is scored by a model trained on all trusted
    documents in the other folds. Folds are assigned by text hash, which keeps exact duplicates
    together. Returns the columns of `kneser_ney.compute_perplexities` plus a `trusted` flag.
    """
    if num_folds < 2:
        raise ValueError("holding documents out takes at least two folds")
    texts = docs.select("doc_id", "text")
    num_parts = num_folds * _PARTS_PER_FOLD
    part_id = pmod(xxhash64(text_or_empty()), lit(num_parts))
    part_scores = []
    for fold in range(num_folds):
        train_texts = texts.filter(part_id % num_folds != fold)
        # Keep only one fold's model on disk at a time.
        with temporary_tables(docs.sparkSession) as write_model:
            model = kneser_ney.train(
                filter_by_doc_ids(train_texts, trusted_ids), write_model
            )
            for part in range(fold, num_parts, num_folds):
                held_out = texts.filter(part_id == part)
                with temporary_tables(docs.sparkSession) as write_intermediate:
                    part_scores.append(
                        written(
                            kneser_ney.compute_perplexities(
                                held_out, model, write_intermediate
                            )
                        )
                    )
            model.release()
    mean_log_perplexity = F.sum(log("perplexity") * col("n_tokens")) / F.sum("n_tokens")
    totals = [F.sum(name).alias(name) for name in ("n_tokens", "n_trigrams")]
    scores_by_doc = reduce(DataFrame.union, part_scores).groupBy("doc_id")
    scored = scores_by_doc.agg(*totals, exp(mean_log_perplexity).alias("perplexity"))
    trusted_flags = (
        trusted_ids.select("doc_id").distinct().withColumn("trusted", lit(True))
    )
    return lookup_join(scored, trusted_flags, ["doc_id"]).fillna({"trusted": False})


def classify(
    docs: DataFrame, scores: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Return `doc_id`, `lang`, the scores, `limit`, `kept` and `reason` for each row of `docs`.

    `reason` is `perplexity`, `repetition`, `empty` (null text or no tokens), or null if the row is
    kept. A null language forms its own group, and empty texts are excluded from the quantiles.
    Duplicate rows get the same result. With no trusted text the model is uniform, so nothing is
    rejected for perplexity. An empty input gives an empty result.

    If `scores` has no `trusted` column, all documents are untrusted. If `docs` has no `text`
    column, each `doc_id` counts as a distinct text.
    """
    if "trusted" not in scores.columns:
        scores = scores.withColumn("trusted", lit(False))
    digest = xxhash64("text" if "text" in docs.columns else "doc_id").alias("digest")
    scored = written(
        lookup_join(docs.select("doc_id", "lang", digest), scores, ["doc_id"], "inner")
    )
    has_tokens = col("n_tokens") > 1
    quantiles = compute_language_quantiles(
        scored.filter(has_tokens), thresholds.quantile
    )
    limit = (
        col("quantile")
        * thresholds.tolerance
        * exp(thresholds.noise / sqrt("n_tokens"))
    )
    reason = (
        when(~has_tokens, "empty")
        .when(col("perplexity") > limit, "perplexity")
        .when(
            col("n_trigrams") < thresholds.least_variety * col("n_tokens"), "repetition"
        )
    )
    classified = lookup_join(scored, quantiles, ["lang"]).select(
        *scored.columns,
        limit.alias("limit"),
        reason.isNull().alias("kept"),
        reason.alias("reason")
    )
    return classified.drop("digest", "trusted")


def compute_language_quantiles(scored: DataFrame, quantile: float) -> DataFrame:
    """Return the perplexity `quantile` of trusted texts per `lang`, rounded up by at most 0.1%.

    A language with no trusted texts falls back to all its texts. Rows are deduplicated by `digest`,
    so duplicates do not skew the quantile.
    """
    distinct_texts = scored.groupBy("lang", "digest").agg(
        ceil(log(F.min("perplexity")) * _QUANTILE_BINS).alias("bin"),
        F.max("trusted").alias("trusted"),
    )
    trusted_quantile_bin = percentile(when(col("trusted"), col("bin")), quantile)
    quantile_bin = coalesce(trusted_quantile_bin, percentile("bin", quantile))
    return distinct_texts.groupBy("lang").agg(
        exp(quantile_bin / _QUANTILE_BINS).alias("quantile")
    )


def drop_rejected(docs: DataFrame, classified: DataFrame) -> DataFrame:
    """Drop the rows of `docs` whose `doc_id` was rejected by `classify`, keeping all columns."""
    return filter_by_doc_ids(docs, classified.filter(~col("kept")), "left_anti")
