"""Document fingerprints as threshold-scaled sketches (FracMinHash; Irber et al., 2022).

A sketch keeps every shingle hash that falls in the lowest `fraction` of the hash range. Unlike a
fixed-size sketch, it samples all documents at the same rate. It can therefore estimate the
containment of a short text in a long one, and sketches can be merged by set union.

A shingle is `width` consecutive words, split on ASCII whitespace; a text with fewer words is a
single shingle. Null texts and texts with no words have an empty sketch, and very short texts may
have one by chance. Compare individual texts with `fingerprint`, which is empty only if the text has
no words. Texts are processed in full, in linear time, and without Python UDFs.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_union,
    avg,
    coalesce,
    exists,
    explode,
    explode_outer,
    get,
    greatest,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    shiftrightunsigned,
    size,
    sort_array,
    transform,
    try_divide,
    when,
    xxhash64,
)

from slabledger.llm.frames import WORD_PATTERN
from slabledger.operators.keys import lookup_join

SHINGLE_WIDTH = 5
# A 250-word page keeps about 60 hashes, so the standard error of an estimated ratio is below 0.06.
SAMPLE_FRACTION = 0.25


def sketch(
    text: Column, width: int = SHINGLE_WIDTH, fraction: float = SAMPLE_FRACTION
) -> Column:
    """Return the text's distinct 63-bit shingle hashes below the threshold, in ascending order."""
    return sort_array(
        array_distinct(downsample_sketch(_shingle_hashes(text, width), fraction))
    )


def fingerprint(
    text: Column, width: int = SHINGLE_WIDTH, fraction: float = SAMPLE_FRACTION
) -> Column:
    """Return the text's `sketch`, falling back to all its shingle hashes if the sketch is empty.

    The fallback lets two texts with empty sketches be compared exactly. Use `downsample_sketch` to
    recover the sketch.
    """

    def sample_or_keep_all(hashes: Column) -> Column:
        has_sample = exists(hashes, lambda h: _is_sampled(h, fraction))
        return when(has_sample, downsample_sketch(hashes, fraction)).otherwise(hashes)

    hashes = array(_shingle_hashes(text, width))
    return sort_array(array_distinct(transform(hashes, sample_or_keep_all)[0]))


def _shingle_hashes(text: Column, width: int) -> Column:
    if width < 1:
        raise ValueError("width must be positive")

    def hash_shingles(words: Column) -> Column:
        start_words = F.slice(words, 1, greatest(size(words) - (width - 1), lit(1)))

        def hash_shingle(first: Column, position: Column) -> Column:
            rest = (get(words, position + offset) for offset in range(1, width))
            return shiftrightunsigned(xxhash64(first, *rest), 1)

        return transform(start_words, hash_shingle)

    # Bind the words to a lambda argument so the text is tokenized once, not once per shingle.
    words = array(regexp_extract_all(coalesce(text, lit("")), lit(WORD_PATTERN), 0))
    return transform(words, hash_shingles)[0]


def downsample_sketch(hashes: Column, fraction: float) -> Column:
    """Downsample a sketch to a smaller `fraction` without rehashing the text."""
    return F.filter(hashes, lambda h: _is_sampled(h, fraction))


def _is_sampled(hash_value: Column, fraction: float) -> Column:
    if not 0 < fraction <= 1:
        raise ValueError("fraction must be above 0 and at most 1")
    return hash_value <= int(fraction * 2**63) - 1


def merged(first: Column, second: Column) -> Column:
    """Return the sorted union of two sketches."""
    return sort_array(array_union(first, second))


def sketch_to_hex(hashes: Column) -> Column:
    """Encode a sketch as a lowercase hex string with 16 digits per hash."""
    return lower(array_join(transform(hashes, lambda h: lpad(F.hex(h), 16, "0")), ""))


def containment(part: Column, whole: Column) -> Column:
    """Estimate the fraction of `part`'s shingles that also occur in `whole`.

    An empty `part` carries no information, so the result is 0, or 1 if `whole` is also empty.
    """
    estimate = try_divide(size(array_intersect(part, whole)), size(part))
    return coalesce(estimate, (size(whole) == 0).cast("double"))


def resemblance(first: Column, second: Column) -> Column:
    """Estimate the Jaccard similarity of two sketches. Returns 1 if both are empty."""
    overlap = size(array_intersect(first, second))
    return coalesce(try_divide(overlap, size(first) + size(second) - overlap), lit(1.0))


def merge_sketches(sketches_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Union the `sketch` column per group, as one row per `hash` since merged sketches are large."""
    return sketches_df.select(*keys, explode("sketch").alias("hash")).distinct()


def compute_containment(sketches_df: DataFrame, reference_df: DataFrame) -> DataFrame:
    """Compute the `containment` of each `doc_id`'s `sketch` in `reference_df`.

    `reference_df` is the output of `merge_sketches` and can be any size. Rows with the same id are
    treated as one document, and an empty sketch scores 0. Other columns are ignored.
    """
    reference_hashes = (
        reference_df.select("hash").distinct().withColumn("known", lit(1.0))
    )
    doc_hashes = sketches_df.select("doc_id", explode_outer("sketch").alias("hash"))
    match_rate = avg(coalesce("known", lit(0.0))).alias("containment")
    return (
        lookup_join(doc_hashes, reference_hashes, ["hash"])
        .groupBy("doc_id")
        .agg(match_rate)
    )
