import random

import pytest
from pyspark.sql.functions import col

from slabledger.llm import fingerprints
from slabledger.llm.fingerprints import containment, resemblance, sketch
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    random_words,
    with_conflicting_columns,
    split_words,
)
from tests.support import apply_to_texts, get_executed_plan, collect_sorted_rows

BOOK_WORDS = random_words(random.Random(1), 30_000)
UNRELATED_WORDS = random_words(random.Random(2), 1000)


def compare_sketches(spark, sketch_fn, left_text, right_text):
    pair_df = spark.createDataFrame([(left_text, right_text)], "a string, b string")
    return pair_df.select(sketch_fn(sketch(col("a")), sketch(col("b")))).first()[0]


def test_sketch_contains_exactly_the_hashes_below_threshold(spark):
    texts = [*EDGE_CASE_TEXTS, "a b c d e a b c d e a"]
    all_hashes = apply_to_texts(spark, lambda text: sketch(text, fraction=1.0), texts)
    sketches = apply_to_texts(spark, sketch, texts)
    for text in texts:
        words = split_words(text)
        shingles = {
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, bool(words)))
        }
        assert len(all_hashes[text]) == len(shingles)
        assert sketches[text] == sorted(
            value for value in all_hashes[text] if value < 2**63 // 4
        )


def test_excerpt_has_full_containment_but_low_resemblance(spark):
    book = " ".join(BOOK_WORDS)
    page = " ".join(BOOK_WORDS[500:800])
    half_overlap = " ".join(BOOK_WORDS[-1000:] + UNRELATED_WORDS)
    assert compare_sketches(spark, containment, page, book) == 1.0
    assert compare_sketches(spark, resemblance, page, book) == pytest.approx(
        0.01, abs=0.004
    )
    assert compare_sketches(spark, containment, half_overlap, book) == pytest.approx(
        0.5, abs=0.07
    )


def test_empty_sketch_matches_only_empty_sketch(spark):
    for metric in (containment, resemblance):
        assert compare_sketches(spark, metric, None, " ") == 1.0
        assert compare_sketches(spark, metric, None, " ".join(UNRELATED_WORDS)) == 0.0


def test_fingerprint_falls_back_to_all_hashes_when_sketch_is_empty(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            " ".join(UNRELATED_WORDS[start : start + 1 + start % 8])
            for start in range(40)
        ),
    ]
    all_hashes = apply_to_texts(spark, lambda text: sketch(text, fraction=1.0), texts)
    sketches = apply_to_texts(spark, sketch, texts)
    actual = apply_to_texts(spark, fingerprints.fingerprint, texts)
    assert (
        actual
        == {text: sketches[text] or all_hashes[text] for text in texts}
        != sketches
    )


def test_sketches_merge_and_downsample_without_source_text(spark):
    full_text = " ".join(UNRELATED_WORDS)
    merged = compare_sketches(
        spark,
        fingerprints.merged,
        " ".join(UNRELATED_WORDS[:604]),
        " ".join(UNRELATED_WORDS[600:]),
    )
    assert merged == apply_to_texts(spark, sketch, [full_text])[full_text]
    downsampled = apply_to_texts(
        spark,
        lambda text: fingerprints.downsample_sketch(sketch(text), 0.01),
        [full_text],
    )
    assert downsampled == apply_to_texts(
        spark, lambda text: sketch(text, fraction=0.01), [full_text]
    )
    hex_sketches = apply_to_texts(
        spark, lambda text: fingerprints.sketch_to_hex(sketch(text)), [full_text, None]
    )
    assert hex_sketches == {
        full_text: "".join(f"{value:016x}" for value in merged),
        None: "",
    }


def test_containment_in_multi_document_collection(spark):
    def create_sketches_df(rows):
        docs_df = with_conflicting_columns(create_documents_df(spark, rows))
        return docs_df.withColumn("sketch", sketch(col("text")))

    chapters_df = create_sketches_df(
        (start, " ".join(BOOK_WORDS[start : start + 1004]))
        for start in range(0, 5000, 1000)
    )
    collection_df = fingerprints.merge_sketches(chapters_df)
    cross_chapter_text = " ".join(BOOK_WORDS[800:2300])
    queries_df = create_sketches_df(
        [
            (1, cross_chapter_text),
            (1, cross_chapter_text),
            (2, " ".join(UNRELATED_WORDS)),
            (None, None),
        ]
    )
    result_df = fingerprints.compute_containment(queries_df, collection_df)
    assert collect_sorted_rows(result_df) == [(None, 0.0), (1, 1.0), (2, 0.0)]
    assert "Python" not in get_executed_plan(result_df)
    assert fingerprints.compute_containment(
        create_sketches_df([]), collection_df
    ).isEmpty()
