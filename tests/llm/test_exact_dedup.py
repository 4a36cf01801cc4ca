import hashlib
import random
from collections import Counter

import pytest
from pyspark.sql.functions import shiftleft

from slabledger.llm import exact_dedup
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, get_executed_plan, collect_sorted_rows

_rng = random.Random(1)
ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    *(
        (100 + n, _rng.choice([" ", "", "\t\n"]).join(str(n % 40 + 100)))
        for n in range(150)
    ),
    *((1000 + n, "a third of all rows " * 100) for n in range(120)),
    *((2000 + n, f"alone {n}") for n in range(80)),
    (3000, "twice"),
    (3000, "twice"),
    (3000, "another text under that id"),
    (None, "twice"),
]


def brute_force_dedup(rows):
    def remove_whitespace(text):
        return "".join(split_words(text))

    def sort_key(row):
        return -len(row[1] or ""), row[0] is not None, row[0]

    for row in rows:
        group = [
            other
            for other in rows
            if remove_whitespace(other[1]) == remove_whitespace(row[1])
        ]
        canonical = min(group, key=sort_key)
        digest = hashlib.sha256(remove_whitespace(row[1]).encode()).hexdigest()
        yield row[0], canonical[0], len(group), sort_key(row) == sort_key(
            canonical
        ), digest, len(row[1] or "")


@pytest.fixture(scope="module")
def expected():
    short_rows = [row for row in ROWS if len(row[1] or "") < 10_000]
    return [
        *brute_force_dedup(short_rows),
        *brute_force_dedup([row for row in ROWS if row not in short_rows]),
    ]


@pytest.mark.parametrize("key_bits", [60, 5])
def test_groups_match_brute_force_despite_hash_collisions(spark, expected, key_bits):
    docs_df = with_conflicting_columns(create_documents_df(spark, ROWS))
    index = exact_dedup.build_index(docs_df, bucket_bytes=1000, key_bits=key_bits)
    groups_df = exact_dedup.find_duplicate_groups(index)
    assert_same_rows(groups_df.collect(), expected)
    assert "Python" not in get_executed_plan(groups_df)

    entries = (
        index.entries.select("key", "bucket", "link").orderBy("key", "link").collect()
    )
    assert len(entries) == len({row[4] for row in expected})
    assert (max(entry.link for entry in entries) > 0) == (key_bits == 5)
    buckets = [entry.bucket for entry in entries]
    assert buckets == sorted(buckets) and len(set(buckets)) > 4


def test_directory_doubles_only_on_bucket_overflow(spark):
    assert exact_dedup.build_directory([1] * 8, capacity=8).local_depths == bytes([0])
    directory = exact_dedup.build_directory([1, 1, 1, 1, 3, 3, 90, 2], capacity=6)
    assert (directory.depth, list(directory.local_depths)) == (
        3,
        [1, 1, 1, 1, 2, 2, 3, 3],
    )
    buckets_df = spark.range(8).select(
        directory.bucket(shiftleft("id", exact_dedup.KEY_BITS - 3))
    )
    assert [bucket for (bucket,) in buckets_df.collect()] == [0, 0, 0, 0, 4, 4, 6, 7]


def test_keeps_one_row_per_text_with_all_columns(spark, expected):
    docs_df = with_conflicting_columns(create_documents_df(spark, ROWS))
    deduped_df = exact_dedup.drop_exact_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    expected_id_counts = Counter(
        canonical_id for canonical_id, _ in {(row[1], row[4]) for row in expected}
    )
    assert (
        Counter(doc_id for (doc_id,) in collect_sorted_rows(deduped_df, "doc_id"))
        == expected_id_counts
    )


def test_empty_input_returns_no_groups(spark):
    assert (
        exact_dedup.find_duplicate_groups(
            exact_dedup.build_index(create_documents_df(spark, []))
        ).count()
        == 0
    )
