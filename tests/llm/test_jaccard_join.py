import random
import string
from fractions import Fraction
from itertools import combinations

import pytest

from slabledger.llm import jaccard_join
from slabledger.llm.components import components
from tests.llm import corpora
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    replace_random_words,
    random_words,
    split_words,
)
from tests.support import collect_sorted_rows

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingles(text, width):
    words = split_words((text or "").translate(_LOWER))
    starts = range(max(len(words) - width + 1, bool(words)))
    return frozenset(tuple(words[start : start + width]) for start in starts)


def brute_force_jaccard_join(texts, width, threshold):
    """Return the edges between distinct similar shingle sets, and each document's set size and component."""
    shingle_sets = [shingles(text, width) for text in texts]
    first_doc_ids = {
        shingle_set: doc_id
        for doc_id, shingle_set in reversed(list(enumerate(shingle_sets)))
        if shingle_set
    }
    edges = {
        tuple(sorted((first_doc_ids[x], first_doc_ids[y])))
        for x, y in combinations(first_doc_ids, 2)
        if Fraction(overlap := len(x & y), len(x) + len(y) - overlap)
        >= Fraction(str(threshold))
    }
    labels = label_connected_components(edges)
    canonical_ids = [
        first_doc_ids.get(shingle_set, doc_id)
        for doc_id, shingle_set in enumerate(shingle_sets)
    ]
    return edges, [
        (doc_id, len(shingle_sets[doc_id]), labels.get(canonical_id, canonical_id))
        for doc_id, canonical_id in enumerate(canonical_ids)
    ]


def label_connected_components(edges):
    labels = {node: node for edge in edges for node in edge}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def make_mixed_corpus():
    rng = random.Random(5)
    base_words, shared_prefix, long_words = (
        random_words(rng, count) for count in (120, 60, 400)
    )
    texts = [replace_random_words(rng, base_words, rng.randrange(5)) for _ in range(90)]
    texts += [shared_prefix + random_words(rng, rng.randrange(30)) for _ in range(50)]
    texts += [
        long_words[start : start + 80] for start in range(0, 300, 5) if start % 70
    ]
    texts += [random_words(rng, rng.randrange(1, 14), vocabulary=2) for _ in range(150)]
    # At shingle width 4, these share 17 of 20 shingles: a Jaccard similarity of exactly 0.85.
    texts += [[f"edge{n}" for n in range(count)] for count in (23, 20)]
    rng.shuffle(texts)
    return [*map(" ".join, texts), *EDGE_CASE_TEXTS, EDGE_CASE_TEXTS[-1] + " more"]


@pytest.mark.parametrize(("width", "threshold"), [(4, 0.85), (2, 0.5)])
def test_similar_pairs_and_components_match_brute_force(spark, width, threshold):
    texts = make_mixed_corpus()
    expected_pairs, expected_groups = brute_force_jaccard_join(texts, width, threshold)
    index = jaccard_join.build_index(
        create_documents_df(spark, enumerate(texts)), width, threshold
    )
    assert collect_sorted_rows(
        jaccard_join.find_similar_pairs(index), "a", "b"
    ) == sorted(expected_pairs)
    assert (
        collect_sorted_rows(jaccard_join.find_near_duplicate_groups(index))
        == expected_groups
    )


def test_near_duplicate_cluster_verifies_few_pairs_without_repeats(spark, monkeypatch):
    rng = random.Random(2)
    base_words = random_words(rng, 300)
    near_duplicates = [
        " ".join(replace_random_words(rng, base_words, 1)) for _ in range(400)
    ]
    verified_pairs = []
    original_verify = jaccard_join._verified

    def spy_verify(pairs, index):
        verified_pairs.extend(collect_sorted_rows(pairs, "a", "b"))
        return original_verify(pairs, index)

    monkeypatch.setattr(jaccard_join, "_verified", spy_verify)
    index = jaccard_join.build_index(
        create_documents_df(spark, enumerate(near_duplicates))
    )
    assert set(
        collect_sorted_rows(
            jaccard_join.find_near_duplicate_groups(index), "component_id"
        )
    ) == {(0,)}
    assert len(verified_pairs) == len(set(verified_pairs)) < 25 * len(near_duplicates)


def test_drop_near_duplicates_keeps_one_full_row_per_group(spark):
    words = random_words(random.Random(3), 100)
    text = " ".join(words)
    near_duplicate = " ".join(words[1:])
    rows = [
        (5, text),
        (None, near_duplicate),
        (7, "other"),
        (7, "other"),
        (8, None),
        (9, None, None, None),
    ]
    docs_df = corpora.with_conflicting_columns(create_documents_df(spark, rows))
    deduplicated_df = jaccard_join.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id") == [(None,), (7,), (8,), (9,)]


def test_empty_table_has_no_groups(spark):
    assert jaccard_join.find_near_duplicate_groups(
        jaccard_join.build_index(create_documents_df(spark, []))
    ).isEmpty()


@pytest.mark.parametrize("links_per_task", [1000, 40])
def test_components_are_independent_of_edge_partitioning(spark, links_per_task):
    chain = random.Random(4).sample(range(-30, 30), 60)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((100, leaf) for leaf in range(70, 100)),
    ]
    components_df = components(
        spark.createDataFrame(edges, "a long, b long"), links_per_task
    )
    assert dict(
        components_df.select("node", "component").collect()
    ) == label_connected_components(edges)
