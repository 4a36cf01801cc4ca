import random
from collections import Counter
from dataclasses import replace
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from slabledger.llm import mixing
from slabledger.llm.apportionment import allocate_capped_shares, allocate_sainte_lague
from slabledger.session import overridden
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    with_conflicting_columns,
    split_words,
)
from tests.support import collect_sorted_rows

RECIPE = mixing.MixConfig(mixing.cyclic_weights(5, 2, 1), shards=4)

_rng = random.Random(1)
_SOURCES = ["big"] * 300 + ["Small"] * 12 + ["mid"] * 90 + ["é"] * 60 + [None] * 60
ROWS = [
    (n, "word " * _rng.randrange(200), "en", source)
    for n, source in enumerate(_SOURCES)
]


@settings(deadline=None, database=None)
@given(
    st.integers(0, 150),
    st.lists(st.tuples(st.integers(0, 9), st.integers(0, 60)), max_size=7),
)
def test_sainte_lague_allocates_seats_to_highest_quotients(seats, parties):
    quotients = sorted(
        (-Fraction(weight, 2 * seat + 1), party)
        for party, (weight, cap) in enumerate(parties)
        for seat in range(cap if weight else 0)
    )
    expected_seats = Counter(party for _, party in quotients[:seats])
    allocation = allocate_sainte_lague(
        seats, [weight for weight, _ in parties], [cap for _, cap in parties]
    )
    assert allocation == [expected_seats[party] for party in range(len(parties))]


def test_capped_shares_redistribute_excess_within_caps():
    assert allocate_capped_shares(100, [5, 2, 1, 0], [10, 50, 1000, 7]) == [
        10,
        50,
        40,
        0,
    ]
    assert allocate_capped_shares(100, [1, 1], [10, 20]) == [10, 20]


@pytest.fixture(scope="module")
def plan(spark):
    return mixing.plan_mix(
        with_conflicting_columns(create_documents_df(spark, ROWS)), RECIPE
    ).cache()


def test_sources_meet_targets_within_block_tolerance(plan):
    source_sizes = Counter()
    sampled_words = Counter()
    rows = plan.collect()
    for row in rows:
        assert (
            row.size == len(split_words(ROWS[row.doc_id][1]))
            and row.taken <= 3 * row.size
        )
        source_sizes[row.source] += row.size
        sampled_words[row.source] += row.taken
    remaining_budget = (
        source_sizes.total() - 3 * source_sizes["Small"] - 3 * source_sizes["é"]
    )
    targets = {
        "big": remaining_budget * 2 / 5,
        "mid": remaining_budget / 5,
        None: remaining_budget * 2 / 5,
    }
    for row in rows:
        assert row.source_size == source_sizes[row.source]
        assert row.target == pytest.approx(targets.get(row.source, 3 * row.source_size))
        assert abs(sampled_words[row.source] - row.target) <= 1.5 * row.block_words


def test_shards_meet_quotas_with_full_blocks(plan):
    block_words = plan.first().block_words
    spans = plan.selectExpr("doc_id", "source", "inline(spans)").collect()
    words_per_block = Counter()
    words_per_doc = Counter()
    for span in spans:
        words_per_block[span.shard, span.source, span.block] += (
            span.end_word - span.first_word
        )
        words_per_doc[span.doc_id] += span.end_word - span.first_word
    assert set(words_per_block.values()) == {block_words} and block_words > 1
    assert words_per_doc == Counter(dict(collect_sorted_rows(plan, "doc_id", "taken")))

    block_counts = Counter((shard, source) for shard, source, _ in words_per_block)
    for source, shard_ends in plan.select("source", "shard_ends").distinct().collect():
        quotas = [
            end - start
            for start, end in zip([0, *shard_ends], shard_ends, strict=False)
        ]
        assert quotas == [block_counts[shard, source] for shard in range(RECIPE.shards)]
    blocks_per_shard = Counter(shard for shard, _, _ in words_per_block).values()
    assert max(blocks_per_shard) - min(blocks_per_shard) <= 1


def test_source_mix_is_balanced_across_shards(plan):
    for (shard_ends,) in plan.select("shard_ends").distinct().collect():
        quotas = [
            end - start
            for start, end in zip([0, *shard_ends], shard_ends, strict=False)
        ]
        assert max(quotas) - min(quotas) <= 2


def test_sampling_depends_on_seed_but_not_row_order_or_partitioning(spark, plan):
    def collect_sampled_words(config):
        return collect_sorted_rows(
            mixing.plan_mix(create_documents_df(spark, ROWS[::-1]), config),
            "doc_id",
            "taken",
        )

    with overridden(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert (
            collect_sampled_words(RECIPE)
            == collect_sorted_rows(plan, "doc_id", "taken")
            != collect_sampled_words(replace(RECIPE, seed=1))
        )


def test_mix_repeats_whole_documents(spark, plan):
    docs_df = with_conflicting_columns(create_documents_df(spark, ROWS))
    mixed_df = mixing.mix_documents(docs_df, RECIPE)
    assert mixed_df.columns == docs_df.columns
    expected = {
        ROWS[row.doc_id][:2]: int(row.taken / row.size + 0.5)
        for row in plan.collect()
        if row.size
    }
    assert Counter(collect_sorted_rows(mixed_df, "doc_id", "text")) == Counter(expected)


def test_sources_smaller_than_one_block_meet_targets(spark):
    rows = [(n, "word " * 10_000, "en", "big") for n in range(40)]
    rows += [
        (40, "a b", "en", "tiny"),
        (41, "c " * 45, "en", "few"),
        (42, "d " * 30, "en", "rare"),
    ]
    weights = mixing.named_weights(
        {"big": 20_000, "tiny": 20_000, "few": 20_000, "rare": 1}
    )
    docs_df = create_documents_df(spark, rows)
    config = mixing.MixConfig(weights)
    plan_df = mixing.plan_mix(docs_df, config).filter("source != 'big'")
    plan_rows = collect_sorted_rows(plan_df, "doc_id", "block_words", "taken")
    assert plan_rows == [(40, 100, 6), (41, 100, 135), (42, 100, 20)]
    mixed_df = mixing.mix_documents(docs_df, config).filter("source != 'big'")
    assert Counter(collect_sorted_rows(mixed_df, "doc_id")) == {
        (40,): 3,
        (41,): 3,
        (42,): 1,
    }


def test_edge_case_and_duplicate_rows_are_sampled_individually(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, "a b"),
        (20, "a b"),
        (None, "c"),
        (21, "d", None, "other"),
    ]
    config = mixing.MixConfig(
        mixing.named_weights({"web": 1}), share=5.0, max_repeats=2
    )
    doc_counts = Counter(
        collect_sorted_rows(
            mixing.mix_documents(create_documents_df(spark, rows), config), "doc_id"
        )
    )
    assert doc_counts == {(doc_id,): 2 for doc_id in (None, 3, 4, 5, 6, 7, 8)} | {
        (20,): 4
    }


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_empty_or_blank_input_samples_no_words(spark, rows):
    plan_df = mixing.plan_mix(create_documents_df(spark, rows), RECIPE)
    assert collect_sorted_rows(plan_df, "size", "target", "taken") == [
        (0, 0.0, 0)
    ] * len(rows)
