"""Check generic operators against reference implementations on skewed keys and long chains."""

import random
import statistics
from collections import Counter
from decimal import Decimal
from itertools import combinations

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import col, lag, lit, row_number, struct, to_json

from slabledger.operators import graphs, keys, medians, ordering, parsing, sets
from slabledger.session import overridden
from tests.support import assert_same_rows, get_executed_plan, collect_sorted_rows


@pytest.fixture
def many_slices(spark):
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


@pytest.fixture
def skewed(spark):
    rng = random.Random(0)
    groups = ["hot"] * 5 + [None] * 2 + ["a", "m", "z"]
    rows = [
        (rng.choice(groups), n, rng.choice([None, n]))
        for n in rng.sample(range(9999), 900)
    ]
    rows += [(f"single{n}", n, n) for n in range(100)]
    return spark.createDataFrame(rows, "team string, place int, value int")


def test_parses_only_well_formed_json_objects(spark):
    # The malformed inputs are synthetic.
    invalid = [
        '{"a":1',
        '{"a":1} x',
        '{"a":1}]',
        '{"a":1},2',
        '[{"a":1}]',
        "null",
        "1",
        "",
        None,
    ]
    expected = {' {"a":1}\n': (1,), '{"A":1}': (None,)} | dict.fromkeys(invalid)
    json_df = spark.createDataFrame([(text,) for text in expected], "t string")
    parsed_df = parsing.with_json_object(
        json_df, "o", col("t"), parsing.json_object_schema(a="int")
    )
    assert dict(parsed_df.collect()) == expected


def test_duplicate_json_field_keeps_last_value(spark):
    json_col = lit('{"a": 1, "a": 2}')
    parsed_df = parsing.with_json_object(
        spark.range(1), "o", json_col, parsing.json_object_schema(a="int")
    )
    assert collect_sorted_rows(parsed_df, "o.a") == [(2,)]


def test_filter_does_not_reparse_json(spark):
    json_df = spark.range(3).select(to_json(struct("id")).alias("t"))
    parsed_df = parsing.with_json_object(
        json_df, "o", col("t"), parsing.json_object_schema(id="int")
    )
    assert (
        get_executed_plan(parsed_df.filter("o.id > 0 AND o.id < 9")).count("parseJson")
        == 1
    )


def test_first_and_last_per_key_order_nulls_first(spark):
    df = spark.createDataFrame(
        [(1, None, "n"), (1, 2, None), (None, 5, "x")], "k int, o int, v string"
    )
    assert collect_sorted_rows(keys.first_per_key(df, ["k"], ["o"])) == [
        (None, 5, "x"),
        (1, None, "n"),
    ]
    assert collect_sorted_rows(keys.last_per_key(df, ["k"], ["o"])) == [
        (None, 5, "x"),
        (1, 2, None),
    ]


def test_lookup_join_allows_skew_optimization_against_aggregate(spark):
    df = spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, id, NULL) AS k", "id"
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    }
    with overridden(spark, skew_join_conf):
        joined_df = keys.lookup_join(df, df.groupBy("k").count(), ["k"])
        assert "skew=true" in get_executed_plan(joined_df)
        assert Counter(row["count"] for row in joined_df.collect()) == {
            1: 20_000,
            40_000: 40_000,
        }


@pytest.mark.parametrize(
    ("words", "most_rows"), [(keys.BLOOM_FILTER_WORDS, 1001), (140, 4000), (1, 70_000)]
)
def test_bloom_prefilter_has_no_false_negatives_at_any_saturation(
    spark, words, most_rows
):
    table_df = spark.range(70_000).selectExpr("string(id) AS k")
    batch_df = spark.range(0, 70_000, 35).selectExpr(
        "if(id % 70 = 0, string(id), NULL) AS k"
    )
    candidate_keys = {
        row.k
        for row in keys.prefilter_by_keys(table_df, batch_df, "k", words).collect()
    }
    assert (
        candidate_keys >= set(map(str, range(0, 70_000, 70)))
        and len(candidate_keys) <= most_rows
    )


def test_batch_is_counted_only_if_it_may_exceed_filter_capacity(spark):
    sizes = [
        keys.estimate_filter_size(spark.range(3), upper_bound)
        for upper_bound in (10, 10**12, None)
    ]
    assert sizes == [10, 3, 3]


@pytest.mark.parametrize("group", [["team"], []])
def test_with_row_number_matches_window_function(many_slices, skewed, group):
    order_by = [col("value").desc_nulls_last(), "place", "team"]
    row_number_col = row_number().over(Window.partitionBy(*group).orderBy(*order_by))
    numbered_df = ordering.with_row_number(skewed, group, order_by, "n")
    assert collect_sorted_rows(numbered_df) == collect_sorted_rows(
        skewed.withColumn("n", row_number_col)
    )


def test_with_previous_row_matches_window_lag(many_slices, skewed):
    lag_col = lag(struct("value")).over(Window.partitionBy("team").orderBy("place"))
    lagged_df = ordering.with_previous_row(skewed, ["team"], ["place"], ["value"])
    assert Counter(lagged_df.collect()) == Counter(
        skewed.withColumn("previous", lag_col).collect()
    )


def test_medians_are_exact_across_price_buckets(spark):
    rng = random.Random(0)
    prices = {
        n: [rng.randrange(-300, 500_000) for _ in range(n)]
        for n in [*range(1, 12), 2000]
    }
    prices |= {None: [99_999, 100_000], 0: [5, 5, 5, 9, 9, 9], -1: [1, 9_999_999_999]}
    rows = [
        (key, Decimal(cents) / 100) for key, group in prices.items() for cents in group
    ]
    medians_df = medians.median_prices(
        spark.createDataFrame(rows, "k int, price decimal(10,2)"), ["k"]
    )
    expected = [
        (k, len(p), statistics.median(map(Decimal, p)) / 100) for k, p in prices.items()
    ]
    assert_same_rows(medians_df.collect(), expected)


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(0)
    edges = (
        [(n, n + 1) for n in range(120)]
        + [(999, n) for n in range(300, 400)]
        + [(500, 500)]
    )
    edges += [(rng.randrange(600, 700), rng.randrange(600, 700)) for _ in range(60)]
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    components_df = graphs.connected_components(
        spark.createDataFrame(edges, "a int, b int")
    )
    assert collect_sorted_rows(components_df) == sorted(
        (node, min(m), len(m)) for node, m in components.items()
    )


def test_pointer_chains_handle_external_targets_null_targets_and_cycles(spark):
    pointers = {n: n + 1 for n in range(37)} | {50: None, 51: 50, 52: 51, 53: 5}
    cyclic_pointers = {60: 61, 61: 62, 62: 60, 63: 60, 64: 63, 70: 71, 71: 70}
    pointers_df = spark.createDataFrame(
        (pointers | cyclic_pointers).items(), "node int, target int"
    )
    expected = [(n, 37, 37 - n) for n in range(37)] + [
        (n, None, None) for n in cyclic_pointers
    ]
    expected += [(50, 50, 0), (51, 50, 1), (52, 50, 2), (53, 37, 33)]
    assert_same_rows(graphs.resolve_pointer_chains(pointers_df).collect(), expected)


def create_memberships_df(spark, members_by_set: dict[int, set[int]]):
    rows = [
        (set_id, member)
        for set_id, members in members_by_set.items()
        for member in members
    ]
    return spark.createDataFrame(rows, "set_id long, member int")


def test_set_cover_is_complete_and_has_no_redundant_sets(spark):
    rng = random.Random(0)
    members_by_set = {n: {n, (n + 1) % 150} for n in range(150)}
    members_by_set |= {200 + n: set(rng.sample(range(200, 260), 9)) for n in range(50)}
    members_by_set |= {300: {300, 301}, 301: {300, 301}, 302: {300}}
    cover_ids = [
        set_id
        for (set_id,) in sets.find_minimal_set_cover(
            create_memberships_df(spark, members_by_set)
        ).collect()
    ]
    cover_counts = Counter(
        member for set_id in cover_ids for member in members_by_set[set_id]
    )
    assert set(cover_counts) == set().union(*members_by_set.values())
    assert all(
        any(cover_counts[member] == 1 for member in members_by_set[set_id])
        for set_id in cover_ids
    )


def test_intersection_sizes_across_set_blocks(spark):
    rng = random.Random(0)
    members_by_set = {}
    for set_id in rng.sample(range(-300, 900), 60):
        members_by_set[set_id] = set(rng.sample(range(40), 3)) | (
            {99} if set_id % 2 else set()
        )
    pairs = [
        (a, b, len(members_by_set[a] & members_by_set[b]))
        for a, b in combinations(sorted(members_by_set), 2)
    ]
    intersections_df = sets.compute_intersection_sizes(
        create_memberships_df(spark, members_by_set)
    )
    assert collect_sorted_rows(intersections_df) == [pair for pair in pairs if pair[2]]
