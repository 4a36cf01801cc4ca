"""Check the physical plan and file layout properties that affect performance at scale."""

import re

import pytest
from pyspark.sql.functions import collect_list, input_file_name

from slabledger.jobs.maintenance import find_sales, lay_out_sales
from slabledger.plans import pages
from slabledger.queries import crawls, hits, market, sales
from slabledger.session import overridden
from slabledger.sources import feeds, tables
from slabledger.sources.dataset import Dataset
from tests.support import iter_executed_nodes, get_executed_plan, collect_sorted_rows


@pytest.fixture
def no_broadcasts(spark):
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.mark.parametrize(
    "query",
    [
        crawls.crawl_stop_points,
        crawls.daily_early_stop,
        hits.hit_insert_stats,
        sales.full_load_search_stats,
        market.sales_with_population,
    ],
    ids=lambda query: query.__name__,
)
def test_plan_avoids_windows_nested_loop_joins_and_python_udfs(
    spark, odd_folder, no_broadcasts, query
):
    plan = get_executed_plan(query(spark, odd_folder))
    assert not re.search(
        r"Window|NestedLoop|Cartesian|Broadcast|Python|SinglePartition", plan
    )


def test_top_sales_are_limited_before_the_shuffle(spark, odd_folder):
    plan = get_executed_plan(market.top_sales_per_search(spark, odd_folder))
    assert re.search(
        r"Exchange hashpartitioning.*WindowGroupLimit[^\n]*Partial", plan, re.DOTALL
    )


def test_scan_uses_column_pruning_and_predicate_pushdown(spark, odd_folder):
    plan = get_executed_plan(market.approx_price_quantiles(spark, odd_folder))
    assert "GreaterThan(price,0.00)" in plan
    assert re.search(
        r"parquet \[price#\d+,condition_numeric#\d+,grading_company#\d+\]", plan
    )


def get_shuffle_metrics(df) -> list[list[int]]:
    """Return the row count and byte size of each shuffle, asserting no raw JSON is broadcast."""
    nodes = list(iter_executed_nodes(df))
    for node in nodes:
        if node.nodeName() == "BroadcastExchange":
            assert not {"body", "hit"} & set(node.schema().names())
    metrics = [node.metrics() for node in nodes if node.nodeName() == "Exchange"]
    return [
        [m.apply(n).value() for n in ("shuffleRecordsWritten", "dataSize")]
        for m in metrics
    ]


def test_flattening_shuffles_pages_instead_of_hits(spark, odd_folder, no_broadcasts):
    raw_pages_df = Dataset(spark, odd_folder).read(feeds.SEARCH_PAGES)
    assert (
        max(get_shuffle_metrics(crawls.page_hits_flatten(spark, odd_folder)))[0]
        <= raw_pages_df.count()
    )


def test_find_sales_pushes_filter_down_to_scan(spark, odd_folder):
    warehouse = Dataset(spark, odd_folder).trial_warehouse(tables.SALES)
    matched_df = find_sales(spark, warehouse.root, search=" a \t b")
    assert "EqualTo(search_query,a_b)" in get_executed_plan(matched_df)
    assert (
        matched_df.count()
        == warehouse.read(tables.SALES).filter("search_query = 'a_b'").count()
        > 0
    )
    assert collect_sorted_rows(
        find_sales(spark, warehouse.root, item_id="i12"), "item_id"
    ) == [("i12",)]


def test_monthly_layout_is_idempotent_and_enables_partition_pruning(spark, odd_folder):
    warehouse = Dataset(spark, odd_folder).trial_warehouse(tables.SALES)
    for _ in range(2):
        lay_out_sales(spark, warehouse.root)
    partitioned_df = warehouse.read(tables.SALES_BY_MONTH)
    assert collect_sorted_rows(
        partitioned_df.drop("sale_month")
    ) == collect_sorted_rows(warehouse.read(tables.SALES))

    plan = get_executed_plan(
        partitioned_df.filter("sale_month = '2024-10' AND item_id = 'i12'")
    )
    assert re.search(r"PartitionFilters: \[[^]]*= 2024-10", plan)
    assert "EqualTo(item_id,i12)" in plan
    ids_per_file = (
        partitioned_df.groupBy(input_file_name()).agg(collect_list("item_id")).collect()
    )
    assert all(item_ids == sorted(item_ids) for _, item_ids in ids_per_file)
